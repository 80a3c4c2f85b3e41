SELECT 'loaded' AS root_name, 'eth_transactions' AS table_name, count(*) AS row_count,
       max(block_number) AS last_block
FROM transaction_rows
WHERE from_address = '0x04066d83f7ac41c5df28167090a99b0c2779f1ee' AND block_number >= 19000000
UNION ALL
SELECT 'loaded', 'token_transfers', count(*), max(block_number)
FROM transfer_rows
WHERE from_address = '0x04066d83f7ac41c5df28167090a99b0c2779f1ee' AND block_number >= 19000000
UNION ALL SELECT 'empty', 'eth_transactions', 0, NULL
UNION ALL SELECT 'empty', 'token_transfers', 0, NULL
