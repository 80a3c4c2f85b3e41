SELECT block_number, coalesce(tx_count, 0) AS tx_count,
       coalesce(transfer_count, 0) AS transfer_count, block_hash IS NOT NULL AS has_header
FROM block_headers
FULL JOIN (SELECT block_number, count(*) AS tx_count FROM eth_transactions GROUP BY ALL)
    USING (block_number)
FULL JOIN (SELECT block_number, count(*) AS transfer_count FROM token_transfers GROUP BY ALL)
    USING (block_number)
