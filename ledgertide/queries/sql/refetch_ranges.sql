WITH with_records AS (
    SELECT block_number FROM eth_transactions UNION SELECT block_number FROM token_transfers
), damage (block_number, reason) AS (
    SELECT block_number, 'orphan_transfers'
    FROM transfers ANTI JOIN transactions USING (block_number, tx_hash)
    UNION
    SELECT block_number, 'logs_suspect' FROM transactions ANTI JOIN transfers USING (block_number)
    WHERE to_address = '0x7e32b55fb75023c356f7e70d789f72320f16443f'
    UNION
    SELECT block_number, 'no_header' FROM with_records ANTI JOIN block_headers USING (block_number)
    UNION
    SELECT earlier.block_number, 'reorganised'
    FROM block_headers earlier JOIN block_headers later
      ON later.block_number = earlier.block_number + 1 AND later.parent_hash <> earlier.block_hash
)
SELECT block_number + 1 AS first_block,
       lead(block_number) OVER (ORDER BY block_number) - 1 AS last_block, 'missing' AS reasons
FROM (SELECT block_number FROM with_records UNION SELECT block_number FROM block_headers)
QUALIFY first_block <= last_block
UNION ALL
SELECT block_number, block_number, string_agg(reason, ',' ORDER BY reason)
FROM damage
GROUP BY block_number
