SELECT block_number + 1 AS first_missing, next_held - 1 AS last_missing,
       next_held - block_number - 1 AS missing_count
FROM (
    SELECT block_number, lead(block_number) OVER (ORDER BY block_number) AS next_held
    FROM (
        SELECT block_number FROM block_headers
        UNION SELECT block_number FROM eth_transactions
        UNION SELECT block_number FROM token_transfers
    )
)
WHERE next_held > block_number + 1
