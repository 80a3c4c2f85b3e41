SELECT table_name, block_number // 100000 AS block_bucket, count(*) AS rows_before,
       count(DISTINCT (block_number, item_index)) AS rows_after,
       count(DISTINCT (block_number, item_index)) FILTER (
           length(tx_hash) = 64
           OR regexp_matches(concat(tx_hash, from_address, to_address), '[A-Z]')) AS rows_respelled,
       count(DISTINCT lower(from_address)) AS sender_count
FROM (
    SELECT *, 'eth_transactions' AS table_name, tx_index AS item_index FROM eth_transactions
    UNION ALL BY NAME
    SELECT *, 'token_transfers' AS table_name, log_index AS item_index FROM token_transfers
)
GROUP BY ALL
