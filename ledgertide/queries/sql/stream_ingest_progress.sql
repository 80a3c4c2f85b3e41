SELECT block_number, count(*) FILTER (is_readable) AS times_saved,
       count(*) FILTER (is_readable AND NOT has_logs) AS times_without_logs,
       count(*) FILTER (NOT is_readable) AS times_failed,
       count(tx_index) AS tx_count, count(log_index) AS transfer_count
FROM (
    SELECT block_number IS NOT NULL AS is_readable, has_logs,
           coalesce(block_number, requested_block) AS block_number
    FROM deliveries
    UNION ALL BY NAME SELECT block_number, tx_index FROM feed_transactions
    UNION ALL BY NAME SELECT block_number, log_index FROM feed_transfers
)
GROUP BY block_number
