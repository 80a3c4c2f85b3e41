WITH chosen AS (
    SELECT block_number, max(delivery_id) AS delivery_id FROM blocks WHERE has_logs GROUP BY ALL
), merged AS (
    SELECT * FROM transfer_rows ANTI JOIN chosen USING (block_number)
    UNION ALL BY NAME SELECT * FROM feed_transfers SEMI JOIN chosen USING (delivery_id)
), repaired AS (
    SELECT DISTINCT * FROM usdt_logs ANTI JOIN merged USING (block_number, log_index)
    WHERE delivery_id IS NULL
)
SELECT block_number, log_index, tx_hash, from_address AS sender, to_address AS receiver, amount,
       count(*) FILTER (is_old) AS alerts_before, count(*) FILTER (NOT is_old) AS alerts_after
FROM (
    SELECT *, true AS is_old FROM transfer_rows
    UNION ALL BY NAME SELECT *, false AS is_old FROM merged
    UNION ALL BY NAME SELECT *, false AS is_old FROM repaired
)
WHERE amount >= 50000
GROUP BY ALL
