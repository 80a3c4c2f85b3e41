WITH chosen AS (
    SELECT block_number, max(delivery_id) AS delivery_id FROM blocks WHERE has_logs GROUP BY ALL
), old_rows AS (
    SELECT * FROM transaction_rows UNION ALL BY NAME SELECT * FROM transfer_rows
), merged AS (
    SELECT * FROM old_rows ANTI JOIN chosen USING (block_number)
    UNION ALL BY NAME SELECT * FROM feed_transactions SEMI JOIN chosen USING (delivery_id)
    UNION ALL BY NAME SELECT * FROM feed_transfers SEMI JOIN chosen USING (delivery_id)
), outcomes AS (
    SELECT block_number,
           CASE WHEN delivery_id IS NULL THEN 'kept' WHEN had_rows THEN 'replaced' ELSE 'inserted'
           END AS outcome
    FROM chosen
    FULL JOIN (SELECT DISTINCT block_number, true AS had_rows FROM old_rows) USING (block_number)
)
SELECT block_number, outcome, count(value_eth) AS tx_count,
       coalesce(sum(value_eth), 0) AS eth_value, count(amount) AS transfer_count,
       coalesce(sum(amount), 0) AS usdt_volume
FROM outcomes LEFT JOIN merged USING (block_number)
GROUP BY ALL
