WITH RECURSIVE versions AS MATERIALIZED (
    SELECT block_number, block_hash, parent_hash, count(*) AS delivery_count,
           max(delivery_id) = max(max(delivery_id)) OVER height AS is_latest,
           list(block_hash) OVER height AS rivals
    FROM blocks
    GROUP BY block_number, block_hash, parent_hash
    WINDOW height AS (PARTITION BY block_number)
), canonical AS (
    SELECT block_number, block_hash, parent_hash FROM versions
    WHERE is_latest AND block_number + 1 NOT IN (SELECT block_number FROM versions)
    UNION ALL
    SELECT below.block_number, below.block_hash, below.parent_hash
    FROM canonical above JOIN versions below ON below.block_number = above.block_number - 1
    WHERE if(list_contains(rivals, above.parent_hash),
             below.block_hash = above.parent_hash, is_latest)
), alerts AS (
    SELECT block_number, block_hash, log_index, tx_hash, amount, count(*) AS times_raised
    FROM feed_transfers JOIN blocks USING (delivery_id, block_number)
    WHERE amount >= 50000
    GROUP BY ALL
), confirmed AS (
    SELECT * FROM alerts SEMI JOIN canonical USING (block_hash)
), blind AS (
    SELECT * FROM blocks SEMI JOIN canonical USING (block_hash)
    WHERE block_hash NOT IN (SELECT block_hash FROM blocks WHERE has_logs)
), unseen AS (
    SELECT tx_hash FROM feed_transactions SEMI JOIN blind USING (delivery_id, block_number)
)
SELECT *, CASE WHEN block_hash IN (SELECT block_hash FROM confirmed) THEN 'confirmed'
               WHEN tx_hash IN (SELECT tx_hash FROM confirmed) THEN 'moved'
               WHEN block_number IN (SELECT block_number FROM blind)
                 OR tx_hash IN (SELECT tx_hash FROM unseen) THEN 'unknown'
               ELSE 'retracted' END AS status
FROM alerts
