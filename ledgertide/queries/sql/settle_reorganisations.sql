WITH RECURSIVE versions AS MATERIALIZED (
    SELECT block_number, block_hash, parent_hash,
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
), chosen AS (
    SELECT block_number, block_hash, delivery_id, NOT has_logs AS logs_missing
    FROM blocks SEMI JOIN canonical USING (block_number, block_hash)
    QUALIFY row_number() OVER (
        PARTITION BY block_number ORDER BY has_logs DESC, delivery_id DESC) = 1
), stored AS (
    SELECT block_number, value_eth, amount, delivery_id IN (SELECT delivery_id FROM chosen) AS stays
    FROM (SELECT * FROM feed_transactions UNION ALL BY NAME SELECT * FROM feed_transfers)
)
SELECT block_number, block_hash, delivery_id, logs_missing,
       count(value_eth) FILTER (stays) AS tx_count,
       coalesce(sum(value_eth) FILTER (stays), 0) AS eth_value,
       count(amount) FILTER (stays) AS transfer_count,
       coalesce(sum(amount) FILTER (stays), 0) AS usdt_volume,
       count(*) FILTER (NOT stays) AS rows_removed
FROM chosen LEFT JOIN stored USING (block_number)
GROUP BY ALL
