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
)
SELECT block_number, block_hash, parent_hash, delivery_count,
       block_hash IN (SELECT block_hash FROM canonical) AS is_canonical
FROM versions
