WITH counted AS (
    SELECT delivery_id, block_seconds // 300 * 300 AS latest_start FROM blocks
    WHERE has_logs AND epoch_us(received_at) <= (block_seconds + 3600) * 1000000
    QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY delivery_id) = 1
)
SELECT make_timestamp(seconds * 1000000) AS window_start,
       count(DISTINCT delivery_id) AS block_count, count(amount) AS transfer_count,
       coalesce(sum(amount), 0) AS usdt_volume, count(*) FILTER (amount >= 50000) AS whale_count
FROM (SELECT delivery_id, unnest([latest_start, latest_start - 300]) AS seconds FROM counted)
LEFT JOIN feed_transfers USING (delivery_id)
GROUP BY seconds
