SELECT endpoint, make_timestamp(epoch_us(received_at))::DATE AS day, count(*) AS deliveries,
       count(*) FILTER (payload IS NULL) AS no_reply,
       count(payload) FILTER (block_number IS NULL) AS unreadable,
       count(block_number) FILTER (NOT has_logs) AS logs_missing,
       avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds
FROM (
    SELECT *, CASE WHEN block_number IS NOT NULL
                   THEN (epoch_us(received_at) - block_seconds * 1000000) / 1e6 END AS lag
    FROM deliveries
)
GROUP BY ALL
