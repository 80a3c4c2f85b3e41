WITH whales AS (
    SELECT *,
           block_number - lag(block_number) OVER (PARTITION BY from_address ORDER BY moment) AS gap
    FROM transfers WHERE amount >= 50000
), numbered AS (
    SELECT *,
           count(*) FILTER (gap > 25) OVER (PARTITION BY from_address ORDER BY moment) AS incident
    FROM whales
)
SELECT from_address AS wallet_address, min(block_number) AS first_block,
       max(block_number) AS last_block, count(*) AS alert_count, sum(amount) AS total_amount,
       max(amount) AS max_amount
FROM numbered
GROUP BY from_address, incident
