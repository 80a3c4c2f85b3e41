WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY from_address) AS size
    FROM (SELECT DISTINCT from_address, to_address FROM unlisted_payments)
    QUALIFY size >= 5
)
SELECT a.from_address AS wallet_a, b.from_address AS wallet_b, count(*) AS shared_count,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.to_address = b.to_address AND a.from_address < b.from_address
GROUP BY a.from_address, b.from_address, a.size, b.size
HAVING count(*) * 5 >= (a.size + b.size - count(*)) * 3
