WITH routes AS (
    SELECT from_address, to_address, count(*) AS n, sum(amount) AS total
    FROM transfer_rows GROUP BY ALL
)
SELECT sent.to_address AS hop_1_recipient, onward.to_address AS hop_2_recipient,
       sent.n AS hop_1_count, sent.total AS hop_1_total,
       coalesce(onward.n, 0) AS hop_2_count, coalesce(onward.total, 0) AS hop_2_total,
       sent.n * coalesce(onward.n, 1) AS path_count
FROM routes sent LEFT JOIN routes onward ON onward.from_address = sent.to_address
WHERE sent.from_address = '0xe3ea6b49b5ef152d444b79be6a2507c36cf400b3'
