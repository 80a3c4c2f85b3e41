WITH edges AS (
    SELECT from_address, to_address, sum(amount) AS volume FROM payments GROUP BY ALL
)
SELECT a.from_address AS wallet_a, b.from_address AS wallet_b, c.from_address AS wallet_c,
       least(a.volume, b.volume, c.volume) AS cycle_volume
FROM edges a
JOIN edges b ON b.from_address = a.to_address
JOIN edges c ON c.from_address = b.to_address AND c.to_address = a.from_address
WHERE a.from_address < b.from_address AND a.from_address < c.from_address
