WITH pieces AS (
    SELECT * FROM payments
    WHERE amount < 50000 AND from_address NOT IN (SELECT address FROM known_entities)
)
SELECT from_address AS wallet_address, anchor.block_number, count(*) AS piece_count,
       sum(amount) AS total_amount, count(DISTINCT to_address) AS recipient_count,
       min(pieces.block_number) AS first_block
FROM (SELECT DISTINCT from_address, block_number FROM pieces) anchor
JOIN pieces USING (from_address)
WHERE pieces.block_number BETWEEN anchor.block_number - 24 AND anchor.block_number
GROUP BY ALL
HAVING piece_count >= 3 AND total_amount >= 50000
