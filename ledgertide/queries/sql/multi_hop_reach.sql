WITH RECURSIVE walks (wallet_address, hops, via_address) AS (
    SELECT '0xf5d32545a8107110dc46d86efa7714f994c2dd0b', 0, NULL::VARCHAR
    UNION
    SELECT to_address, hops + 1, from_address
    FROM walks JOIN transfer_rows ON from_address = wallet_address AND amount > 0
    WHERE hops < 6 AND (hops = 0 OR wallet_address NOT IN (SELECT address FROM known_entities))
)
SELECT walks.*, coalesce(entity_label, wallet_address) AS entity_label
FROM walks LEFT JOIN known_entities ON wallet_address = address
QUALIFY row_number() OVER (PARTITION BY wallet_address ORDER BY hops, via_address) = 1
