SELECT to_address AS wallet_address, from_address AS funder, block_number, value_eth,
       coalesce(entity_label, from_address) AS funder_label,
       count(*) OVER (PARTITION BY from_address) AS sibling_count
FROM (
    SELECT * FROM transactions
    WHERE value_eth > 0 AND to_address <> from_address
    QUALIFY row_number() OVER (PARTITION BY to_address ORDER BY block_number, tx_index) = 1
)
LEFT JOIN known_entities ON from_address = address
