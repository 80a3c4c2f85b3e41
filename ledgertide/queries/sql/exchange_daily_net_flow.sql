WITH exchanges AS (
    SELECT address, regexp_extract(entity_label, '^[^:]*') AS name
    FROM known_entities WHERE category = 'exchange'
)
SELECT own.name AS exchange_name, day, count(*) AS transfer_count, sum(received) AS inflow,
       sum(sent) AS outflow, sum(received - sent) AS net_flow
FROM legs
JOIN exchanges own ON wallet_address = own.address
LEFT JOIN exchanges other ON counterparty = other.address
LEFT JOIN block_days USING (block_number)
WHERE own.name IS DISTINCT FROM other.name
GROUP BY ALL
