SELECT coalesce(regexp_extract(sender.entity_label, '^[^:]*'), '(unknown)') AS from_owner,
       coalesce(regexp_extract(recipient.entity_label, '^[^:]*'), '(unknown)') AS to_owner,
       count(*) AS transfer_count, sum(amount) AS usdt_volume,
       count(*) FILTER (amount >= 50000) AS whale_count,
       count(DISTINCT from_address) AS sender_count
FROM transfers
LEFT JOIN known_entities sender ON from_address = sender.address
LEFT JOIN known_entities recipient ON to_address = recipient.address
GROUP BY ALL
