SELECT row_number() OVER (ORDER BY sum(amount) DESC, from_address)::INTEGER AS place,
       from_address AS wallet_address, count(*) AS total_transfers, sum(amount) AS total_usdt_sent,
       coalesce(any_value(entity_label), from_address) AS entity_label
FROM transfer_rows LEFT JOIN known_entities ON from_address = address
GROUP BY from_address
QUALIFY place <= 10
ORDER BY place
