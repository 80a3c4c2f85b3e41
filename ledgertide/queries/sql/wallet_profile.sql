SELECT lower(typed) AS wallet_address, coalesce(entity_label, typed) AS entity_label,
       (SELECT count(*) FROM transaction_rows WHERE from_address = lower(typed)) AS eth_tx_count,
       (SELECT count(*) FROM transfer_rows
        WHERE lower(typed) IN (from_address, to_address)) AS usdt_transfer_count
FROM (SELECT '0xe3ea6B49b5Ef152d444B79be6A2507c36cf400b3' AS typed)
LEFT JOIN known_entities ON address = lower(typed)
