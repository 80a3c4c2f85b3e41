WITH activity AS (
    SELECT from_address AS wallet_address, block_number, value_eth FROM transaction_rows
    UNION ALL BY NAME
    SELECT *, unnest(list_distinct([from_address, to_address])) AS wallet_address FROM transfer_rows
)
SELECT wallet_address, coalesce(any_value(entity_label), wallet_address) AS entity_label,
       count(value_eth) AS eth_tx_count, coalesce(sum(value_eth), 0) AS eth_sent,
       count(amount) AS usdt_transfer_count,
       coalesce(sum(amount) FILTER (from_address = wallet_address), 0) AS usdt_sent,
       coalesce(sum(amount) FILTER (to_address = wallet_address), 0) AS usdt_received,
       count(DISTINCT coalesce(nullif(from_address, wallet_address),
                               nullif(to_address, wallet_address))) AS counterparty_count,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM activity LEFT JOIN known_entities ON wallet_address = address
GROUP BY wallet_address
