SELECT 'kpi' AS panel, 'transactions' AS item, count(*) AS row_count,
       coalesce(avg(gas_price_gwei), 0)::DOUBLE AS figure, NULL::VARCHAR AS entity_label
FROM feed_transactions
UNION ALL
SELECT 'kpi', 'transfers', count(*), coalesce(sum(amount), 0), NULL FROM feed_transfers
UNION ALL
SELECT 'kpi', 'whales', count(*), coalesce(sum(amount), 0), NULL
FROM feed_transfers WHERE amount >= 50000
UNION ALL (
    SELECT 'block', block_number::VARCHAR, count(*), avg(gas_price_gwei), NULL
    FROM feed_transactions GROUP BY block_number ORDER BY block_number DESC LIMIT 20
)
UNION ALL (
    SELECT 'sender', from_address, count(*), sum(amount),
           coalesce(any_value(entity_label), from_address)
    FROM feed_transfers LEFT JOIN known_entities ON from_address = address
    GROUP BY from_address ORDER BY sum(amount) DESC, from_address LIMIT 10
)
UNION ALL
SELECT 'whale', tx_hash, count(*), sum(amount), NULL
FROM feed_transfers WHERE amount >= 50000 GROUP BY tx_hash
