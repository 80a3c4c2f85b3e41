WITH eth AS (
    SELECT * FROM transaction_rows UNION ALL BY NAME SELECT * FROM feed_transactions
), usdt AS (
    SELECT * FROM transfer_rows UNION ALL BY NAME SELECT * FROM feed_transfers
), leaders (panel, item, figure) AS (
    (SELECT 'sender', from_address, sum(amount)::DOUBLE FROM usdt
     GROUP BY from_address ORDER BY sum(amount) DESC, from_address LIMIT 10)
    UNION ALL
    (SELECT 'gas', from_address, avg(gas_price_gwei) FROM eth
     GROUP BY from_address ORDER BY avg(gas_price_gwei) DESC, from_address LIMIT 10)
)
SELECT panel, item, figure, coalesce(entity_label, item) AS entity_label
FROM leaders LEFT JOIN known_entities ON item = address
UNION ALL SELECT 'kpi', 'total_eth_txs', count(*), NULL FROM eth
UNION ALL SELECT 'kpi', 'total_usdt_txs', count(*), NULL FROM usdt
UNION ALL SELECT 'kpi', 'total_usdt_vol', coalesce(sum(amount), 0)::DOUBLE, NULL FROM usdt
UNION ALL SELECT 'kpi', 'total_alerts', count(*), NULL FROM usdt WHERE amount >= 50000
UNION ALL
(SELECT 'block', block_number::VARCHAR, avg(gas_price_gwei), NULL FROM eth
 GROUP BY block_number ORDER BY block_number DESC LIMIT 20)
