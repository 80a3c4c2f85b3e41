SELECT block_number, count(value_eth) AS tx_count, coalesce(sum(value_eth), 0) AS eth_value,
       count(amount) AS transfer_count, coalesce(sum(amount), 0) AS usdt_volume,
       count(*) FILTER (amount >= 50000) AS alert_count
FROM (SELECT * FROM feed_transactions UNION ALL BY NAME SELECT * FROM feed_transfers)
GROUP BY block_number
