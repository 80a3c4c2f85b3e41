SELECT day, count(value_eth) AS tx_count, coalesce(sum(value_eth), 0) AS eth_value,
       avg(gas_price_gwei) AS avg_gas_gwei, count(amount) AS transfer_count,
       coalesce(sum(amount), 0) AS usdt_volume, count(*) FILTER (amount >= 50000) AS whale_count,
       list_unique(list(from_address) || list(to_address))::BIGINT AS active_wallets
FROM (SELECT * FROM transaction_rows UNION ALL BY NAME SELECT * FROM transfer_rows)
LEFT JOIN block_days USING (block_number)
GROUP BY day
