SELECT block_number, count(*) AS tx_count, avg(gas_price_gwei) AS avg_gas
FROM eth_transactions
GROUP BY block_number
QUALIFY rank() OVER (ORDER BY block_number DESC) <= 20
ORDER BY block_number DESC
