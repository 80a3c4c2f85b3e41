SELECT block_number, count(*) AS tx_count, avg(gas_price_gwei) AS avg_gas,
       max(gas_price_gwei) AS max_gas
FROM eth_transactions
GROUP BY block_number
