SELECT *, (count(*) OVER trend)::INTEGER AS trend_blocks, avg(avg_gas) OVER trend AS trend_avg,
       stddev_pop(avg_gas) OVER trend AS trend_stddev
FROM (
    SELECT block_number, count(*) AS tx_count, avg(gas_price_gwei) AS avg_gas,
           median(gas_price_gwei::DOUBLE) AS median_gas, stddev_pop(gas_price_gwei) AS stddev_gas
    FROM transactions GROUP BY block_number
)
WINDOW trend AS (ORDER BY block_number RANGE BETWEEN 19 PRECEDING AND CURRENT ROW)
