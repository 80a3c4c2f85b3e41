SELECT block_number, tx_index, tx_hash, from_address, gas_price_gwei, median_gas_gwei
FROM transactions JOIN (
    SELECT block_number, list_sort(list(gas_price_gwei))[(count(*) + 1) // 2] AS median_gas_gwei
    FROM transactions GROUP BY block_number HAVING count(*) >= 5
) USING (block_number)
WHERE gas_price_gwei > 5 * median_gas_gwei
