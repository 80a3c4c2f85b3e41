SELECT block_number, log_index, tx_hash, whale.from_address, amount,
       parent.from_address AS initiator, parent.to_address AS called_address, gas_price_gwei
FROM transfers whale LEFT JOIN transactions parent USING (block_number, tx_hash)
WHERE amount >= 50000
QUALIFY row_number() OVER (PARTITION BY moment ORDER BY tx_index) = 1
