SELECT block_number, log_index, tx_hash, contract_address, token_symbol, from_address, to_address,
       digits::DECIMAL(38, 0) AS raw_amount,
       CASE WHEN token_decimals BETWEEN 0 AND 18 THEN try_cast(
           digits[:38 - token_decimals] || '.' || digits[39 - token_decimals:] AS DECIMAL(38, 18))
       END AS amount
FROM decoded_logs JOIN token_contracts USING (contract_address)
WHERE delivery_id IS NULL
