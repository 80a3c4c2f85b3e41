SELECT * EXCLUDE (delivery_id)
FROM usdt_logs ANTI JOIN token_transfers USING (block_number, log_index)
WHERE delivery_id IS NULL
