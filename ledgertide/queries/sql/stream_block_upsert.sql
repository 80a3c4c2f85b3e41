SELECT block_number, log_index, delivery_id, block_hash, tx_hash, from_address, to_address, amount
FROM feed_transfers JOIN (
    SELECT max(delivery_id) AS delivery_id, arg_max(block_hash, delivery_id) AS block_hash
    FROM blocks WHERE has_logs GROUP BY block_number
) USING (delivery_id)
