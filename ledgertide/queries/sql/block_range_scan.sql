SELECT delivery_id, block_number, block_hash, parent_hash,
       make_timestamp(block_seconds * 1000000) AS block_time,
       json_array_length(document, 'transactions')::INTEGER AS tx_count,
       if(has_logs, json_array_length(document, 'logs'), NULL)::INTEGER AS log_count
FROM blocks
WHERE block_number BETWEEN 22000000 AND 22400000
