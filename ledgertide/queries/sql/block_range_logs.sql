SELECT delivery_id, block_number, (log ->> 'logIndex')::INTEGER AS log_index,
       log ->> 'transactionHash' AS transaction_hash, log ->> 'address' AS contract_address,
       array_to_string(log ->> '$.topics[*]', ',') AS topics, log ->> 'data' AS log_data
FROM (SELECT delivery_id, block_number, unnest(document -> '$.logs[*]') AS log FROM blocks)
