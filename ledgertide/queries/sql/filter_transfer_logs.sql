SELECT block_number_hex::BIGINT AS block_number, log_index_hex::INTEGER AS log_index,
       transaction_hash, topics[2] AS sender_topic, topics[3] AS recipient_topic, log_data
FROM event_logs
WHERE lower(contract_address) = '0x7e32b55fb75023c356f7e70d789f72320f16443f'
  AND len(topics) = 3
  AND lower(topics[1]) = '0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef'
