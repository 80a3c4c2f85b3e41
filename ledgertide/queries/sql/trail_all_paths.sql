SELECT sent.block_number AS hop_1_block, sent.log_index AS hop_1_log_index,
       sent.to_address AS hop_1_recipient, sent.amount AS hop_1_amount,
       onward.block_number AS hop_2_block, onward.log_index AS hop_2_log_index,
       onward.to_address AS hop_2_recipient, onward.amount AS hop_2_amount
FROM transfer_rows sent LEFT JOIN transfer_rows onward ON onward.from_address = sent.to_address
WHERE sent.from_address = '0xf5d32545a8107110dc46d86efa7714f994c2dd0b'
