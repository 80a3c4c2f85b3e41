SELECT whale.block_number, whale.log_index, whale.to_address AS recipient, whale.amount,
       hop.block_number AS next_block, hop.log_index AS next_log_index,
       hop.to_address AS next_recipient, hop.amount AS next_amount,
       hop.block_number - whale.block_number AS blocks_waited
FROM (SELECT * FROM transfers WHERE amount >= 50000) whale
ASOF LEFT JOIN payments hop ON hop.from_address = whale.to_address AND whale.moment < hop.moment
