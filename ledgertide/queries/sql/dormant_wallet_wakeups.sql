SELECT whale.block_number, log_index, whale.from_address AS wallet_address, amount,
       act.block_number AS last_active_block, whale.block_number - act.block_number AS idle_blocks
FROM (SELECT * FROM transfers WHERE amount >= 50000) whale
ASOF JOIN (
    SELECT from_address, block_number FROM transactions
    UNION SELECT from_address, block_number FROM transfers WHERE amount > 0
) act ON whale.from_address = act.from_address AND whale.block_number > act.block_number
WHERE idle_blocks >= 216000
