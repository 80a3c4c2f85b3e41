WITH RECURSIVE routes AS (
    SELECT to_address AS wallet_address, block_number, log_index, moment, 1 AS hops
    FROM transfers WHERE from_address = '0xf5d32545a8107110dc46d86efa7714f994c2dd0b' AND amount > 0
    UNION
    SELECT step.to_address, step.block_number, step.log_index, step.moment, hops + 1
    FROM routes JOIN transfers step ON step.from_address = wallet_address
    WHERE hops < 6 AND step.amount > 0 AND step.moment > routes.moment
      AND wallet_address NOT IN (SELECT address FROM known_entities)
)
SELECT wallet_address, arg_min(block_number, moment) AS arrival_block,
       arg_min(log_index, moment) AS arrival_log_index, min(hops) AS min_hops
FROM routes
WHERE wallet_address <> '0xf5d32545a8107110dc46d86efa7714f994c2dd0b'
GROUP BY wallet_address
