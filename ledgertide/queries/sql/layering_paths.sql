WITH RECURSIVE paths AS (
    SELECT block_number || ':' || log_index AS route, [from_address, to_address] AS visited,
           amount AS first_amount, amount AS last_amount, block_number, moment, 1 AS hop_count
    FROM payments WHERE amount >= 50000
    UNION ALL
    SELECT route || '>' || step.block_number || ':' || step.log_index, visited || [step.to_address],
           first_amount, step.amount, step.block_number, step.moment, hop_count + 1
    FROM paths JOIN payments step ON step.from_address = visited[-1]
    WHERE hop_count < 6 AND step.moment > paths.moment
      AND step.block_number <= paths.block_number + 25
      AND step.amount * 10 BETWEEN last_amount * 9 AND last_amount * 10
      AND NOT list_contains(visited, step.to_address)
      AND step.from_address NOT IN (SELECT address FROM known_entities)
)
SELECT route, hop_count, visited[1] AS source_wallet, visited[-1] AS destination_wallet,
       first_amount, last_amount
FROM paths
WHERE hop_count >= 3
