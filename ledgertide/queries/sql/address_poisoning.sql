WITH baits AS (
    SELECT dust.wallet_address AS victim, dust.counterparty AS lookalike,
           paid.to_address AS imitated,
           count(DISTINCT dust.moment) AS bait_count, min(dust.block_number) AS first_bait_block,
           min(dust.moment) AS first_bait
    FROM legs dust JOIN transfers paid
      ON paid.from_address = dust.wallet_address
     AND left(paid.to_address, 6) = left(dust.counterparty, 6)
     AND right(paid.to_address, 4) = right(dust.counterparty, 4)
    WHERE dust.amount < 1 AND dust.wallet_address <> dust.counterparty
      AND paid.amount >= 1 AND paid.moment < dust.moment AND paid.to_address <> dust.counterparty
    GROUP BY ALL
)
SELECT * EXCLUDE (first_bait),
       (SELECT coalesce(sum(amount), 0) FROM transfers
        WHERE from_address = victim AND to_address = lookalike AND amount >= 1
          AND moment > first_bait) AS lost_amount
FROM baits
