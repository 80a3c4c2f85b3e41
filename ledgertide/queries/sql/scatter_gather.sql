WITH sides AS (
    SELECT wallet_address, is_sender, any_value(counterparty) AS partner, sum(amount) AS total,
           min(moment) AS began, min(block_number) AS low, max(block_number) AS high
    FROM legs
    WHERE amount > 0 AND wallet_address <> counterparty
      AND wallet_address NOT IN (SELECT address FROM known_entities)
    GROUP BY ALL
    HAVING count(DISTINCT counterparty) = 1
)
SELECT got.partner AS source_wallet, paid.partner AS collector_wallet, count(*) AS mule_count,
       sum(got.total) AS amount_in, sum(paid.total) AS amount_out,
       min(least(got.low, paid.low)) AS first_block,
       max(greatest(got.high, paid.high)) AS last_block
FROM sides got JOIN sides paid USING (wallet_address)
WHERE NOT got.is_sender AND paid.is_sender AND got.began < paid.began
GROUP BY ALL
HAVING mule_count >= 3
