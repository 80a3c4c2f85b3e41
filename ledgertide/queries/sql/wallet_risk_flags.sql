SELECT *, is_whale::INTEGER + near_threshold::INTEGER + risky_contact::INTEGER
          + pass_through::INTEGER + fan_out::INTEGER AS risk_score
FROM (
    SELECT wallet_address, max(amount) >= 50000 AS is_whale,
           count(*) FILTER (sent >= 45000 AND sent < 50000) >= 2 AS near_threshold,
           count(address) FILTER (amount > 0) > 0 AS risky_contact,
           sum(received) >= 10000
               AND sum(sent) * 100 BETWEEN sum(received) * 95 AND sum(received) * 100
               AS pass_through,
           wallet_address IN (
               SELECT from_address FROM transfers WHERE from_address <> to_address
               GROUP BY from_address, block_number
               HAVING count(DISTINCT to_address) >= 10) AS fan_out
    FROM legs LEFT JOIN risky_entities ON counterparty = address
    WHERE wallet_address <> counterparty
    GROUP BY wallet_address
)
