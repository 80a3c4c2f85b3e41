WITH RECURSIVE edges AS MATERIALIZED (
    SELECT * FROM unlisted_payments WHERE amount >= 10000
), reach (origin, target) AS (
    SELECT from_address, to_address FROM edges
    UNION
    SELECT origin, to_address FROM reach JOIN edges ON from_address = target
), members AS (
    SELECT there.origin AS wallet_address, min(there.target) AS group_id, count(*) AS group_size
    FROM reach there JOIN reach back ON back.origin = there.target AND back.target = there.origin
    GROUP BY there.origin
)
SELECT * FROM members JOIN (
    SELECT sender.group_id, sum(amount) AS group_volume
    FROM edges
    JOIN members sender ON from_address = sender.wallet_address
    JOIN members recipient ON to_address = recipient.wallet_address
    WHERE sender.group_id = recipient.group_id
    GROUP BY ALL
) USING (group_id)
