WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT unnest([from_address, to_address]) AS near,
           unnest([to_address, from_address]) AS far
    FROM unlisted_payments
), smallest (wallet_address, network_id) USING KEY (wallet_address) AS (
    SELECT DISTINCT wallet_address, wallet_address FROM legs
    WHERE wallet_address NOT IN (SELECT address FROM known_entities)
    UNION ALL
    SELECT far, min(changed.network_id)
    FROM smallest changed
    JOIN links ON near = changed.wallet_address
    JOIN recurring.smallest known ON far = known.wallet_address
    WHERE changed.network_id < known.network_id
    GROUP BY far
)
SELECT *, count(*) OVER (PARTITION BY network_id) AS network_size FROM smallest
