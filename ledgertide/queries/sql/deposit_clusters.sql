WITH RECURSIVE deposits AS (
    SELECT from_address AS wallet_address, any_value(entity_label) AS exchange_label
    FROM payments LEFT JOIN known_entities ON to_address = address
    WHERE from_address NOT IN (SELECT address FROM known_entities)
    GROUP BY from_address
    HAVING count(DISTINCT to_address) = 1 AND any_value(category) = 'exchange'
), links AS MATERIALIZED (
    SELECT DISTINCT unnest([from_address, to_address]) AS near,
           unnest([to_address, from_address]) AS far
    FROM unlisted_payments WHERE to_address IN (SELECT wallet_address FROM deposits)
), smallest (wallet_address, cluster_id) USING KEY (wallet_address) AS (
    SELECT near, near FROM (SELECT near FROM links UNION SELECT wallet_address FROM deposits)
    UNION ALL
    SELECT far, min(changed.cluster_id)
    FROM smallest changed
    JOIN links ON near = changed.wallet_address
    JOIN recurring.smallest known ON far = known.wallet_address
    WHERE changed.cluster_id < known.cluster_id
    GROUP BY far
)
SELECT wallet_address, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       exchange_label
FROM smallest LEFT JOIN deposits USING (wallet_address)
