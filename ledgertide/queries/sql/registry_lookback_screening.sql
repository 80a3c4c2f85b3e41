WITH changes AS (
    SELECT address AS changed_address, update_id, effective_block,
           (NOT is_removal AND category IN ('mixer', 'sanctioned', 'theft')) IS TRUE AS is_risky
    FROM valid_edits
    QUALIFY row_number() OVER (
        PARTITION BY address ORDER BY effective_block DESC, update_id DESC) = 1
)
SELECT changed_address, wallet_address, if(is_risky, 'flagged', 'cleared') AS risk_change,
       update_id, count(*) AS transfer_count, sum(sent) AS usdt_sent,
       sum(received) AS usdt_received,
       coalesce(sum(amount) FILTER (block_number >= effective_block), 0) AS usdt_since_edit
FROM changes JOIN legs ON counterparty = changed_address
WHERE is_risky <> (changed_address IN (SELECT address FROM risky_entities))
  AND amount > 0 AND wallet_address <> changed_address
GROUP BY ALL
