WITH records AS (
    SELECT from_address AS wallet_address, 'ETH' AS asset, block_number, tx_index AS item_index,
           tx_hash, true AS is_sender, to_address AS counterparty, value_eth
    FROM transactions
    UNION ALL BY NAME
    SELECT wallet_address, 'USDT' AS asset, block_number, log_index AS item_index, tx_hash,
           is_sender, counterparty, amount
    FROM legs
)
SELECT DISTINCT wallet_address, asset, block_number, item_index, tx_hash,
       CASE WHEN counterparty = wallet_address THEN 'self' WHEN is_sender THEN 'out' ELSE 'in' END
           AS direction,
       counterparty,
       coalesce(entity_label, counterparty, 'No Outbound Transfer Logged') AS counterparty_label,
       value_eth, amount
FROM records LEFT JOIN known_entities ON counterparty = address
WHERE wallet_address IN (SELECT address FROM lookups)
