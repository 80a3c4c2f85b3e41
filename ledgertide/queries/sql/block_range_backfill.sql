WITH chosen AS (
    SELECT delivery_id FROM blocks
    QUALIFY row_number() OVER (
        PARTITION BY block_number ORDER BY has_logs DESC, delivery_id DESC) = 1
)
SELECT kind, block_number, item_index, tx_hash, from_address, to_address, value_eth,
       gas_price_gwei, amount
FROM (
    SELECT *, 'transaction' AS kind, tx_index AS item_index FROM feed_transactions
    UNION ALL BY NAME
    SELECT *, 'transfer' AS kind, log_index AS item_index FROM feed_transfers
) JOIN chosen USING (delivery_id)
