SELECT delivery_id, requested_block AS block_number, 'transaction' AS kind,
       tx_index AS item_index, fault AS reason
FROM checked_transactions WHERE fault IS NOT NULL
UNION ALL
SELECT delivery_id, requested_block, 'transfer', log_index, fault
FROM transfer_logs WHERE delivery_id IS NOT NULL AND is_usdt AND fault IS NOT NULL
UNION ALL
SELECT delivery_id, requested_block, 'logs', NULL, 'logs_missing' FROM blocks WHERE NOT has_logs
UNION ALL
SELECT delivery_id, requested_block, 'envelope', NULL, if(payload IS NULL, 'no_reply', 'unreadable')
FROM deliveries WHERE block_number IS NULL
