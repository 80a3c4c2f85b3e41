SELECT block_number, tx_hash, to_address, value_eth, gas_price_gwei,
       coalesce(entity_label, to_address, 'No Outbound Transfer Logged') AS to_label
FROM transaction_rows LEFT JOIN known_entities ON to_address = address
WHERE from_address = '0xe3ea6b49b5ef152d444b79be6a2507c36cf400b3'
ORDER BY block_number DESC, tx_index
