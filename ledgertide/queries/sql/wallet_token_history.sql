SELECT block_number, tx_hash, from_address, to_address, amount,
       coalesce(sender.entity_label, from_address) AS from_label,
       coalesce(recipient.entity_label, to_address) AS to_label,
       format('${:,.2f}', amount::VARCHAR::DOUBLE) AS amount_text
FROM transfer_rows
LEFT JOIN known_entities sender ON from_address = sender.address
LEFT JOIN known_entities recipient ON to_address = recipient.address
WHERE '0xe3ea6b49b5ef152d444b79be6a2507c36cf400b3' IN (from_address, to_address)
ORDER BY block_number DESC, log_index
