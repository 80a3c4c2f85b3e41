SELECT block_number, amount AS usdt_amount, from_address, to_address, tx_hash,
       coalesce(sender.entity_label, from_address) AS from_entity,
       coalesce(recipient.entity_label, to_address) AS to_entity,
       format('${:,.2f}', amount::VARCHAR::DOUBLE) AS amount_text
FROM transfer_rows
LEFT JOIN known_entities sender ON from_address = sender.address
LEFT JOIN known_entities recipient ON to_address = recipient.address
WHERE amount >= 50000
ORDER BY block_number DESC, amount DESC, log_index
