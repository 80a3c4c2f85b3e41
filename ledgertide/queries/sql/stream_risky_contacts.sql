SELECT block_number, log_index, if(is_sender, 'sender', 'recipient') AS side,
       address AS risky_address, entity_label, category, counterparty, amount
FROM legs JOIN risky_entities ON wallet_address = address
