SELECT lookup_id, address_text,
       coalesce(entity_label, nullif(address_text, ''), 'No Outbound Transfer Logged')
           AS entity_label
FROM lookups LEFT JOIN known_entities USING (address)
