SELECT address, entity_label, category, update_id
FROM valid_edits
QUALIFY row_number() OVER (PARTITION BY address ORDER BY effective_block DESC, update_id DESC) = 1
    AND NOT is_removal
UNION ALL
SELECT address, entity_label, category, NULL
FROM known_entities ANTI JOIN valid_edits USING (address)
