WITH names AS (
    SELECT moment, is_sender,
           CASE WHEN is_removal THEN wallet_address
                ELSE coalesce(edit.entity_label, entry.entity_label, wallet_address) END AS name
    FROM legs
    LEFT JOIN known_entities entry ON wallet_address = entry.address
    LEFT JOIN valid_edits edit ON wallet_address = edit.address AND effective_block <= block_number
    WHERE amount >= 50000
    QUALIFY row_number() OVER (
        PARTITION BY moment, is_sender ORDER BY effective_block DESC, update_id DESC) = 1
)
SELECT block_number, log_index, from_address, to_address, amount,
       sender.name AS from_entity, recipient.name AS to_entity
FROM transfers JOIN names sender USING (moment) JOIN names recipient USING (moment)
WHERE sender.is_sender AND NOT recipient.is_sender
