WITH pairs AS (
    SELECT row_number() OVER (
               ORDER BY sent.amount DESC, sent.block_number, sent.log_index,
                        onward.amount DESC, onward.block_number, onward.log_index
           )::INTEGER AS place,
           sent.from_address AS source_wallet,
           sent.to_address AS hop_1_recipient, sent.amount AS hop_1_amount,
           onward.to_address AS hop_2_recipient, onward.amount AS hop_2_amount
    FROM transfer_rows sent LEFT JOIN transfer_rows onward ON onward.from_address = sent.to_address
    WHERE sent.from_address = '0xe3ea6b49b5ef152d444b79be6a2507c36cf400b3'
)
SELECT pairs.*, coalesce(origin.entity_label, source_wallet) AS source_label,
       coalesce(middle.entity_label, hop_1_recipient) AS hop_1_label,
       coalesce(target.entity_label, hop_2_recipient, 'No Outbound Transfer Logged') AS hop_2_label
FROM pairs
LEFT JOIN known_entities origin ON source_wallet = origin.address
LEFT JOIN known_entities middle ON hop_1_recipient = middle.address
LEFT JOIN known_entities target ON hop_2_recipient = target.address
WHERE place <= 20
ORDER BY place
