WITH shown AS (
    SELECT *, coalesce(entity_label, to_address) AS target,
           if(amount > 0, format('${:,.2f}', amount::VARCHAR::DOUBLE), '—') AS volume
    FROM transfer_rows LEFT JOIN known_entities ON to_address = address
)
SELECT row_number() OVER (
           ORDER BY sent.amount DESC, sent.block_number, sent.log_index,
                    onward.amount DESC, onward.block_number, onward.log_index
       )::INTEGER AS place,
       coalesce(origin.entity_label, sent.from_address) AS source_entity,
       sent.target AS hop_1_target, sent.volume AS hop_1_vol,
       coalesce(onward.target, 'No Outbound Transfer Logged') AS hop_2_target,
       coalesce(onward.volume, '—') AS hop_2_vol
FROM shown sent
LEFT JOIN shown onward ON onward.from_address = sent.to_address
LEFT JOIN known_entities origin ON sent.from_address = origin.address
WHERE sent.from_address = '0xe3ea6b49b5ef152d444b79be6a2507c36cf400b3'
QUALIFY place <= 20
ORDER BY place
