-- Each first hop gives at least one pair, so a source's 20 largest are enough.
WITH sent AS (
    SELECT * FROM transfer_rows
    WHERE from_address IN (SELECT address FROM lookups)
    QUALIFY rank() OVER (
        PARTITION BY from_address ORDER BY amount DESC, block_number, log_index) <= 20
), trails AS (
    SELECT row_number() OVER (
               PARTITION BY sent.from_address
               ORDER BY sent.amount DESC, sent.block_number, sent.log_index,
                        onward.amount DESC, onward.block_number, onward.log_index
           )::INTEGER AS place,
           sent.from_address AS source_wallet,
           sent.to_address AS hop_1_recipient, sent.amount AS hop_1_amount,
           onward.to_address AS hop_2_recipient, onward.amount AS hop_2_amount
    FROM sent LEFT JOIN transfer_rows onward ON onward.from_address = sent.to_address
    QUALIFY place <= 20
)
SELECT lookup_id, trails.* FROM lookups JOIN trails ON address = source_wallet
