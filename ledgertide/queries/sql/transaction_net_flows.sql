SELECT block_number, tx_hash, wallet_address, sum(received - sent) AS net_amount, initiator,
       transfer_count
FROM legs
JOIN (SELECT block_number, tx_hash, count(*) AS transfer_count FROM transfers GROUP BY ALL)
    USING (block_number, tx_hash)
LEFT JOIN (
    SELECT block_number, tx_hash, arg_min(from_address, tx_index) AS initiator
    FROM transactions GROUP BY ALL
) USING (block_number, tx_hash)
GROUP BY ALL
HAVING net_amount <> 0
