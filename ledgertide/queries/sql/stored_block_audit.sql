SELECT * FROM (
    SELECT block_number, 'repeated_transactions' AS finding,
           count(*) - count(DISTINCT tx_index) AS affected
    FROM eth_transactions GROUP BY ALL
    UNION ALL
    SELECT block_number, 'repeated_transfers', count(*) - count(DISTINCT log_index)
    FROM token_transfers GROUP BY ALL
    UNION ALL
    SELECT block_number, 'orphan_transfers', count(*)
    FROM transfers ANTI JOIN transactions USING (block_number, tx_hash) GROUP BY ALL
    UNION ALL
    SELECT block_number, 'logs_suspect', count(*)
    FROM transactions ANTI JOIN token_transfers USING (block_number)
    WHERE to_address = '0x7e32b55fb75023c356f7e70d789f72320f16443f' GROUP BY ALL
    UNION ALL
    SELECT block_number, 'no_header', 1
    FROM (SELECT block_number FROM eth_transactions UNION SELECT block_number FROM token_transfers)
    ANTI JOIN block_headers USING (block_number)
    UNION ALL
    SELECT earlier.block_number, 'reorganised', 1
    FROM block_headers earlier JOIN block_headers later
      ON later.block_number = earlier.block_number + 1 AND later.parent_hash <> earlier.block_hash
)
WHERE affected > 0
