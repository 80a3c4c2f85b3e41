SELECT block_number, log_index, format('#{:,}', block_number) AS block_text,
       format('${:,.2f} USDT', amount::VARCHAR::DOUBLE) AS amount_text,
       from_address AS sender, to_address AS receiver,
       'https://etherscan.io/tx/' || tx_hash AS tx_link
FROM transfer_rows
WHERE amount >= 50000
