SELECT row_number() OVER (ORDER BY amount DESC, block_number, log_index)::INTEGER AS place,
       block_number, tx_hash, from_address, to_address, round(amount, 2) AS usdt_amount
FROM transfer_rows
QUALIFY place <= 5
ORDER BY place
