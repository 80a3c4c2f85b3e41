SELECT (SELECT count(*) FROM eth_transactions) AS tx_count, count(*) AS transfer_count,
       round(coalesce(sum(amount), 0), 2) AS total_volume
FROM token_transfers
