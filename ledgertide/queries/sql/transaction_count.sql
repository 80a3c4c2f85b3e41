SELECT count(*) AS tx_count FROM eth_transactions
