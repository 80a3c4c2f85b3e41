SELECT (SELECT count(*) FROM eth_transactions) AS total_eth_txs, count(*) AS total_usdt_txs,
       coalesce(sum(amount), 0) AS total_usdt_vol, count(*) FILTER (amount >= 50000) AS total_alerts
FROM token_transfers
