SELECT *, format('{:,}', total_eth_txs) AS eth_txs_text,
       format('{:,}', total_usdt_txs) AS usdt_txs_text,
       format('${:,.2f}', total_usdt_vol::VARCHAR::DOUBLE) AS usdt_vol_text,
       format('{:,}', total_alerts) AS alerts_text
FROM (
    SELECT (SELECT count(*) FROM eth_transactions) AS total_eth_txs, count(*) AS total_usdt_txs,
           coalesce(sum(amount), 0) AS total_usdt_vol,
           count(*) FILTER (amount >= 50000) AS total_alerts
    FROM token_transfers
)
