SELECT wallet_address, sum(received) AS usdt_received, sum(sent) AS usdt_sent,
       sum(received - sent) AS net_balance, count(DISTINCT moment) AS transfer_count,
       max(block_number) AS last_block
FROM legs
GROUP BY wallet_address
