SELECT wallet_address, block_number, sum(received - sent) AS net_change,
       sum(sum(received - sent)) OVER (PARTITION BY wallet_address ORDER BY block_number)
           AS running_balance
FROM legs
GROUP BY wallet_address, block_number
