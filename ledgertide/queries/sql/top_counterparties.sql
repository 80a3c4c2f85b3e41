SELECT wallet_address,
       row_number() OVER (
           PARTITION BY wallet_address ORDER BY sum(amount) DESC, counterparty)::INTEGER AS place,
       counterparty, sum(sent) AS usdt_sent, sum(received) AS usdt_received,
       count(*) AS transfer_count
FROM legs
WHERE wallet_address <> counterparty
GROUP BY wallet_address, counterparty
QUALIFY place <= 3
