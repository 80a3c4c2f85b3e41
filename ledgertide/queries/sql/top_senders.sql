WITH senders AS (
    SELECT row_number() OVER (ORDER BY sum(amount) DESC, from_address)::INTEGER AS place,
           from_address AS wallet_address, count(*) AS total_transfers,
           sum(amount) AS total_usdt_sent, avg(amount) AS avg_transfer_size
    FROM transfer_rows
    GROUP BY from_address
)
SELECT senders.*, coalesce(entity_label, wallet_address) AS entity_label,
       format('${:,.2f}', total_usdt_sent::VARCHAR::DOUBLE) AS total_text,
       format('${:,.2f}', avg_transfer_size) AS avg_text
FROM senders LEFT JOIN known_entities ON wallet_address = address
WHERE place <= 10
ORDER BY place
