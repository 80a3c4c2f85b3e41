WITH senders AS (
    SELECT row_number() OVER (ORDER BY avg(gas_price_gwei) DESC, from_address)::INTEGER AS place,
           from_address AS wallet_address, count(*) AS total_txs,
           avg(gas_price_gwei) AS avg_gas_gwei, max(gas_price_gwei) AS max_gas_gwei
    FROM transaction_rows
    GROUP BY from_address
)
SELECT senders.*, coalesce(entity_label, wallet_address) AS entity_label,
       format('{:,.2f} Gwei', avg_gas_gwei) AS avg_text,
       format('{:,.2f} Gwei', max_gas_gwei::VARCHAR::DOUBLE) AS max_text
FROM senders LEFT JOIN known_entities ON wallet_address = address
WHERE place <= 10
ORDER BY place
