SELECT block_number, log_index, from_address AS wallet_address, amount,
       (count(*) OVER history)::INTEGER AS history_count, max(amount) OVER history AS history_max
FROM transfers
WINDOW history AS (
    PARTITION BY from_address ORDER BY moment ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY history_count >= 5 AND amount > 10 * history_max
