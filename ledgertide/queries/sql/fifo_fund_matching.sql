-- Receipts, and the covered parts of payments, are each laid end to end; matches are overlaps.
WITH totals AS (
    SELECT *, sum(received) OVER so_far AS total_in, sum(sent) OVER so_far AS total_out
    FROM legs WHERE amount > 0 AND wallet_address <> counterparty
    WINDOW so_far AS (PARTITION BY wallet_address ORDER BY moment)
), covered AS (
    SELECT *, total_out - greatest(0, max(total_out - total_in) OVER so_far) AS spent
    FROM totals
    WINDOW so_far AS (PARTITION BY wallet_address ORDER BY moment)
), paid AS (
    SELECT *, lag(spent, 1, 0) OVER (PARTITION BY wallet_address ORDER BY moment) AS spent_before
    FROM covered WHERE is_sender
)
SELECT * FROM (
    SELECT wallet_address, paid.block_number AS out_block, paid.log_index AS out_log_index,
           got.block_number AS in_block, got.log_index AS in_log_index,
           least(spent, got.total_in) - greatest(spent_before, got.total_in - got.amount)
               AS matched_amount
    FROM paid JOIN totals got USING (wallet_address)
    WHERE NOT got.is_sender AND spent_before < got.total_in AND spent > got.total_in - got.amount
    UNION ALL
    SELECT wallet_address, block_number, log_index, NULL, NULL, amount - (spent - spent_before)
    FROM paid
)
WHERE matched_amount > 0
