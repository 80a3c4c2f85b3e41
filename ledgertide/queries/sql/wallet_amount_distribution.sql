SELECT wallet_address, n AS transfer_count, amounts[1] AS min_amount,
       amounts[ceil(25 * n / 100)::BIGINT] AS p25_amount,
       amounts[ceil(50 * n / 100)::BIGINT] AS p50_amount,
       amounts[ceil(75 * n / 100)::BIGINT] AS p75_amount,
       amounts[ceil(99 * n / 100)::BIGINT] AS p99_amount,
       amounts[n] AS max_amount
FROM (
    SELECT from_address AS wallet_address, count(*) AS n, list_sort(list(amount)) AS amounts
    FROM transfers GROUP BY from_address
)
