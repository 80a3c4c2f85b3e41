WITH bands AS (
    SELECT band_from, lead(band_from) OVER (ORDER BY band_from) AS band_to
    FROM unnest([0, 0.000001, 1, 10, 100, 1000, 10000, 50000, 1000000, 10000000]::DECIMAL(38, 6)[])
        AS bounds (band_from)
)
SELECT band_from, count(amount) AS transfer_count, coalesce(sum(amount), 0) AS usdt_volume,
       count(DISTINCT from_address) AS sender_count,
       usdt_volume / (SELECT nullif(sum(amount), 0) FROM token_transfers) AS volume_share
FROM bands LEFT JOIN transfer_rows ON amount >= band_from AND (amount < band_to) IS NOT FALSE
GROUP BY band_from
