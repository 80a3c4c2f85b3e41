-- Unbounded integers can be added but not multiplied, so each value is built bit by bit.
WITH amounts AS (
    SELECT contract_address, lpad(data_text[3:], 64, '0') AS word
    FROM transfer_logs
    WHERE delivery_id IS NULL AND data_text SIMILAR TO '0x[0-9a-f]{1,64}'
), numbers AS (
    SELECT *, list_reduce(
        [digit::BIGNUM FOR digit IN split('0' || ltrim(unhex(word)::BIT::VARCHAR, '0'), '')],
        lambda value, digit: value + value + digit) AS raw
    FROM amounts
)
SELECT contract_address, count(*) AS transfer_count, sum(raw)::VARCHAR AS total_raw,
       arg_max(raw::VARCHAR, word) AS max_raw
FROM numbers
GROUP BY contract_address
