WITH RECURSIVE peelers AS MATERIALIZED (
    SELECT got.to_address AS wallet, got.from_address AS payer, got.amount AS receipt,
           peel.amount AS peeled, bulk.to_address AS payee, bulk.amount AS passed
    FROM (SELECT * FROM payments QUALIFY count(*) OVER (PARTITION BY to_address) = 1) got
    JOIN (SELECT * FROM payments QUALIFY count(*) OVER (PARTITION BY from_address) = 2) bulk
      ON bulk.from_address = got.to_address AND bulk.moment > got.moment
    JOIN payments peel ON peel.from_address = got.to_address AND peel.moment > got.moment
    WHERE peel.amount < bulk.amount AND bulk.amount * 10 BETWEEN got.amount * 8 AND got.amount * 10
), chains AS (
    SELECT wallet AS first_wallet, 1::BIGINT AS wallet_count, payer AS origin_wallet,
           receipt AS amount_in, peeled AS peeled_total, payee AS final_recipient,
           passed AS amount_out
    FROM peelers WHERE wallet NOT IN (SELECT payee FROM peelers)
    UNION ALL
    SELECT first_wallet, wallet_count + 1, origin_wallet, amount_in, peeled_total + peeled, payee,
           passed
    FROM chains JOIN peelers ON wallet = final_recipient
)
SELECT * FROM chains
WHERE wallet_count >= 3 AND final_recipient NOT IN (SELECT wallet FROM peelers)
