WITH sizeable AS (SELECT * FROM payments WHERE amount >= 10000)
SELECT sent.block_number, sent.log_index, sent.from_address, sent.to_address, sent.amount,
       back.block_number AS return_block, back.log_index AS return_log_index,
       back.amount AS returned_amount
FROM sizeable sent ASOF JOIN sizeable back
  ON back.from_address = sent.to_address AND back.to_address = sent.from_address
 AND sent.moment < back.moment
WHERE back.block_number <= sent.block_number + 7200
  AND back.amount * 10 BETWEEN sent.amount * 9 AND sent.amount * 10
