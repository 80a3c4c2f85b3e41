SELECT count(*) AS whale_count FROM token_transfers WHERE amount >= 50000
