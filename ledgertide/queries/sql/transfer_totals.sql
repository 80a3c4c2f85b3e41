SELECT count(*) AS transfer_count, coalesce(sum(amount), 0) AS total_volume FROM token_transfers
