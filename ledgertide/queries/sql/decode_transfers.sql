SELECT * FROM feed_transfers
