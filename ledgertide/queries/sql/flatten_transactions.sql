SELECT * FROM feed_transactions
