SELECT * FROM txn_feed
