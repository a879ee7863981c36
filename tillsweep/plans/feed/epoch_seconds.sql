SELECT *, floor(epoch(txn_ts))::BIGINT AS txn_epoch_s,
    floor(epoch(download_ts))::BIGINT AS download_epoch_s
FROM txn_feed
