SELECT count(*) AS merchant_count FROM ${payable_merchants}
