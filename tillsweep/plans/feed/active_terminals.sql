SELECT DISTINCT merchant_id, terminal_id FROM ${merchant_transactions}
