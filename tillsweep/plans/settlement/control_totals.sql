SELECT count(*) AS record_count,
    coalesce(sum(amount_cents) FILTER (tran_code = 50), 0)::BIGINT AS credit_cents,
    coalesce(sum(amount_cents) FILTER (tran_code = 13), 0)::BIGINT AS debit_cents,
    credit_cents - debit_cents AS net_cents
FROM ${settlement_ledger}
