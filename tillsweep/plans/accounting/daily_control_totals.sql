SELECT created_ts::DATE AS business_date, count(*) FILTER (tran_code = 50) AS credit_count,
    count(*) - credit_count AS debit_count, count(*) AS record_count,
    coalesce(sum(amount_cents) FILTER (tran_code = 50), 0)::BIGINT AS credit_cents,
    coalesce(sum(amount_cents), 0)::BIGINT - credit_cents AS debit_cents,
    credit_cents - debit_cents AS net_cents, net_cents = 0 AS balanced
FROM ledger_entries
GROUP BY business_date
