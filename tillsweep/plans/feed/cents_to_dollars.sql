SELECT *, (SELECT ${dollar_text} FROM (SELECT amount_cents AS cents)) AS amount_dollars
FROM ledger_entries
