SELECT * EXCLUDE (finding) FROM ${ledger_stamp_reconciliation} WHERE finding <> 'ok'
