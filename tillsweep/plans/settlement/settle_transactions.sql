SELECT * FROM ${settlement_ledger}
