SELECT * FROM ${settlement_ledger} WHERE tran_code = 50
