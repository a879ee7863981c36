"""Ledger reconciliation and reporting for merchants, treasury and auditors."""
