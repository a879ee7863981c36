"""Merchant payouts: the accounting books, settlement logic, and the once-a-day job that runs it."""
