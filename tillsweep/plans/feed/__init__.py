"""Upstream feed processing: new transaction detection, audits and downstream export."""
