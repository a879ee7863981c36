"""Exceptions that stop a job before it makes incorrect payments or publishes invalid output."""


class TillsweepError(Exception):
    """Base class for all errors raised explicitly by this library."""


class InputError(TillsweepError):
    """An input table is missing, has a missing or mistyped column, or contains duplicate keys."""


class SettingError(TillsweepError):
    """A setting, the minimum payout or the payer is missing, conflicting or malformed."""


class SettlementError(TillsweepError):
    """A settlement does not balance or does not fit the payment numbering scheme."""


class StorageError(TillsweepError):
    """A file could not be committed, typically because of a concurrent write conflict."""
