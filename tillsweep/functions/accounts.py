"""Validate and format bank details: a six-digit branch code (BSB) and up to nine account digits."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, lpad, ltrim, substring, when

from tillsweep.functions.text import is_digits

BSB_DIGITS = 6
ACCOUNT_DIGITS = 9


def account_validation_error() -> Column:
    """Return the first validation error for `bsb` and `account_nr`, or null if both are valid."""
    bsb, account = col("bsb"), col("account_nr")
    return (
        when(bsb.isNull(), "no_bsb")
        .when(~is_digits(bsb, BSB_DIGITS, BSB_DIGITS), "bad_bsb")
        .when(account.isNull(), "no_account")
        .when(~is_digits(account, 1, ACCOUNT_DIGITS), "bad_account")
    )


def has_sound_account() -> Column:
    return account_validation_error().isNull()


def bsb_text() -> Column:
    """Format `bsb` with a hyphen, e.g. `062000` becomes `062-000`."""
    return concat(substring("bsb", 1, 3), lit("-"), substring("bsb", 4, 3))


def padded_account() -> Column:
    """Zero-pad a valid `account_nr` to the bank's nine-digit format."""
    return lpad("account_nr", ACCOUNT_DIGITS, "0")


def normalized_account() -> Column:
    """Strip leading zeros from `account_nr` to normalize it for comparison."""
    return ltrim("account_nr", lit("0"))
