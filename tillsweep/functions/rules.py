"""Core business rules for transactions and ledger entries."""

from pyspark.sql import Column
from pyspark.sql.functions import col, last_day, when

# The bank's transaction codes.
CREDIT_CODE = 50
DEBIT_CODE = 13


def is_credit() -> Column:
    """Check for a merchant credit (code 50). Any other code, including null, is a debit."""
    return col("tran_code").eqNullSafe(CREDIT_CODE)


def is_settled() -> Column:
    """Check whether a transaction has been assigned its payment's lodgement number."""
    return col("lodgement_nr").isNotNull()


def is_purchase() -> Column:
    return col("amount_cents") > 0


def is_refund() -> Column:
    """Check for a negative amount. This also matches reloads, as both add funds to the card."""
    return col("amount_cents") < 0


def payout_threshold(day: Column, minimum_cents: Column | int) -> Column:
    """Return the total a merchant must exceed to be paid: 0 at month end, else the minimum."""
    return when(day == last_day(day), 0).otherwise(minimum_cents).cast("long")
