"""Conversions between integer cents and dollar strings, without floating-point arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, concat, lit, lpad, regexp_replace, when

_DOLLAR_AMOUNT_PATTERN = r"\A *[+-]?([0-9]+\.?|[0-9]*\.[0-9]{1,2}0*) *\z"


def integer_divide(value: Column, divisor: int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", value, lit(divisor))


def format_dollars(cents: Column) -> Column:
    """Format cents as a dollar string for reports: `123.45`, `.05`, `00.00`, `00-1.50`.

    A zero dollar part is omitted, and zero or negative amounts are prefixed with `00`.
    """
    dollars = F.abs(integer_divide(cents, 100))
    return concat(
        when(cents > 0, "").when(cents == 0, "00").otherwise("00-"),
        when(dollars > 0, dollars.cast("string")).otherwise(""),
        lit("."),
        lpad(F.abs(cents % 100).cast("string"), 2, "0"),
    )


def to_cents(dollars: Column) -> Column:
    """Parse a dollar string, in plain decimal or `format_dollars` format, into cents.

    Return null if the string is not numeric or contains a fraction of a cent.
    """
    normalized = regexp_replace(dollars, r"\A00-", "-")
    return when(
        normalized.rlike(_DOLLAR_AMOUNT_PATTERN),
        (normalized.try_cast("decimal(19,2)") * 100).try_cast("long"),
    )
