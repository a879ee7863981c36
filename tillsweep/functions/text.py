"""Fixed-width field formatting. Widths are in code points, and nulls are rendered as spaces."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    length,
    lit,
    lpad,
    raise_error,
    replace,
    rpad,
    translate,
    when,
)


def spaces(width: int) -> Column:
    return lit(" " * width)


def is_digits(value: Column, min_length: int, max_length: int) -> Column:
    """Check that the value is `min_length` to `max_length` ASCII digits; false for null."""
    return coalesce(value.rlike(rf"\A[0-9]{{{min_length},{max_length}}}\z"), lit(False))


def ascii_upper(value: Column) -> Column:
    return translate(value, string.ascii_lowercase, string.ascii_uppercase)


def replace_line_breaks(value: Column) -> Column:
    """Replace each line feed and carriage return with a space."""
    return replace(replace(value, lit("\n"), spaces(1)), lit("\r"), spaces(1))


def left_aligned(value: Column, width: int) -> Column:
    """Right-pad to at least `width`; longer values are not truncated."""
    text = _to_string_or_empty(value)
    return rpad(text, _padded_length(width, text), " ")


def right_aligned(value: Column, width: int) -> Column:
    """Left-pad to at least `width`; longer values are not truncated."""
    text = _to_string_or_empty(value)
    return lpad(text, _padded_length(width, text), " ")


def pad_or_truncate(value: Column, width: int) -> Column:
    """Right-pad or truncate to exactly `width`."""
    return rpad(_to_string_or_empty(value), width, " ")


def zero_pad(value: Column, width: int, field_name: str) -> Column:
    """Zero-pad a digit string to exactly `width`.

    Any value that is not 1 to `width` digits fails the job, because truncating a number would
    produce an incorrect payment.
    """
    text = _to_string_or_empty(value)
    error_message = concat(
        lit(f"{field_name} must be 1 to {width} digits, got '"), text, lit("'")
    )
    return when(is_digits(text, 1, width), lpad(text, width, "0")).otherwise(
        raise_error(error_message)
    )


def _to_string_or_empty(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(""))


def _padded_length(width: int, text: Column) -> Column:
    return greatest(length(text), lit(width))
