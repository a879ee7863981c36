"""Wall-clock arithmetic on `timestamp_ntz`, unaffected by the session's time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    element_at,
    expr,
    floor,
    hour,
    lit,
    lpad,
    make_dt_interval,
    trunc,
    year,
)

SECONDS_PER_DAY = 86_400

# Locale-independent month abbreviations used in reports.
_MONTH_ABBREVIATIONS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal, avoiding the time zone conversion that `lit` applies."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_interval(seconds: int) -> Column:
    """Build an interval literal to add to timestamps or compare with their difference."""
    return expr(f"INTERVAL {seconds:d} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, rounded towards negative infinity."""
    return floor((end - start).cast("decimal(18,6)")).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)


def truncate_to_date(col_name: str) -> Column:
    return col(col_name).cast("date")


def month_of(col_name: str) -> Column:
    """Truncate a timestamp column to the first day of the month."""
    return trunc(truncate_to_date(col_name), "month")


def truncate_to_hour(col_name: str) -> Column:
    """Truncate a timestamp column to the start of the hour."""
    return truncate_to_date(col_name).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(col_name)
    )


def format_report_date(day: Column) -> Column:
    """Format a date for reports, e.g. `05-JAN-2024`."""
    return concat(
        lpad(dayofmonth(day).cast("string"), 2, "0"),
        element_at(lit([f"-{month}-" for month in _MONTH_ABBREVIATIONS]), F.month(day)),
        lpad(year(day).cast("string"), 4, "0"),
    )
