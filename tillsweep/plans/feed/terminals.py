"""Health metrics for the terminals that deliver transactions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lead,
    lit,
    trim,
    unix_date,
    when,
)

from tillsweep.functions.money import integer_divide
from tillsweep.functions.nulls import all_not_null, total
from tillsweep.functions.rules import is_settled
from tillsweep.functions.text import ascii_upper
from tillsweep.functions.times import (
    SECONDS_PER_DAY,
    truncate_to_date,
    seconds_interval,
    seconds_between,
    timestamp_ntz_literal,
)
from tillsweep.operators.joins import lookup_join
from tillsweep.operators.ordered import OrderedGroups, group_sum, row_position

INACTIVITY_DAYS = 7


def active_terminals(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Return each merchant's terminals that have delivered at least one transaction."""
    active_ids = transactions.select("terminal_id").distinct()
    return owners.join(active_ids, "terminal_id").select("merchant_id", "terminal_id")


def summarize_unmatched_amounts(
    transactions: DataFrame, terminals: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Summarize unpaid amounts that settlement skips because the terminal maps to no merchant.

    If an unknown terminal ID matches a known one after trimming and ignoring case, the known ID
    is returned as `likely_terminal_id`.
    """
    unpaid_totals = (
        transactions.where(~is_settled())
        .groupBy("terminal_id")
        .agg(
            count("*").alias("txn_count"),
            total("amount_cents").alias("amount_cents"),
            F.min("txn_ts").alias("first_txn_ts"),
            F.max("txn_ts").alias("last_txn_ts"),
        )
    )
    known_merchants = merchants.select("merchant_id", lit(True).alias("merchant_known"))
    terminal_lookup = lookup_join(terminals, known_merchants, "merchant_id", "left")
    reason = (
        when(col("terminal_id").isNull(), "null_terminal")
        .when(col("terminal_known").isNull(), "unknown_terminal")
        .when(col("merchant_id").isNull(), "no_merchant")
        .otherwise("unknown_merchant")
    )
    normalized_id = ascii_upper(trim("terminal_id"))
    match_candidates = terminals.groupBy(normalized_id.alias("tidy_id")).agg(
        F.min("terminal_id").alias("likely_terminal_id")
    )
    unmatched = (
        unpaid_totals.join(
            terminal_lookup.withColumn("terminal_known", lit(True)),
            "terminal_id",
            "left",
        )
        .where(col("merchant_known").isNull())
        .select("terminal_id", reason.alias("reason"), *unpaid_totals.columns[1:])
        .withColumn("tidy_id", when(col("reason") == "unknown_terminal", normalized_id))
    )
    return lookup_join(unmatched, match_candidates, "tidy_id", "left").drop("tidy_id")


def compute_download_lag(transactions: DataFrame) -> DataFrame:
    """Compute per-terminal lag with exact percentiles; negative lags indicate clock skew."""
    lag = col("lag_s")
    lags = transactions.where(
        all_not_null("terminal_id", "txn_ts", "download_ts")
    ).select(
        "terminal_id",
        "txn_id",
        seconds_between(col("txn_ts"), col("download_ts")).alias("lag_s"),
    )

    def percentile(percent: int) -> Column:
        rank = integer_divide(col("rows") * percent + 99, 100)
        return F.max(when(col("rank") == rank, lag))

    return (
        OrderedGroups.of(lags, ["terminal_id"], ["lag_s", "txn_id"])
        .measure(rank=row_position(), rows=group_sum(lit(1)))
        .rows.groupBy("terminal_id")
        .agg(
            count("*").alias("txn_count"),
            avg(lag).alias("mean_lag_s"),
            percentile(50).alias("median_lag_s"),
            percentile(95).alias("p95_lag_s"),
            F.max(lag).alias("max_lag_s"),
            count_if(lag > SECONDS_PER_DAY).alias("late_count"),
            count_if(lag < 0).alias("negative_count"),
        )
    )


def find_inactive_periods(
    transactions: DataFrame,
    terminals: DataFrame,
    as_of: datetime,
    days: int = INACTIVITY_DAYS,
) -> DataFrame:
    """Find each terminal's delivery gaps longer than `days`; the last may be open-ended.

    Such a gap cannot fit within a bucket of `days` calendar days, so each bucket is aggregated
    to its first and last delivery. Even the busiest terminal then has one row per bucket.
    """
    date_bucket = floor(unix_date(truncate_to_date("download_ts")) / days)
    next_delivery = lead("first_ts").over(
        Window.partitionBy("terminal_id").orderBy("first_ts")
    )
    start = col("silent_from")
    end = coalesce("silent_until", timestamp_ntz_literal(as_of))
    return (
        transactions.where(col("download_ts") <= timestamp_ntz_literal(as_of))
        .groupBy("terminal_id", date_bucket)
        .agg(
            F.min("download_ts").alias("first_ts"),
            F.max("download_ts").alias("silent_from"),
        )
        .withColumn("silent_until", next_delivery)
        .where(end - start > seconds_interval(days * SECONDS_PER_DAY))
        .join(terminals, "terminal_id")
        .select(
            "terminal_id",
            "merchant_id",
            "silent_from",
            "silent_until",
            integer_divide(seconds_between(start, end), SECONDS_PER_DAY).alias(
                "silent_days"
            ),
        )
    )
