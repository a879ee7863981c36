"""Estimate how many recent purchases have not yet arrived from offline terminals.

Uses the additive method from insurance loss reserving. For a three-day-old date, for example,
older dates give the ratio of rows arriving at each longer delay to rows arriving within three days.
All observed rows and delays are included. Incorrect terminal clocks do not bias the estimate: they
assign rows to dates with no on-time arrivals, and those dates do not inform the ratio.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from tillsweep.functions.nulls import all_not_null, total
from tillsweep.functions.rules import is_purchase
from tillsweep.functions.times import truncate_to_date
from tillsweep.operators.calendar import Period
from tillsweep.sources.scratch import materialize

ESTIMATED_DAYS = 7


def estimate_late_arrivals(
    transactions: DataFrame, cut_off: date, num_days: int = ESTIMATED_DAYS
) -> DataFrame:
    """Estimate the final purchase count for each of the `num_days` days before `cut_off`.

    The estimate uses only rows delivered before the cut-off. `final_count` also includes later
    deliveries, for backtesting.
    """
    last_day = cut_off - timedelta(1)
    txn_date = truncate_to_date("txn_ts")
    download_date = truncate_to_date("download_ts")
    is_seen = col("is_seen")
    delay_triangle = materialize(
        transactions.where(
            is_purchase() & (txn_date < cut_off) & all_not_null("download_ts")
        )
        .groupBy(
            datediff(lit(last_day), txn_date).alias("age"),
            greatest(datediff(download_date, txn_date), lit(0)).alias("delay"),
            (download_date < cut_off).alias("is_seen"),
        )
        .count()
    )
    counts = delay_triangle.groupBy("age").agg(
        total("count", is_seen).alias("seen_count"), total("count").alias("final_count")
    )
    recent_period = Period(cut_off - timedelta(num_days), last_day)
    return (
        recent_period.calendar(transactions.sparkSession, "txn_date")
        .withColumn("age", datediff(lit(last_day), "txn_date"))
        .join(counts, "age", "left")
        .join(
            _compute_development_factors(delay_triangle.where(is_seen), num_days),
            "age",
            "left",
        )
        .fillna(0)
        .select(
            "txn_date",
            "seen_count",
            "final_count",
            (col("seen_count") * (1 + col("growth"))).alias("estimated_count"),
        )
    )


def _compute_development_factors(delay_triangle: DataFrame, num_days: int) -> DataFrame:
    """Return the expected ratio of outstanding to observed rows for each age below `num_days`."""
    target_age, step = col("target"), col("step")
    is_on_time = col("delay") <= target_age
    # On-time rows are exposure for all delays up to their age; late rows count at their own delay.
    exposure = F.sum("prompt").over(Window.partitionBy(target_age).orderBy(step.desc()))
    return (
        delay_triangle.withColumn(
            "target", explode(sequence(lit(0), lit(num_days - 1)))
        )
        .groupBy(
            target_age,
            when(is_on_time, col("age")).otherwise(col("delay")).alias("step"),
        )
        .agg(
            total("count", is_on_time).alias("prompt"),
            total("count", ~is_on_time).alias("later"),
        )
        .withColumn("ratio", try_divide("later", exposure))
        .groupBy(target_age.alias("age"))
        .agg(total("ratio").alias("growth"))
    )
