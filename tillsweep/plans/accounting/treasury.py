"""Identify the largest and outlier payouts for treasury to review before daily sign-off."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    row_number,
    size,
    sort_array,
)

from tillsweep.functions.nulls import all_not_null
from tillsweep.functions.rules import is_credit
from tillsweep.functions.times import truncate_to_date

TOP_PAYEES = 10
BASELINE_PAY_DAYS = 9
OUTLIER_FACTOR = 5


def aggregate_daily_payouts(ledger: DataFrame) -> DataFrame:
    """Sum credits by merchant and business date."""
    return (
        ledger.where(
            is_credit() & all_not_null("merchant_id", "created_ts", "amount_cents")
        )
        .groupBy("merchant_id", truncate_to_date("created_ts").alias("business_date"))
        .agg(F.sum("amount_cents").alias("paid_cents"))
    )


def rank_largest_payouts(ledger: DataFrame, top_n: int = TOP_PAYEES) -> DataFrame:
    """Return each day's `top_n` payees by amount, with their share of that day's credits.

    The rank is the only window function, so Spark keeps just the `top_n` rows of each task before
    the shuffle and never moves a full day's rows into one partition.
    """
    daily_payouts = aggregate_daily_payouts(ledger).where(col("paid_cents") > 0)
    rank_window = Window.partitionBy("business_date").orderBy(
        desc("paid_cents"), "merchant_id"
    )
    day_totals = daily_payouts.groupBy("business_date").agg(
        F.sum("paid_cents").alias("day_cents")
    )
    return (
        daily_payouts.withColumn("payout_rank", row_number().over(rank_window))
        .where(col("payout_rank") <= top_n)
        .join(day_totals, "business_date")
        .select(
            "business_date",
            "payout_rank",
            "merchant_id",
            "paid_cents",
            (col("paid_cents") / col("day_cents")).alias("day_share"),
        )
    )


def payout_outliers(
    ledger: DataFrame,
    baseline_days: int = BASELINE_PAY_DAYS,
    factor: int = OUTLIER_FACTOR,
) -> DataFrame:
    """Find daily payouts that exceed `factor` times the merchant's rolling median.

    The median covers the previous `baseline_days` pay days. Credits are aggregated first, so a
    merchant has at most one row per calendar day, however often it was credited.
    """
    window = Window.partitionBy("merchant_id").orderBy("business_date")
    paid = col("paid_cents")
    median = col("usual_cents")
    return (
        aggregate_daily_payouts(ledger)
        .withColumn(
            "recent", collect_list(paid).over(window.rowsBetween(-baseline_days, -1))
        )
        .where(size("recent") == baseline_days)
        .withColumn("usual_cents", get(sort_array("recent"), baseline_days // 2))
        .where((median > 0) & (paid > factor * median))
        .select(
            "merchant_id", "business_date", paid, median, (paid / median).alias("ratio")
        )
    )
