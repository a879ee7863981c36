"""Forecast each merchant's revenue for the coming week, to plan funding of the payer's account.

The daily forecast is the merchant's expected purchase count for that weekday times its typical
purchase amount. Using counts and a median amount stops a single mis-keyed amount from carrying
into next week, which is the main source of error in a seasonal naive forecast.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    datediff,
    inline,
    lit,
    median,
    pmod,
    struct,
    when,
)

from tillsweep.functions.nulls import total
from tillsweep.functions.rules import is_purchase
from tillsweep.functions.times import truncate_to_date
from tillsweep.operators.joins import sum_by_merchant

WEEK_DAYS = 7
# Exponential decay over the full history: each week's weight relative to the following week.
WEEKLY_DECAY = 0.85
# Pseudo-count spread evenly over the week, to stabilize estimates for low-volume merchants.
SMOOTHING_PURCHASES = 10


def forecast_week(
    transactions: DataFrame, owners: DataFrame, first_day: date
) -> DataFrame:
    """Forecast the seven days starting on `first_day`, using only earlier transactions.

    `actual_cents` is the day's actual revenue, and `baseline_cents` is the revenue a week earlier.
    """
    offset = col("offset")
    days_from_start = datediff(truncate_to_date("txn_ts"), lit(first_day))
    purchases = transactions.where(
        is_purchase() & (truncate_to_date("txn_ts") < first_day + timedelta(WEEK_DAYS))
    )
    daily_totals = sum_by_merchant(
        purchases.withColumn("offset", days_from_start),
        owners,
        by=["offset"],
        purchases=count("*"),
        cents=F.sum("amount_cents"),
    )
    is_history = offset < 0
    weighted_purchases = col("purchases") * F.pow(
        lit(WEEKLY_DECAY), ceil(-offset / WEEK_DAYS) - 1
    )
    weighted_weeks = (1 - F.pow(lit(WEEKLY_DECAY), "weeks_trading")) / (
        1 - WEEKLY_DECAY
    )
    mean_purchase = col("cents") / col("purchases")

    def build_day_struct(days_ahead: int) -> Column:
        same_weekday = pmod(offset, lit(WEEK_DAYS)) == days_ahead
        return struct(
            lit(first_day + timedelta(days_ahead)).alias("forecast_date"),
            total("cents", offset == days_ahead).alias("actual_cents"),
            total("cents", offset == days_ahead - WEEK_DAYS).alias("baseline_cents"),
            total(weighted_purchases, is_history & same_weekday).alias("on_weekday"),
        )

    weekday_share = (col("on_weekday") + SMOOTHING_PURCHASES / WEEK_DAYS) / (
        col("in_history") + SMOOTHING_PURCHASES
    )
    expected_purchases = col("in_history") / weighted_weeks * weekday_share
    # Below ln 2 expected purchases, the probability of no purchases exceeds 50%.
    forecast = when(
        expected_purchases >= math.log(2), expected_purchases * col("typical_cents")
    ).otherwise(0.0)
    return (
        daily_totals.groupBy("merchant_id")
        .agg(
            ceil(-F.min(offset) / WEEK_DAYS).alias("weeks_trading"),
            total(weighted_purchases, is_history).alias("in_history"),
            median(when(is_history, mean_purchase)).alias("typical_cents"),
            array(*map(build_day_struct, range(WEEK_DAYS))).alias("week"),
        )
        .where(col("weeks_trading") > 0)
        .select("*", inline("week"))
        .select(
            "merchant_id",
            "forecast_date",
            "actual_cents",
            "baseline_cents",
            forecast.alias("forecast_cents"),
        )
    )
