"""Single-pass replay of the settlement rule over the full transaction history.

Whether a payment is made on a given day depends on the balance carried forward from earlier days,
a recurrence that window functions cannot express. Merchants are independent and have at most one
total per day of the period, so each merchant's days are collected into a small array and folded
with `F.aggregate`.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    inline,
    lag,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tillsweep.functions.nulls import total
from tillsweep.functions.times import truncate_to_date
from tillsweep.operators.calendar import Period
from tillsweep.operators.joins import sum_by_merchant

CANDIDATE_MINIMUMS = (0, 1_000, 2_000, 5_000, 10_000)


def replay_payments(
    transactions: DataFrame, owners: DataFrame, period: Period, minimum_cents: int
) -> DataFrame:
    """Compute the payments daily runs would have made, ignoring settled status and bank details."""
    window = Window.partitionBy("merchant_id").orderBy("business_date", "is_sweep")
    txns_since_last_payment = col("rows_so_far") - lag("rows_so_far", default=0).over(
        window
    )
    return (
        _simulate_daily_settlement(
            _collect_payable_days(transactions, owners, period), lit(minimum_cents)
        )
        .withColumn("rows_so_far", F.sum("rows").over(window))
        .where("is_paid")
        .select(
            "business_date",
            "merchant_id",
            col("due_cents").alias("amount_cents"),
            txns_since_last_payment.alias("txn_count"),
        )
    )


def compare_minimums(
    transactions: DataFrame,
    owners: DataFrame,
    period: Period,
    minimums: Sequence[int] = CANDIDATE_MINIMUMS,
) -> DataFrame:
    """Compute the payments made and balances held for each candidate minimum and day.

    A merchant's held balance changes only on its simulated days, so the deltas are summed by day
    and then accumulated over the calendar. Inactive days need no per-merchant rows.
    """
    keys = ["minimum_cents", "business_date"]
    exploded_minimums = explode(lit(sorted(set(minimums))).cast("array<bigint>"))
    held_before = greatest("carried_cents", lit(0))
    held_after = when(col("is_paid"), 0).otherwise(greatest("due_cents", lit(0)))
    daily_df = (
        _simulate_daily_settlement(
            _collect_payable_days(transactions, owners, period), exploded_minimums
        )
        .groupBy(*keys)
        .agg(
            count_if("is_paid").alias("payment_count"),
            total("due_cents", col("is_paid")).alias("paid_cents"),
            (count_if(held_after > 0) - count_if(held_before > 0)).alias(
                "held_merchants"
            ),
            F.sum(held_after - held_before).alias("held_cents"),
        )
    )
    window = Window.partitionBy("minimum_cents").orderBy("business_date")
    return (
        period.calendar(transactions.sparkSession)
        .withColumn("minimum_cents", exploded_minimums)
        .join(daily_df, keys, "left")
        .fillna(0)
        .withColumns(
            {
                name: F.sum(name).over(window)
                for name in ("held_merchants", "held_cents")
            }
        )
    )


def _collect_payable_days(
    transactions: DataFrame, owners: DataFrame, period: Period
) -> DataFrame:
    """Collect each merchant's download dates and the month ends into a sorted `days` array.

    Downloads before the period count toward its first day. Each month end adds a sweep: a
    zero-amount entry that sorts after that day's download and is exempt from the minimum.
    """

    def build_entry(
        day: Column, is_sweep: bool, cents: Column, txn_count: Column
    ) -> Column:
        fields = {
            "business_date": day,
            "is_sweep": lit(is_sweep),
            "cents": cents,
            "rows": txn_count,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    download_date = truncate_to_date("download_ts")
    downloaded_df = transactions.where(download_date <= period.last)
    daily_df = sum_by_merchant(
        downloaded_df.withColumn("day", greatest(download_date, lit(period.first))),
        owners,
        by=["day"],
        cents=total("amount_cents"),
        rows=count("*"),
    )
    zero = lit(0).cast("long")
    month_ends = [day for day in period.days() if (day + timedelta(1)).day == 1]
    sweeps = array(*(build_entry(lit(day), True, zero, zero) for day in month_ends))
    days = collect_list(build_entry(col("day"), False, col("cents"), col("rows")))
    return daily_df.groupBy("merchant_id").agg(
        sort_array(concat(days, sweeps)).alias("days")
    )


def _simulate_daily_settlement(
    merchant_days_df: DataFrame, minimum_cents: Column
) -> DataFrame:
    """Explode `days` into rows with the carried-forward balance, amount due and `is_paid` flag."""

    def is_paid(amount_due: Column, is_sweep: Column) -> Column:
        return amount_due > when(is_sweep, 0).otherwise(col("minimum_cents"))

    def append_balance(acc: Column, day: Column) -> Column:
        amount_due = element_at(acc, -1) + day["cents"]
        return concat(
            acc,
            array(when(is_paid(amount_due, day["is_sweep"]), 0).otherwise(amount_due)),
        )

    initial_balances = lit([0]).cast("array<bigint>")
    opening_balances = F.slice(
        aggregate("days", initial_balances, append_balance), 1, size("days")
    )
    exploded_days = inline(arrays_zip("days", opening_balances)).alias(
        "day", "carried_cents"
    )
    return (
        merchant_days_df.withColumn("minimum_cents", minimum_cents)
        .select("merchant_id", "minimum_cents", exploded_days)
        .select("merchant_id", "minimum_cents", "day.*", "carried_cents")
        .withColumn("due_cents", col("carried_cents") + col("cents"))
        .withColumn("is_paid", is_paid(col("due_cents"), col("is_sweep")))
    )
