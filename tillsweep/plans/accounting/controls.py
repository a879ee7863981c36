"""Reconciliation and audit controls for the ledger and the transaction table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, some, when

from tillsweep.functions.accounts import has_sound_account
from tillsweep.functions.money import integer_divide
from tillsweep.functions.nulls import total
from tillsweep.functions.rules import (
    is_credit,
    is_purchase,
    is_settled,
    payout_threshold,
)
from tillsweep.functions.times import truncate_to_date, month_of
from tillsweep.operators.calendar import Period
from tillsweep.operators.ordered import OrderedGroups, running_sum
from tillsweep.plans.settlement.ledger import control_totals
from tillsweep.plans.settlement.runs import is_successful

SAMPLING_INTERVAL_CENTS = 100_000


def daily_control_totals(ledger: DataFrame) -> DataFrame:
    """Check whether each ledger day balances. Undated entries are grouped under a null date."""
    return (
        ledger.groupBy(truncate_to_date("created_ts").alias("business_date"))
        .agg(
            count_if(is_credit()).alias("credit_count"),
            count_if(~is_credit()).alias("debit_count"),
            *control_totals(),
        )
        .withColumn("balanced", col("net_cents") == 0)
    )


def aggregate_payment_sides(ledger: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count and sum the ledger credits and settled transactions per lodgement number.

    Uses a union and a single aggregation instead of a join, so it works in batch and streaming.
    """
    columns = "lodgement_nr", "amount_cents"
    is_credit_row = col("credited")
    return (
        ledger.where(is_credit())
        .select(*columns, lit(True).alias("credited"))
        .unionByName(transactions.select(*columns, lit(False).alias("credited")))
        .where(isnotnull("lodgement_nr"))
        .groupBy("lodgement_nr")
        .agg(
            count_if(is_credit_row).alias("credit_rows"),
            total("amount_cents", is_credit_row).alias("credit_cents"),
            count_if(~is_credit_row).alias("txn_count"),
            total("amount_cents", ~is_credit_row).alias("txn_cents"),
        )
    )


def classify_payment() -> Column:
    """Return the discrepancy type for a row of `aggregate_payment_sides`, or `ok`."""
    return (
        when(col("credit_rows") == 0, "no_credit")
        .when(col("txn_count") == 0, "no_transactions")
        .when(col("credit_rows") > 1, "repeated_credit")
        .when(col("credit_cents") != col("txn_cents"), "amount_differs")
        .otherwise("ok")
    )


def settlement_position(
    transactions: DataFrame,
    terminals: DataFrame,
    merchants: DataFrame,
    minimum_cents: int,
) -> DataFrame:
    """Aggregate all transactions by download date and state: paid, payable, held or unmatched.

    Rows are pre-aggregated by terminal and then by merchant before each join, so the window that
    computes a merchant's total processes one row per day.
    """
    aggs = F.sum("txn_count").alias("txn_count"), total("amount_cents").alias(
        "amount_cents"
    )
    merchant_balance = F.sum("amount_cents").over(Window.partitionBy("merchant_id"))
    state = (
        when(col("paid"), "paid")
        .when(col("sound_account").isNull(), "unmatched")
        .when(merchant_balance <= minimum_cents, "below_minimum")
        .when(~col("sound_account"), "bad_account")
        .otherwise("payable")
    )
    payees_df = merchants.select(
        "merchant_id", has_sound_account().alias("sound_account")
    )
    return (
        transactions.withColumn("txn_count", lit(1))
        .groupBy(
            truncate_to_date("download_ts").alias("download_date"),
            is_settled().alias("paid"),
            when(~is_settled(), col("terminal_id")).alias("terminal_id"),
        )
        .agg(*aggs)
        .join(terminals, "terminal_id", "left")
        .groupBy("download_date", "paid", "merchant_id")
        .agg(*aggs)
        .join(payees_df, "merchant_id", "left")
        .withColumn("state", state)
        .groupBy("download_date", "state")
        .agg(*aggs)
    )


def run_calendar(
    run_log: DataFrame,
    transactions: DataFrame,
    ledger: DataFrame,
    period: Period,
    minimum_cents: int,
) -> DataFrame:
    """Summarize each day's payout threshold, runs, downloads and payments to show missed days."""

    def aggregate_by_day(df: DataFrame, ts_col: str, *aggs: Column) -> DataFrame:
        return df.groupBy(truncate_to_date(ts_col).alias("business_date")).agg(*aggs)

    day = col("business_date")
    downloaded_df = transactions.where(period.covers("download_ts"))
    credits_df = ledger.where(is_credit() & period.covers("created_ts"))
    daily_df = period.calendar(run_log.sparkSession)
    # Filter runs to the period only at the end, since the last success may precede it.
    for metrics_df in (
        aggregate_by_day(
            run_log,
            "start_ts",
            count("*").alias("runs"),
            some(is_successful()).alias("ok"),
        ),
        aggregate_by_day(downloaded_df, "download_ts", count("*").alias("rows")),
        aggregate_by_day(
            credits_df, "created_ts", F.sum("amount_cents").alias("cents")
        ),
    ):
        daily_df = daily_df.unionByName(metrics_df, allowMissingColumns=True)
    had_success = count_if("ok") > 0
    return (
        daily_df.groupBy(day)
        .agg(
            payout_threshold(day, minimum_cents).alias("minimum_cents"),
            total("runs").alias("attempts"),
            had_success.alias("succeeded"),
            when(had_success, day).alias("last_success"),
            total("rows").alias("downloaded_txns"),
            total("cents").alias("credit_cents"),
        )
        .withColumn("last_success", F.max("last_success").over(Window.orderBy(day)))
        .where(day.between(period.first, period.last))
    )


def error_code_exposure(transactions: DataFrame) -> DataFrame:
    """Aggregate amounts by month, status and error code, and count amount/balance mismatches.

    Settlement pays transactions regardless of these errors; this quantifies the exposure.
    """
    overcharge = col("amount_cents") - (col("old_cents") - col("new_cents"))
    month = month_of("txn_ts").alias("month_start")
    return transactions.groupBy(month, "status", "error_code").agg(
        count("*").alias("txn_count"),
        total("amount_cents", is_settled()).alias("paid_cents"),
        total("amount_cents", ~is_settled()).alias("unpaid_cents"),
        count_if(overcharge != 0).alias("miscalculated_count"),
        total(overcharge).alias("overcharged_cents"),
    )


def monetary_unit_sample(
    transactions: DataFrame, interval_cents: int = SAMPLING_INTERVAL_CENTS
) -> DataFrame:
    """Select settled purchases where the running total in `txn_id` order crosses a sampling point.

    Sampling points are the interval midpoints, so selection is proportional to the amount and an
    auditor can reproduce the sample.
    """
    columns = "txn_id", "lodgement_nr", "amount_cents"
    population_df = transactions.where(is_settled() & is_purchase()).select(*columns)

    def count_points_up_to(cents: Column) -> Column:
        return integer_divide(cents + interval_cents // 2, interval_cents)

    running_total = col("running_cents")
    return (
        OrderedGroups.of(population_df, [], ["txn_id"])
        .measure(running_cents=running_sum(col("amount_cents")))
        .rows.withColumn(
            "hits",
            count_points_up_to(running_total)
            - count_points_up_to(running_total - col("amount_cents")),
        )
        .where(col("hits") > 0)
    )
