"""Merchant reports: remittance advice, statements, ageing, settlement delay and turnover."""

from datetime import date
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    some,
)

from tillsweep.functions.nulls import all_not_null, total
from tillsweep.functions.rules import is_credit, is_purchase, is_refund, is_settled
from tillsweep.functions.times import truncate_to_date, month_of
from tillsweep.operators.calendar import Period
from tillsweep.operators.joins import lookup_join, sum_by_merchant, with_merchant_id

WEEK_DAYS = 7
MONTH_DAYS = 30

_TRANSACTIONS_PER_TASK = 500_000


def get_payments(ledger: DataFrame) -> DataFrame:
    """Deduplicate ledger credits to one row per lodgement number."""
    return (
        ledger.where(is_credit() & all_not_null("lodgement_nr"))
        .groupBy("lodgement_nr")
        .agg(
            F.min("merchant_id").alias("merchant_id"),
            F.min(truncate_to_date("created_ts")).alias("paid_date"),
        )
    )


def remittance_advice(transactions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Break down each payment by terminal."""
    keys = "lodgement_nr", "terminal_id"
    terminal_totals_df = (
        transactions.where(is_settled())
        .groupBy(*keys)
        .agg(
            *_turnover_aggregates(),
            total("amount_cents").alias("net_cents"),
            F.min("txn_ts").alias("first_txn_ts"),
            F.max("txn_ts").alias("last_txn_ts"),
        )
    )
    return lookup_join(terminal_totals_df, get_payments(ledger), "lodgement_nr").select(
        *keys, "merchant_id", "paid_date", *terminal_totals_df.columns[len(keys) :]
    )


def build_monthly_statements(
    transactions: DataFrame,
    terminals: DataFrame,
    merchants: DataFrame,
    ledger: DataFrame,
    period: Period,
) -> DataFrame:
    """Roll each merchant's balance forward through every month that overlaps the period.

    Transactions are attributed to their download month, when they became payable.
    """
    months = period.month_starts()
    turnover_df = sum_by_merchant(
        transactions.withColumn("month_start", month_of("download_ts")),
        terminals,
        by=["month_start"],
        purchase_cents=total("amount_cents", is_purchase()),
        refund_cents=total("amount_cents", is_refund()),
    )
    payments_df = ledger.where(is_credit()).select(
        "merchant_id",
        month_of("created_ts").alias("month_start"),
        col("amount_cents").alias("paid_cents"),
    )
    merchant_months_df = merchants.select(
        "merchant_id",
        explode(lit(months)).alias("month_start"),
        lit(True).alias("is_issued"),
    )
    amount_cols = "purchase_cents", "refund_cents", "paid_cents"
    net_change = col("purchase_cents") + col("refund_cents") - col("paid_cents")
    closing_balance = F.sum(net_change).over(
        Window.partitionBy("merchant_id").orderBy("month_start")
    )
    return (
        turnover_df.unionByName(payments_df, allowMissingColumns=True)
        .unionByName(merchant_months_df, allowMissingColumns=True)
        .where(col("month_start") <= months[-1])
        .groupBy("merchant_id", "month_start")
        .agg(
            *(total(name).alias(name) for name in amount_cols),
            some("is_issued").alias("is_issued"),
        )
        .withColumn("closing_cents", closing_balance)
        .where("is_issued")
        .select(
            "merchant_id",
            "month_start",
            (col("closing_cents") - net_change).alias("opening_cents"),
            *amount_cols,
            "closing_cents",
        )
    )


def balance_ageing(
    transactions: DataFrame, owners: DataFrame, today: date
) -> DataFrame:
    """Bucket each merchant's unsettled balance by age, to find amounts carried forward too long."""
    age_days = datediff(lit(today), truncate_to_date("txn_ts"))
    buckets = {
        "cents_to_7": age_days <= WEEK_DAYS,
        "cents_8_to_30": age_days.between(WEEK_DAYS + 1, MONTH_DAYS),
        "cents_over_30": age_days > MONTH_DAYS,
        "cents_undated": age_days.isNull(),
        "total_cents": None,
    }
    return (
        transactions.where(~is_settled())
        .groupBy("terminal_id")
        .agg(
            *(
                total("amount_cents", condition).alias(name)
                for name, condition in buckets.items()
            ),
            F.min(truncate_to_date("txn_ts")).alias("oldest"),
        )
        .join(owners, "terminal_id")
        .groupBy("merchant_id")
        .agg(
            *(F.sum(name).alias(name) for name in buckets),
            F.min("oldest").alias("oldest_txn_date"),
        )
    )


def settlement_delay(
    transactions: DataFrame, owners: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Summarize the delay in days between sale and payment for each merchant."""
    sales_df = sum_by_merchant(
        transactions.where(
            is_purchase() & is_settled() & all_not_null("txn_ts")
        ).withColumn("txn_date", truncate_to_date("txn_ts")),
        owners,
        by=["lodgement_nr", "txn_date"],
        txn_count=count("*"),
        cents=F.sum("amount_cents"),
    )
    payment_dates_df = (
        get_payments(ledger).where(all_not_null("paid_date")).drop("merchant_id")
    )
    delay_days = datediff("paid_date", "txn_date")

    def weighted_mean_delay(weight_col: str) -> Column:
        return F.sum(col(weight_col).cast("double") * delay_days) / F.sum(weight_col)

    return (
        lookup_join(sales_df, payment_dates_df, "lodgement_nr")
        .groupBy("merchant_id")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            weighted_mean_delay("txn_count").alias("mean_days"),
            weighted_mean_delay("cents").alias("weighted_days"),
            F.max(delay_days).alias("max_days"),
            total("cents", delay_days > WEEK_DAYS).alias("over_week_cents"),
        )
    )


def turnover_rollup(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Roll up monthly turnover and exact distinct cards by terminal, merchant, month and overall.

    A distinct count holds one entry per card and group in each task. The number of tasks therefore
    scales with the transaction count, and each task aggregates a single level, whereas `rollup`
    would hold all four.
    """
    keys = "month_start", "merchant_id", "terminal_id"
    # Spark reuses one scan and shuffle across levels only if the union starts with the keyless one.
    levels = {"all": (), "month": keys[:1], "merchant": keys[:2], "terminal": keys}
    sum_cols = "txn_count", "purchase_cents", "refund_cents"
    card_totals_df = (
        transactions.where(all_not_null("txn_ts"))
        .groupBy(month_of("txn_ts").alias("month_start"), "terminal_id", "card_id")
        .agg(*_turnover_aggregates())
    )
    n_cores = transactions.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, ceil(transactions.count() / _TRANSACTIONS_PER_TASK))
    repartitioned_df = with_merchant_id(card_totals_df, owners).repartition(
        n_tasks, *levels["merchant"], "card_id"
    )
    level_dfs = (
        repartitioned_df.groupBy(*group_cols).agg(
            lit(level).alias("rollup_level"),
            *(F.sum(name).alias(name) for name in sum_cols),
            count_distinct("card_id").alias("card_count"),
        )
        for level, group_cols in levels.items()
    )
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), level_dfs)
        .where(col("txn_count") > 0)
        .select("rollup_level", *keys, *sum_cols, "card_count")
    )


def _turnover_aggregates() -> list[Column]:
    return [
        count("*").alias("txn_count"),
        total("amount_cents", is_purchase()).alias("purchase_cents"),
        total("amount_cents", is_refund()).alias("refund_cents"),
    ]
