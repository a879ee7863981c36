"""Fraud exposure by merchant and terminal, and double charge detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by

from tillsweep.functions.nulls import all_not_null, total
from tillsweep.functions.rules import is_purchase, is_settled
from tillsweep.functions.times import seconds_interval, seconds_between
from tillsweep.operators.joins import with_merchant_id
from tillsweep.operators.ordered import OrderedGroups, lag_struct
from tillsweep.plans.fraud.breaks import (
    build_card_sequence,
    fraud_trail,
    is_balance_raised,
    balance_discrepancy,
)
from tillsweep.sources.scratch import materialize

DOUBLE_CHARGE_SECONDS = 60


def compute_merchant_exposure(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Aggregate, per merchant, the purchases made at or after each card's first break.

    Purchases with no matching merchant are grouped under a null `merchant_id`.
    """
    suspect_purchases = fraud_trail(transactions).where(
        (col("trail_status") != "before") & is_purchase()
    )
    return (
        with_merchant_id(suspect_purchases, owners, "left")
        .groupBy("merchant_id")
        .agg(
            count("*").alias("txn_count"),
            count_distinct("card_id").alias("card_count"),
            total("amount_cents", is_settled()).alias("paid_cents"),
            total("amount_cents", ~is_settled()).alias("unpaid_cents"),
        )
    )


def find_terminal_hotspots(transactions: DataFrame) -> DataFrame:
    """Count, per terminal, raised balances and cards used there just before their first raise.

    A terminal that many cards use just before their first raise may be where they are cloned.
    """
    raised_txns = materialize(
        build_card_sequence(transactions, "terminal_id")
        .rows.where(is_balance_raised())
        .select(
            "card_id",
            "position",
            "terminal_id",
            "prev",
            balance_discrepancy().alias("gain"),
        )
    )
    raise_stats = raised_txns.groupBy("terminal_id").agg(
        count("*").alias("raise_count"),
        count_distinct("card_id").alias("raised_cards"),
        F.sum("gain").alias("gained_cents"),
    )
    last_clean_counts = (
        raised_txns.groupBy("card_id")
        .agg(min_by("prev.terminal_id", "position").alias("terminal_id"))
        .groupBy("terminal_id")
        .agg(count("*").alias("last_clean_cards"))
    )
    return (
        transactions.where(all_not_null("card_id", "terminal_id"))
        .groupBy("terminal_id")
        .agg(count("*").alias("txn_count"))
        .join(raise_stats, "terminal_id", "left")
        .withColumn("raise_rate", col("raise_count") / col("txn_count"))
        .join(last_clean_counts, "terminal_id", "left")
        .fillna(0)
    )


def find_double_charges(
    transactions: DataFrame, max_gap_seconds: int = DOUBLE_CHARGE_SECONDS
) -> DataFrame:
    """Find purchases repeated with the same card, terminal and amount within `max_gap_seconds`."""
    charge_key = "card_id", "terminal_id", "amount_cents"
    purchases = transactions.where(
        is_purchase() & all_not_null("card_id", "terminal_id", "txn_ts")
    )
    prev_ts = col("prev.txn_ts")
    current_ts = col("txn_ts")
    return (
        OrderedGroups.of(
            purchases.withColumn("paid", is_settled()), charge_key, ["txn_ts", "txn_id"]
        )
        .measure(prev=lag_struct("txn_id", "txn_ts", "paid"))
        .rows.where(current_ts - prev_ts <= seconds_interval(max_gap_seconds))
        .select(
            "txn_id",
            col("prev.txn_id").alias("prev_txn_id"),
            *charge_key,
            seconds_between(prev_ts, current_ts).alias("gap_s"),
            (col("paid") & col("prev.paid")).alias("both_paid"),
        )
    )
