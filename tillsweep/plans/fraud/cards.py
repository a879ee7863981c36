"""Card balances, daily stored value and balance chain reconstruction."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillsweep.functions.nulls import all_not_null, total
from tillsweep.functions.rules import is_purchase, is_refund
from tillsweep.functions.times import truncate_to_date
from tillsweep.operators.calendar import Period
from tillsweep.operators.forest import BLOCK_NODES, find_roots
from tillsweep.operators.joins import lookup_join
from tillsweep.operators.ordered import OrderedGroups, last_non_null_before
from tillsweep.plans.fraud.breaks import build_card_sequence, balance_discrepancy
from tillsweep.sources.scratch import materialize

DORMANT_AFTER_DAYS = 30


def card_balances(transactions: DataFrame) -> DataFrame:
    """Compute each card's last known balance, spending, reloads and unexplained balance change."""
    is_break = col("is_break")
    position = col("position")
    return (
        build_card_sequence(transactions)
        .rows.groupBy("card_id")
        .agg(
            count("*").alias("txn_count"),
            max_by("new_cents", when(all_not_null("new_cents"), position)).alias(
                "balance_cents"
            ),
            F.max("txn_ts").alias("last_txn_ts"),
            total("amount_cents", is_purchase()).alias("spent_cents"),
            (-total("amount_cents", is_refund())).alias("reloaded_cents"),
            count_if(is_break).alias("break_count"),
            total(balance_discrepancy()).alias("unexplained_cents"),
            min_by("txn_id", when(is_break, position)).alias("first_break_txn_id"),
        )
    )


def compute_daily_float(
    transactions: DataFrame, period: Period, dormancy_days: int = DORMANT_AFTER_DAYS
) -> DataFrame:
    """Compute the end-of-day balance across all cards and the portion held on dormant cards.

    To avoid a cross join of cards and days, each end-of-day balance emits a positive delta on the
    day it takes effect and a negative delta when superseded. A running sum gives the daily totals.
    """
    txn_date = truncate_to_date("txn_ts")
    # Older balances are already dormant when the period starts, so clamp them to a single date.
    cutoff_date = period.first - timedelta(dormancy_days + 1)
    balances = (
        transactions.where(
            all_not_null("card_id", "new_cents") & (txn_date <= period.last)
        )
        .groupBy("card_id", greatest(txn_date, lit(cutoff_date)).alias("since"))
        .agg(max_by("new_cents", struct("txn_ts", "txn_id")).alias("cents"))
        .withColumn(
            "until", lead("since").over(Window.partitionBy("card_id").orderBy("since"))
        )
    )
    dormant_from = date_add("since", dormancy_days + 1)
    becomes_dormant = col("until").isNull() | (col("until") > dormant_from)

    def build_delta(day: Column, sign: int, is_dormant: bool) -> Column:
        return struct(
            day.alias("day"), lit(sign).alias("sign"), lit(is_dormant).alias("dormant")
        )

    deltas = array(
        build_delta(col("since"), 1, False),
        build_delta(col("until"), -1, False),
        build_delta(when(becomes_dormant, dormant_from), 1, True),
        build_delta(when(becomes_dormant, col("until")), -1, True),
    )
    is_dormant = col("dormant")
    signed_cents = col("sign") * col("cents")
    metrics = {
        "card_count": total("sign", ~is_dormant),
        "float_cents": total(signed_cents, ~is_dormant),
        "dormant_cards": total("sign", is_dormant),
        "dormant_cents": total(signed_cents, is_dormant),
    }
    daily_deltas = (
        balances.select("cents", inline(deltas))
        .where(col("day") <= period.last)
        .groupBy(greatest("day", lit(period.first)).alias("business_date"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return (
        period.calendar(transactions.sparkSession)
        .join(daily_deltas, "business_date", "left")
        .fillna(0)
        .withColumns(
            {
                name: F.sum(name).over(Window.orderBy("business_date"))
                for name in metrics
            }
        )
    )


def rebuild_chains(transactions: DataFrame, block_size: int = BLOCK_NODES) -> DataFrame:
    """Link each transaction to the latest earlier one that closed with its opening balance.

    A legitimate card forms a single linear chain. Each copy of a cloned card forms its own chain,
    and a double-spent balance has multiple children.
    """
    sequenced = materialize(
        build_card_sequence(transactions, "txn_id").rows.select(
            "card_id",
            col("txn_id").alias("id"),
            "position",
            "old_cents",
            "new_cents",
            "prev",
        )
    )
    chain_nodes = find_roots(_assign_parents(sequenced), "card_id", block_size)
    child_counts = chain_nodes.groupBy(col("parent_id").alias("id")).agg(
        count("*").alias("children")
    )
    return chain_nodes.join(child_counts, "id", "left").select(
        col("id").alias("txn_id"),
        "card_id",
        col("parent_id").alias("parent_txn_id"),
        col("root_id").alias("root_txn_id"),
        "depth",
        coalesce("children", lit(0)).alias("child_count"),
    )


def _assign_parents(sequenced: DataFrame) -> DataFrame:
    """Return (card_id, id, position, parent) for each row.

    Nearly every row opens with the previous row's closing balance. Each of the few mismatched rows
    is sorted together with the rows that closed with its opening balance, and the latest
    preceding one becomes its parent.
    """
    node_cols = "card_id", "id", "position"
    join_keys = "card_id", "balance"
    matches_prev = coalesce(col("old_cents") == col("prev.new_cents"), lit(False))
    is_mismatch = all_not_null("old_cents", "prev") & ~matches_prev
    prev_node = struct(
        col("prev.txn_id").alias("id"), (col("position") - 1).alias("position")
    )
    in_sequence = sequenced.where(~is_mismatch).select(
        *node_cols, when(matches_prev, prev_node).alias("parent")
    )

    def build_event_cols(balance_col: str, is_closing: bool) -> list[Column | str]:
        return [
            *node_cols,
            col(balance_col).alias("balance"),
            lit(is_closing).alias("closes"),
        ]

    mismatched = materialize(
        sequenced.where(is_mismatch).select(
            *build_event_cols("old_cents", is_closing=False)
        )
    )
    closing_events = sequenced.select(*build_event_cols("new_cents", is_closing=True))
    events = materialize(
        mismatched.unionByName(
            lookup_join(
                closing_events, mismatched.select(*join_keys).distinct(), join_keys
            )
        )
    )
    relinked = (
        OrderedGroups.of(events, join_keys, ["position", "closes"])
        .measure(
            parent=last_non_null_before(when(col("closes"), struct("id", "position")))
        )
        .rows.where(~col("closes"))
    )
    return in_sequence.unionByName(relinked.select(*in_sequence.columns))
