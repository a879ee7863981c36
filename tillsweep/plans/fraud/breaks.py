"""Detect balance breaks, where a card's opening balance differs from its previous closing balance.

Only consecutive rows are compared, and a null on either side does not count as a break. An
unreported reload or a late-arriving row therefore looks like tampering; the `causes` module
distinguishes these cases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when

from tillsweep.functions.nulls import all_not_null
from tillsweep.operators.joins import lookup_join
from tillsweep.operators.ordered import (
    NullsLast,
    OrderedGroups,
    group_sum,
    row_position,
    lag_struct,
    running_sum,
)
from tillsweep.sources.scratch import materialize

# Sort order within a card: transaction timestamp (nulls last), then transaction ID.
CARD_ORDER = NullsLast("txn_ts"), "txn_id"


def build_card_sequence(transactions: DataFrame, *lag_cols: str) -> OrderedGroups:
    """Order transactions within each card, dropping rows with a null `card_id`.

    Adds `position`, `is_break` and a `prev` struct holding the previous row's `new_cents` and any
    columns in `lag_cols`.
    """
    is_mismatch = col("old_cents") != col("prev.new_cents")
    return (
        OrderedGroups.of(
            transactions.where(all_not_null("card_id")), ["card_id"], CARD_ORDER
        )
        .measure(position=row_position(), prev=lag_struct("new_cents", *lag_cols))
        .with_columns(is_break=coalesce(is_mismatch, lit(False)))
    )


def balance_discrepancy() -> Column:
    """Return the opening balance minus the previous closing balance; negative for a decrease."""
    return col("old_cents") - col("prev.new_cents")


def is_balance_raised() -> Column:
    return coalesce(col("old_cents") > col("prev.new_cents"), lit(False))


def card_history(transactions: DataFrame) -> DataFrame:
    """Return card transactions with their position, expected opening balance and break flag."""
    input_cols = (f"`{name}`" for name in transactions.columns)
    sequenced = build_card_sequence(transactions).rows
    return sequenced.selectExpr(
        *input_cols, "position", "prev.new_cents AS prev_new_cents", "is_break"
    )


def find_first_breaks(transactions: DataFrame) -> DataFrame:
    """Return the earliest break and total break count for each flagged card."""
    return (
        build_card_sequence(transactions)
        .rows.where("is_break")
        .groupBy("card_id")
        .agg(
            min_by("txn_id", "position").alias("first_break_txn_id"),
            min_by("prev.new_cents", "position").alias("expected_cents"),
            min_by("old_cents", "position").alias("found_cents"),
            count("*").alias("break_count"),
        )
    )


def flagged_card_history(transactions: DataFrame) -> DataFrame:
    """Return all transactions for cards with a break, sorting only the key and balance columns."""
    card_sequence = build_card_sequence(
        transactions.select("card_id", *CARD_ORDER, "old_cents", "new_cents")
    )
    flagged_cards = materialize(
        card_sequence.rows.where("is_break").select("card_id").distinct()
    )
    return lookup_join(transactions, flagged_cards, "card_id", "left_semi")


def fraud_trail(transactions: DataFrame) -> DataFrame:
    """Return each flagged card's full history, with rows marked `before`, `detected` or `after`.

    Only the first break is marked `detected`: once a balance is wrong, later breaks add no new
    evidence.
    """
    break_indicator = col("is_break").cast("int")
    status = (
        when(col("breaks_so_far") == 0, "before")
        .when(col("is_break") & (col("breaks_so_far") == 1), "detected")
        .otherwise("after")
    )
    return (
        build_card_sequence(transactions)
        .measure(
            breaks_so_far=running_sum(break_indicator),
            breaks=group_sum(break_indicator),
        )
        .rows.where(col("breaks") > 0)
        .select(*transactions.columns, "position", status.alias("trail_status"))
    )
