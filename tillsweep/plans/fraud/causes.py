"""Classify balance breaks as caused by tampering or by a row that has not been loaded yet."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillsweep.functions.nulls import all_not_null
from tillsweep.operators.id_sets import anti_join_ids
from tillsweep.operators.ordered import (
    OrderedGroups,
    last_non_null_before,
    row_position,
)
from tillsweep.plans.fraud.breaks import build_card_sequence, balance_discrepancy
from tillsweep.sources.scratch import materialize

_GAP_KEY = "card_id", "from_cents", "to_cents"


def classify_break_causes(transactions: DataFrame, feed: DataFrame) -> DataFrame:
    """Return every break, numbered per card, with its likely cause.

    A break is `awaiting_load` if a pending (not yet loaded) feed row exactly spans its balance gap
    and is timestamped between its two rows. Joining on the gap could cause a many-to-many row
    explosion for a cloned card. Instead, breaks and pending rows are unioned and sorted by time
    for an as-of lookup: each break checks only the latest pending row at or before it.
    """
    breaks = (
        build_card_sequence(transactions, "txn_id", "txn_ts", "old_cents")
        .where(col("is_break"))
        .measure(break_no=row_position())
        .rows.withColumns(
            {"from_cents": col("prev.new_cents"), "to_cents": col("old_cents")}
        )
        .select(*_GAP_KEY, "txn_ts", "txn_id", "old_cents", "prev", "break_no")
    )
    pending_rows = (
        anti_join_ids(feed, transactions, "txn_id")
        .withColumnsRenamed({"old_cents": "from_cents", "new_cents": "to_cents"})
        .where(all_not_null("txn_id", "txn_ts", *_GAP_KEY))
        .select(*_GAP_KEY, "txn_ts")
        .distinct()
    )
    # Pending rows get a null txn_id, which also sorts them before breaks with the same timestamp.
    events = materialize(breaks.unionByName(pending_rows, allowMissingColumns=True))
    is_pending = col("txn_id").isNull()
    cause = (
        when(col("filler_ts") >= col("prev.txn_ts"), "awaiting_load")
        .when(balance_discrepancy() < 0, "lowered")
        .when(col("old_cents") == col("prev.old_cents"), "restored")
        .otherwise("raised")
    )
    return (
        OrderedGroups.of(events, _GAP_KEY, ["txn_ts", "txn_id"])
        .measure(filler_ts=last_non_null_before(when(is_pending, col("txn_ts"))))
        .rows.where(~is_pending)
        .select(
            "txn_id",
            "card_id",
            col("prev.txn_id").alias("prev_txn_id"),
            "break_no",
            balance_discrepancy().alias("jump_cents"),
            cause.alias("cause"),
        )
    )
