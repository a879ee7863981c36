"""Balance-break alerts per card, raised and retracted as transactions arrive out of order.

A new row can only affect its own break status and that of the next row. If a card's rows arrive
in order, its latest reading is therefore the only state needed. A late row requires reading the
history, but only for that row's month and the card's nearest active month on either side.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    isnull,
    max_by,
    min_by,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillsweep.functions.nulls import all_not_null
from tillsweep.operators.joins import lookup_join
from tillsweep.operators.parallel import run_in_parallel
from tillsweep.operators.upserts import diff_snapshots
from tillsweep.plans.fraud.breaks import build_card_sequence
from tillsweep.plans.fraud.watchlist import WATCHED_TRANSACTIONS, WATCHLIST
from tillsweep.sources.schemas import TRANSACTIONS
from tillsweep.sources.scratch import materialize
from tillsweep.sources.store import Store, Table
from tillsweep.streaming.runner import AVAILABLE_NOW, Pace, start_file_stream

# Readings with a null timestamp sort last, so they go in the last partition.
CARD_READINGS = replace(
    WATCHED_TRANSACTIONS,
    name="card_readings",
    period="coalesce(trunc(date(txn_ts), 'MM'), DATE '9999-12-31')",
)
# Each card's latest reading and the months in which it has readings.
CARD_STATES = Table(
    "card_states",
    {**WATCHED_TRANSACTIONS.schema, "months": "array<date>"},
    key=("card_id",),
)
CARD_BREAKS = Table(
    "card_breaks",
    {**WATCHED_TRANSACTIONS.schema, "expected_cents": "bigint"},
    key=("txn_id",),
)


def start(
    spark: SparkSession, arrivals_dir: str, store_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that updates the store's watchlist from transactions in `arrivals_dir`."""
    return start_file_stream(
        spark, {arrivals_dir: TRANSACTIONS}, store_dir, "alerts", _process_batch, pace
    )


def _process_batch(store: Store, batch: DataFrame) -> None:
    incoming_df = batch.where(all_not_null("card_id")).select(*CARD_READINGS.schema)
    cards = materialize(_get_affected_cards(store, incoming_df))
    adjacent_df = materialize(_read_adjacent_rows(store, cards))
    # False breaks caused by skipped months appear in both snapshots and cancel out in the diff.
    before_df = _find_balance_breaks(adjacent_df)
    after_df = _find_balance_breaks(adjacent_df.unionByName(incoming_df))
    changes_df = materialize(diff_snapshots(before_df, after_df, CARD_BREAKS.key))
    states_df = cards.select("last.*", "months")
    run_in_parallel(
        store.spark,
        lambda: store.append(CARD_READINGS, incoming_df),
        lambda: store.upsert(CARD_STATES, states_df),
        lambda: store.upsert(CARD_BREAKS, changes_df, delete_if=col("is_gone")),
    )
    _update_watchlist(store, changes_df.select("card_id").distinct())


def _get_affected_cards(store: Store, incoming_df: DataFrame) -> DataFrame:
    """Return each card in the batch with its new state, previous state (`known`) and `is_late`."""
    reading = struct(*CARD_READINGS.schema)
    batch_summary_df = incoming_df.groupBy("card_id").agg(
        F.min(_row_sort_key()).alias("first_place"),
        F.max(_row_sort_key()).alias("last_place"),
        max_by(reading, _row_sort_key()).alias("newest"),
        collect_set(expr(CARD_READINGS.period)).alias("new_months"),
    )
    batch_summary_df = materialize(batch_summary_df)
    states_df = lookup_join(
        store.read(CARD_STATES),
        batch_summary_df.select("card_id"),
        "card_id",
        "left_semi",
    ).select(
        "card_id",
        reading.alias("known"),
        _row_sort_key().alias("known_place"),
        col("months").alias("known_months"),
    )
    stored_sort_key = col("known_place")
    latest_reading = when(stored_sort_key > col("last_place"), col("known")).otherwise(
        col("newest")
    )
    months = coalesce(array_union("known_months", "new_months"), "new_months")
    return batch_summary_df.join(states_df, "card_id", "left").withColumns(
        {
            "last": latest_reading,
            "months": months,
            "is_late": col("first_place") < stored_sort_key,
        }
    )


def _read_adjacent_rows(store: Store, cards: DataFrame) -> DataFrame:
    """Read a subset of stored rows that includes each new row's predecessor and successor."""

    def with_adjacent_months(month: Column) -> Column:
        previous_month = array_max(F.filter("known_months", lambda m: m < month))
        next_month = array_min(F.filter("known_months", lambda m: m > month))
        return array(previous_month, month, next_month)

    months = array_intersect(
        flatten(transform("new_months", with_adjacent_months)), "known_months"
    )
    card_months_df = cards.where("is_late").select(
        "card_id", explode(months).alias("month")
    )
    history_df = store.read(
        CARD_READINGS, card_months_df.agg(collect_set("month")).first()[0]
    )
    history_df = history_df.withColumn("month", expr(CARD_READINGS.period))
    late_card_history_df = lookup_join(
        history_df, card_months_df, ["card_id", "month"], "left_semi"
    ).drop("month")
    return (
        cards.where("NOT is_late").select("known.*").unionByName(late_card_history_df)
    )


def _find_balance_breaks(readings_df: DataFrame) -> DataFrame:
    breaks_df = build_card_sequence(readings_df).rows.where("is_break")
    return breaks_df.withColumn("expected_cents", col("prev.new_cents")).select(
        *CARD_BREAKS.schema
    )


def _update_watchlist(store: Store, cards: DataFrame) -> None:
    break_summary_df = (
        lookup_join(store.read(CARD_BREAKS), cards, "card_id", "left_semi")
        .groupBy("card_id")
        .agg(
            min_by("txn_id", _row_sort_key()).alias("first_break_txn_id"),
            min_by("expected_cents", _row_sort_key()).alias("expected_cents"),
            min_by("old_cents", _row_sort_key()).alias("found_cents"),
            count("*").alias("break_count"),
        )
    )
    updates_df = cards.join(break_summary_df, "card_id", "left")
    store.upsert(WATCHLIST, updates_df, delete_if=isnull("break_count"))


def _row_sort_key() -> Column:
    """Return the sort key for a card's rows: timestamp (nulls last), then transaction ID."""
    return struct(isnull("txn_ts").alias("is_undated"), "txn_ts", "txn_id")
