"""Persisted watchlist of flagged cards, updated incrementally as transactions arrive."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, isnull, lit, struct, when

from tillsweep.operators.joins import lookup_join
from tillsweep.plans.feed.verdicts import get_new_transactions
from tillsweep.plans.fraud.breaks import find_first_breaks
from tillsweep.sources.scratch import materialize
from tillsweep.sources.store import Store, Table

WATCHLIST = Table(
    "watchlist",
    {
        "card_id": "string",
        "first_break_txn_id": "bigint",
        "expected_cents": "bigint",
        "found_cents": "bigint",
        "break_count": "bigint",
    },
    key=("card_id",),
)
# Feed transactions already applied to the watchlist, treated as history on later runs.
WATCHED_TRANSACTIONS = Table(
    "watched_transactions",
    {
        "txn_id": "bigint",
        "card_id": "string",
        "txn_ts": "timestamp_ntz",
        "old_cents": "bigint",
        "new_cents": "bigint",
    },
)


def recheck_cards(store: Store, existing_txns: DataFrame, new_txns: DataFrame) -> None:
    """Update watchlist entries only for cards that have new transactions.

    A late-arriving row can create, move or resolve a break, but cannot affect earlier rows. Only
    the tail of each card's history is checked, with and without the new rows, and the difference
    is applied to its entry. This avoids sorting a cloned card's full history for every batch.
    """
    start_times = _get_recheck_start_times(existing_txns, new_txns)
    in_tail = coalesce(col("txn_ts") >= col("tail_from"), lit(True))
    tail_txns = materialize(
        lookup_join(existing_txns, start_times, "card_id")
        .where(in_tail)
        .drop("tail_from")
    )
    existing_entries = store.read(WATCHLIST).join(start_times, "card_id", "left_semi")
    summaries = {
        "listed": existing_entries,
        "old_tail": find_first_breaks(tail_txns),
        "new_tail": find_first_breaks(tail_txns.unionByName(new_txns)),
    }
    joined = reduce(
        lambda left, right: left.join(right, "card_id", "full"),
        (
            df.select("card_id", struct("*").alias(name))
            for name, df in summaries.items()
        ),
    )

    def get_break_count(struct_col: str) -> Column:
        return coalesce(f"{struct_col}.break_count", lit(0))

    breaks_before_tail = get_break_count("listed") - get_break_count("old_tail")
    first_break = when(breaks_before_tail > 0, col("listed")).otherwise(
        coalesce("new_tail", "listed")
    )
    entry = first_break.withField(
        "break_count", breaks_before_tail + get_break_count("new_tail")
    )
    updates = joined.where(~equal_null("old_tail", "new_tail")).select(
        entry.alias("entry")
    )
    store.upsert(
        WATCHLIST, updates.select("entry.*"), delete_if=col("break_count") == 0
    )


def update_watchlist(store: Store, feed: DataFrame, history: DataFrame) -> DataFrame:
    """Apply new feed transactions to the watchlist, backfilling from history on first run.

    Returns every card on the watchlist before or after the update, with its `merge_action`.
    """
    if not store.has(WATCHLIST):
        store.upsert(WATCHLIST, find_first_breaks(history))
        store.commit()
    before = store.read(WATCHLIST)
    existing_txns = history.select(*WATCHED_TRANSACTIONS.schema).unionByName(
        store.read(WATCHED_TRANSACTIONS)
    )
    recheck_cards(
        store,
        existing_txns,
        store.append(WATCHED_TRANSACTIONS, get_new_transactions(feed, existing_txns)),
    )
    store.commit()
    return _diff_watchlists(before, store.read(WATCHLIST))


def _get_recheck_start_times(
    existing_txns: DataFrame, new_txns: DataFrame
) -> DataFrame:
    """Return `tail_from` per card with new rows: the latest `txn_ts` before them, or null."""
    affected_cards = materialize(
        new_txns.groupBy("card_id").agg(F.min("txn_ts").alias("first_added"))
    )
    precedes_new_txns = isnull("first_added") | (col("txn_ts") < col("first_added"))
    start_times = (
        lookup_join(existing_txns, affected_cards, "card_id")
        .where(precedes_new_txns)
        .groupBy("card_id")
        .agg(F.max("txn_ts").alias("tail_from"))
    )
    return materialize(
        affected_cards.select("card_id").join(start_times, "card_id", "left")
    )


def _diff_watchlists(before: DataFrame, after: DataFrame) -> DataFrame:
    first_break = col("first_break_txn_id")
    old = col("break_before")
    new = col("break_after")
    action = (
        when(old.isNull(), "added")
        .when(new.isNull(), "cleared")
        .when(old != new, "moved")
        .otherwise("unchanged")
    )
    return (
        before.select("card_id", first_break.alias("break_before"))
        .join(
            after.select("card_id", first_break.alias("break_after")), "card_id", "full"
        )
        .withColumn("merge_action", action)
    )
