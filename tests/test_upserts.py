"""Tests that stored tables match a full recomputation after any number of incremental updates."""

from pyspark.sql.functions import coalesce, col, least, lit, month, when

from tests.helpers import make_df, collect_rows
from tests.schemes import make_txn
from tillsweep.plans.feed.queries import ingest_append
from tillsweep.plans.feed.takings import daily_takings, upsert_takings
from tillsweep.plans.fraud.breaks import find_first_breaks
from tillsweep.plans.fraud.watchlist import (
    WATCHED_TRANSACTIONS,
    WATCHLIST,
    recheck_cards,
    update_watchlist,
)
from tillsweep.sources.schemas import FEED, TRANSACTIONS
from tillsweep.sources.store import Store
from tillsweep.sources.tables import Tables


def test_upsert_takings_is_idempotent(spark, awkward_data, store_dir):
    tables = Tables(spark, str(awkward_data))
    inputs = tables.feed, tables.transactions, tables.owners
    first_run, second_run = (
        collect_rows(upsert_takings(Store(spark, store_dir), *inputs)) for _ in range(2)
    )
    recomputed_df = daily_takings(ingest_append(spark, tables.folder), tables.owners)
    assert first_run == second_run
    assert [row[:-1] for row in second_run] == collect_rows(recomputed_df)


def test_late_rows_add_move_and_clear_watchlist_entries(spark, store_dir):
    def make_purchase(txn_id, old_balance):
        return make_txn(
            txn_id, txn_id // 10, f"2024-01-0{txn_id % 10}", "T1", old_balance, 100
        )

    existing_txns = [
        make_purchase(11, 900),
        make_purchase(13, 700),
        make_purchase(21, 900),
        make_purchase(31, 900),
        make_purchase(33, 999),
    ]
    history_df = make_df(
        spark,
        TRANSACTIONS,
        [*existing_txns, make_purchase(41, 900), make_purchase(42, 900)],
    )
    feed_df = make_df(
        spark,
        FEED,
        [make_purchase(12, 800), make_purchase(22, 900), make_purchase(32, 5)],
    )

    assert collect_rows(
        update_watchlist(Store(spark, store_dir), feed_df, history_df).drop("card_id")
    ) == [
        (None, 22, "added"),
        (13, None, "cleared"),
        (33, 32, "moved"),
        (42, 42, "unchanged"),
    ]
    rerun_df = update_watchlist(Store(spark, store_dir), feed_df, history_df)
    assert collect_rows(rerun_df, "merge_action") == [("unchanged",)] * 3
    watchlist_df = Store(spark, store_dir).read(WATCHLIST)
    assert collect_rows(watchlist_df, "first_break_txn_id", "break_count") == [
        (22, 1),
        (32, 2),
        (42, 1),
    ]


def test_monthly_watchlist_updates_match_full_recomputation(
    spark, awkward_data, store_dir
):
    txns_df = Tables(spark, str(awkward_data)).transactions.select(
        *WATCHED_TRANSACTIONS.schema
    )
    on_time_batch_no = when(
        col("txn_id") % 40 != 0, least(month("txn_ts") % 12, lit(2))
    )
    batch_no = coalesce(on_time_batch_no, lit(3))
    store = Store(spark, store_dir)
    for n in range(4):
        recheck_cards(store, txns_df.where(batch_no < n), txns_df.where(batch_no == n))
        assert collect_rows(store.read(WATCHLIST)) == collect_rows(
            find_first_breaks(txns_df.where(batch_no <= n))
        )
