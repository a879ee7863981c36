"""Tests that streams match batch results despite out-of-order data, restarts and replayed batches."""

import os
import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    parse_ts,
    connect_duckdb,
    collect_rows,
)
from tests.schemes import make_txn
from tillsweep.operators.parallel import run_in_parallel
from tillsweep.plans.accounting.controls import (
    classify_payment,
    aggregate_payment_sides,
)
from tillsweep.plans.banking.publishing import Dispatch
from tillsweep.plans.banking.records import (
    parse_payment_records,
    read_bank_files,
    validate_files,
)
from tillsweep.plans.fraud.watchlist import WATCHLIST
from tillsweep.plans.settlement.books import INGESTED, LEDGER, SETTLED, Books
from tillsweep.plans.settlement.ledger import require_balanced
from tillsweep.plans.settlement.settle import Terms
from tillsweep.sources.schemas import TRANSACTIONS
from tillsweep.sources.scratch import materialize
from tillsweep.sources.store import Store
from tillsweep.sources.tables import Tables
from tillsweep.sql_checks import render_check_sql
from tillsweep.streaming import (
    alerts,
    balances,
    bursts,
    hourly,
    ingest,
    matching,
    queries,
    settlement,
)
from tillsweep.streaming.runner import Pace, start_file_stream


class LandingZone:
    """A landing directory that receives a table's rows in random order, split into three parts."""

    def __init__(self, table_path: Path, folder: Path):
        self.rows = pq.read_table(table_path)
        self.order = random.Random(0).sample(range(len(self.rows)), len(self.rows))
        self.folder = str(folder)
        folder.mkdir()

    def deliver(self, part: int, name: str = "") -> None:
        pq.write_table(
            self.rows.take(self.order[part::3]), f"{self.folder}/{name}{part}.parquet"
        )


@pytest.fixture
def landing(awkward_data, tmp_path):
    return lambda name: LandingZone(awkward_data / f"{name}.parquet", tmp_path / name)


@pytest.fixture
def run_with_stops(monkeypatch):
    """Restart the stream after each delivery, injecting one crash before a commit and one after."""
    original_commit = Store.commit

    def get_batch_ids(store: Store) -> list[int]:
        return [
            batch_id
            for key, batch_id in store.notes.items()
            if key.startswith("last_batch")
        ]

    def commit_with_crash(store: Store, after_commit: bool) -> None:
        committed_ids = get_batch_ids(Store(store.spark, store.root))
        should_crash = committed_ids != get_batch_ids(store) == [int(after_commit)]
        if after_commit or not should_crash:
            original_commit(store)
        if should_crash:
            raise OSError("machine lost")

    def run(start_stream, *landing_zones: LandingZone) -> None:
        for part in range(3):
            for source in landing_zones:
                source.deliver(part)
            if part < 2:
                with monkeypatch.context() as patch:
                    patch.setattr(
                        Store,
                        "commit",
                        lambda store: commit_with_crash(store, after_commit=part == 1),
                    )
                    with pytest.raises(StreamingQueryException, match="machine lost"):
                        start_stream().awaitTermination()
        start_stream().awaitTermination()

    return run


@pytest.mark.parametrize(
    ("stream", "table", "name"),
    [
        (alerts, WATCHLIST, "stream_fraud_alerts"),
        (hourly, hourly.HOURLY, "stream_terminal_hourly"),
        (bursts, bursts.BURSTS, "stream_card_bursts"),
    ],
)
def test_monitors(
    spark, awkward_data, landing, run_with_stops, store_dir, stream, table, name
):
    source = landing("card_txns")
    run_with_stops(lambda: stream.start(spark, source.folder, store_dir), source)
    assert_matches_sql(Store(spark, store_dir).read(table), awkward_data, name)


def test_payment_matching(spark, awkward_data, landing, run_with_stops, store_dir):
    txn_source = landing("card_txns")
    credit_source = landing("ledger_entries")
    run_with_stops(
        lambda: matching.start(
            spark, txn_source.folder, credit_source.folder, store_dir
        ),
        txn_source,
        credit_source,
    )
    open_items_df = Store(spark, store_dir).read(matching.OPEN_ITEMS)
    assert_matches_sql(open_items_df, awkward_data, "stream_payment_matching")


def test_balances_retract_conflicting_txn_ids(
    spark, awkward_data, landing, run_with_stops, store_dir
):
    tables = Tables(spark, str(awkward_data))
    source = landing("txn_feed")
    run_with_stops(lambda: balances.start(tables, source.folder, store_dir), source)
    balances_df = Store(spark, store_dir).read(balances.BALANCES)
    flagged_df = balances_df.selectExpr("*", "owed_cents > 2000 AS above_minimum")
    assert_matches_sql(flagged_df, awkward_data, "stream_merchant_balances")


def assert_new_transactions_deduplicated(ingested_df, folder) -> set[tuple]:
    """Assert that each new txn_id was ingested once, and return the remaining new feed rows."""
    new_feed_rows = set(
        connect_duckdb(folder)
        .sql("FROM txn_feed ANTI JOIN card_txns USING (txn_id)")
        .fetchall()
    )
    rows = collect_rows(ingested_df)
    assert [row[0] for row in rows] == sorted(
        {row[0] for row in new_feed_rows} - {None}
    )
    assert {row[-1] for row in rows} == {None}
    assert {row[:-1] for row in rows} <= new_feed_rows
    return new_feed_rows - {row[:-1] for row in rows}


def test_ingest_quarantines_all_rejected_rows(
    spark, awkward_data, landing, run_with_stops, store_dir
):
    tables = Tables(spark, str(awkward_data))
    source = landing("txn_feed")
    run_with_stops(lambda: ingest.start(tables, source.folder, store_dir), source)
    books = Books(tables, Store(spark, store_dir))
    rejected_rows = assert_new_transactions_deduplicated(
        books.store.read(INGESTED), awkward_data
    )
    assert (
        set(collect_rows(books.quarantine().drop("reason", "copies"))) == rejected_rows
    )


def test_ingest_on_sample_data(spark, sample_data):
    folder = sample_data / "sf0.01"
    assert_new_transactions_deduplicated(
        queries.stream_ingest(spark, str(folder)), folder
    )


def assert_settlement_invariants(positions_df, folder) -> None:
    expected = connect_duckdb(folder).sql(f"""
        SELECT merchant_id, count(*), coalesce(sum(amount_cents), 0),
            ({render_check_sql("has_sound_account")}), count(*) FILTER (amount_cents < 0)
        FROM card_txns JOIN terminals USING (terminal_id) JOIN merchants USING (merchant_id)
        WHERE lodgement_nr IS NULL
        GROUP BY merchant_id, bsb, account_nr
        ORDER BY merchant_id
    """)
    for actual, (*expected_totals, has_valid_account, refund_count) in zip(
        collect_rows(positions_df), expected.fetchall(), strict=True
    ):
        *_, owed, payment_count, paid, held = actual
        assert list(actual[:3]) == expected_totals
        assert paid + held == owed
        assert held <= 0 if has_valid_account else payment_count == paid == 0
        assert held == 0 or refund_count or not has_valid_account


def test_settlement_makes_no_duplicate_payments(
    spark, awkward_data, landing, run_with_stops, store_dir
):
    tables = Tables(spark, str(awkward_data))
    source = landing("card_txns")
    settlement_args = Terms.check(tables), Dispatch.check(
        Books.open(spark, tables, store_dir), "TST"
    )
    run_time = parse_ts("2024-02-28 18:00")
    source.deliver(2, name="sent-twice-")
    run_with_stops(
        lambda: settlement.start(
            tables, source.folder, store_dir, *settlement_args, lambda: run_time
        ),
        source,
    )
    settlement.run_month_end_sweep(
        Books(tables, Store(spark, store_dir)), *settlement_args, parse_ts("2024-02-29")
    )

    books = Books(tables, Store(spark, store_dir))
    assert_settlement_invariants(
        settlement.compute_merchant_positions(books), awkward_data
    )
    ledger_df = books.store.read(LEDGER)
    require_balanced(ledger_df)
    assert min(collect_rows(ledger_df, "amount_cents")) > (0,)
    lodgement_nrs = collect_rows(ledger_df, "lodgement_nr")
    assert len(
        set(lodgement_nrs) - set(collect_rows(tables.ledger, "lodgement_nr"))
    ) == len(lodgement_nrs)
    payment_sides_df = aggregate_payment_sides(ledger_df, books.store.read(SETTLED))
    assert set(collect_rows(payment_sides_df, classify_payment())) == {("ok",)}
    bank_records_df = parse_payment_records(read_bank_files(spark, f"{store_dir}/out"))
    assert collect_rows(bank_records_df, "lodgement_nr") == lodgement_nrs


def test_oversized_batch_is_split_across_bank_files(spark, scheme, store_dir):
    large_txns = [make_txn(n, n, "2024-01-29", f"T{n}", 0, 6 * 10**9) for n in (2, 3)]
    books = Books.open(spark, scheme(card_txns=large_txns), store_dir)
    settlement_args = Terms.check(books.tables), Dispatch.check(books, "TST")
    source_dir = books.tables.path("card_txns")
    run_time = parse_ts("2024-01-30 18:00")
    settlement.start(
        books.tables, source_dir, store_dir, *settlement_args, lambda: run_time
    ).awaitTermination()
    validation_df = validate_files(read_bank_files(spark, f"{store_dir}/out"))
    assert (
        collect_rows(validation_df, "credit_cents", "is_valid")
        == [(6 * 10**9, True)] * 2
    )


def test_file_with_missing_column_blocks_ingest_until_corrected(
    spark, scheme, tmp_path, store_dir
):
    tables = Tables(spark, scheme())
    folder = tmp_path / "landing"
    folder.mkdir()
    feed_table = pq.read_table(tables.path("txn_feed"))
    pq.write_table(feed_table[:5], folder / "sound.parquet")
    pq.write_table(
        feed_table[5:].drop_columns("amount_cents"), folder / "late [1] 100%.parquet"
    )
    with pytest.raises(StreamingQueryException, match="lacks column amount_cents"):
        ingest.start(tables, str(folder), store_dir).awaitTermination()
    assert Store(spark, store_dir).version == 0

    pq.write_table(feed_table[5:], folder / "late [1] 100%.parquet")
    ingest.start(tables, str(folder), store_dir).awaitTermination()
    ingested_df = Store(spark, store_dir).read(INGESTED).drop("lodgement_nr")
    assert collect_rows(ingested_df) == collect_rows(tables.feed)[1:]


def test_settlement_on_sample_data(spark, sample_data):
    folder = sample_data / "sf0.01"
    assert_settlement_invariants(queries.stream_settlement(spark, str(folder)), folder)


def test_late_purchases_complete_and_merge_bursts(spark, tmp_path, store_dir):
    folder = tmp_path / "landing"
    folder.mkdir()

    def process_purchases(*offsets: int) -> list[tuple]:
        """Stream purchases at the given ten-minute offsets and return each burst's start and size."""
        rows = [
            make_txn(n, 1, f"2024-01-01 {n // 6:02d}:{n % 6}0", f"T{n % 2}", 0, 1)
            for n in offsets
        ]
        pq.write_table(
            make_arrow_table(TRANSACTIONS, rows), folder / f"{offsets[0]}.parquet"
        )
        bursts.start(
            spark, str(folder), store_dir, Pace(files_per_batch=1)
        ).awaitTermination()
        return collect_rows(
            Store(spark, store_dir).read(bursts.BURSTS), "first_ts", "txn_count"
        )

    assert process_purchases(*range(4), *range(6, 20)) == [
        (parse_ts("2024-01-01 01:00"), 14)
    ]
    assert process_purchases(4) == [
        (parse_ts("2024-01-01 00:00"), 5),
        (parse_ts("2024-01-01 01:00"), 14),
    ]
    assert process_purchases(5) == [(parse_ts("2024-01-01 00:00"), 20)]


def test_micro_batch_cleans_up_intermediate_tables(spark, landing, store_dir):
    source = landing("card_txns")
    intermediate_files = []
    source.deliver(0)

    def process_batch(_: Store, batch_df) -> None:
        intermediate_files.extend(
            *run_in_parallel(spark, lambda: materialize(batch_df).inputFiles())
        )

    sources = {source.folder: TRANSACTIONS}
    start_file_stream(
        spark, sources, store_dir, "test", process_batch, Pace()
    ).awaitTermination()
    assert intermediate_files and not any(
        Path(urlparse(file).path).exists() for file in intermediate_files
    )


def test_stream_with_lost_checkpoint_fails_instead_of_reprocessing(
    spark, landing, store_dir
):
    source = landing("card_txns")
    store = Store(spark, store_dir)
    source.deliver(0)
    store.notes["last_batch:hourly"] = 5
    store.commit()
    with pytest.raises(StreamingQueryException, match="older than its store"):
        hourly.start(spark, source.folder, store_dir).awaitTermination()


def test_reads_files_with_old_modification_time(
    spark, landing, awkward_data, store_dir
):
    source = landing("card_txns")
    for part in range(3):
        source.deliver(part)
        if part:
            os.utime(f"{source.folder}/{part}.parquet", (10**9, 10**9))
        hourly.start(spark, source.folder, store_dir).awaitTermination()
    hourly_df = Store(spark, store_dir).read(hourly.HOURLY)
    assert_matches_sql(hourly_df, awkward_data, "stream_terminal_hourly")
