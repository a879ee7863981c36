"""Tests that a micro-batch reads and writes only the affected data, regardless of history size."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import make_arrow_table, parse_ts, collect_rows
from tests.schemes import make_txn
from tillsweep.operators.parallel import run_in_parallel
from tillsweep.plans.banking.publishing import Dispatch
from tillsweep.plans.fraud.watchlist import WATCHLIST
from tillsweep.plans.settlement.books import Books
from tillsweep.plans.settlement.settle import Terms
from tillsweep.sources.schemas import LEDGER, TRANSACTIONS
from tillsweep.sources.store import Store
from tillsweep.streaming import alerts, bursts, hourly, matching, settlement

MONTHS = range(1, 6)


def make_monthly_transactions(month: int, **overrides) -> list[dict]:
    """Build six rapid purchases for each of three cards. One in the last month is dated 1970."""
    start_ts = parse_ts(f"2024-{month:02d}-10 12:00")
    outlier_ts = "1970-01-01 00:00"
    rows = []
    for n in range(18):
        txn_ts = (
            outlier_ts
            if (month, n) == (MONTHS[-1], 0)
            else str(start_ts + timedelta(minutes=n))
        )
        balance = 10**6 - 1000 * (6 * month + n // 3)
        rows.append(
            make_txn(
                100 * month + n,
                n % 3,
                txn_ts,
                ("T1", "TX")[n % 2],
                balance,
                1000,
                **overrides,
            )
        )
    return rows


def deliver(landing_dir: Path, month: int, schema, rows: list[dict]) -> str:
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), landing_dir / f"{month}.parquet")
    return str(landing_dir)


def rows_written_by_month(store_dir: str, run_month) -> list[int]:
    """Run the stream for each month and return the number of rows written per run.

    The February and March partitions are corrupted during the last run, so reading them fails.
    """
    seen_files, row_counts = set(), []
    for month in MONTHS:
        old_files = Path(store_dir).glob("data/*/period=2024-0[23]-*/*.parquet")
        backups = {path: path.read_bytes() for path in old_files if month == MONTHS[-1]}
        for path, content in backups.items():
            path.write_bytes(bytes(len(content)))
        run_month(month).awaitTermination()
        for path, content in backups.items():
            path.write_bytes(content)
        new_files = set(Path(store_dir).glob("data/**/*.parquet")) - seen_files
        seen_files |= new_files
        row_counts.append(sum(pq.read_metadata(path).num_rows for path in new_files))
    return row_counts


def test_monitors_skip_unaffected_partitions(spark, tmp_path):
    def check_monitor(stream, table, expected_row_count: int) -> None:
        store_dir = str(tmp_path / table.name)

        def run_month(month: int):
            landing_path = tmp_path / f"for_{table.name}"
            source_dir = deliver(
                landing_path, month, TRANSACTIONS, make_monthly_transactions(month)
            )
            return stream.start(spark, source_dir, store_dir)

        row_counts = rows_written_by_month(store_dir, run_month)
        assert any(Path(store_dir).glob("data/*/period=2024-02-*"))
        assert max(row_counts) <= row_counts[0] + 3
        assert Store(spark, store_dir).read(table).count() == expected_row_count

    run_in_parallel(
        spark,
        lambda: check_monitor(hourly, hourly.HOURLY, 11),
        lambda: check_monitor(bursts, bursts.BURSTS, 15),
        lambda: check_monitor(alerts, WATCHLIST, 1),
    )


def test_matching_writes_no_open_items_for_immediately_matched_payments(
    spark, tmp_path, store_dir
):
    def run_month(month: int):
        lodgement_nr = f"2024{month:02d}110000001"
        credit = {"tran_code": 50, "amount_cents": 18_000, "lodgement_nr": lodgement_nr}
        settled_txns = make_monthly_transactions(month, lodgement_nr=lodgement_nr)
        txns_dir = deliver(tmp_path / "stamps", month, TRANSACTIONS, settled_txns)
        credits_dir = deliver(tmp_path / "credits", month, LEDGER, [credit])
        return matching.start(spark, txns_dir, credits_dir, store_dir)

    assert rows_written_by_month(store_dir, run_month) == [1] * len(MONTHS)
    assert any(Path(store_dir).glob("data/*/period=2024-02-11"))


def test_settlement_does_not_rewrite_unpayable_rows(spark, scheme, tmp_path, store_dir):
    books = Books.open(spark, scheme(), store_dir)
    terms = Terms.check(books.tables)
    dispatch = Dispatch.check(books, "TST")

    def run_month(month: int):
        source_dir = deliver(
            tmp_path / "landing", month, TRANSACTIONS, make_monthly_transactions(month)
        )
        run_time = parse_ts("2024-06-10 12:00")
        return settlement.start(
            books.tables, source_dir, store_dir, terms, dispatch, lambda: run_time
        )

    assert len(set(rows_written_by_month(store_dir, run_month))) == 1
    final_books = Books.open(spark, books.tables, store_dir)
    assert collect_rows(final_books.unsettled(), "terminal_id") == [("TX",)] * 45
    assert collect_rows(final_books.ledger(), "lodgement_nr") == [
        (f"20240610{n:07d}",) for n in range(1, 11)
    ]
