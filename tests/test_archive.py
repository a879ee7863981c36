"""Test that month close archives only reconciled payments and leaves job results unchanged."""

from datetime import date
from pathlib import Path

import pytest

from tests.helpers import parse_ts, read_lines, collect_rows
from tests.schemes import small_scheme, make_txn, write_tables
from tests.test_filing import inject_crash_at_write, run_payment
from tillsweep.catalog import QUERIES, run_store_query
from tillsweep.cli import main
from tillsweep.operators.calendar import Period
from tillsweep.plans.settlement.archive import (
    close_month,
    transactions_with_archive_month,
)
from tillsweep.plans.settlement.books import Books, archive_table
from tillsweep.plans.settlement.drills import SimulatedCrash
from tillsweep.plans.settlement.repair import release_orphans
from tillsweep.plans.settlement.snapshot import write_snapshot
from tillsweep.sources.store import Store

DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)


def make_credit(
    lodgement_nr: str, cents: int, created_ts: str | None, tran_code: int = 50
) -> dict:
    entry = {
        "lodgement_nr": lodgement_nr,
        "tran_code": tran_code,
        "amount_cents": cents,
    }
    return {**entry, "created_ts": created_ts and parse_ts(created_ts)}


LEDGER_ENTRIES = [
    make_credit("DEC", 300, "2023-12-31 23:59:59"),
    make_credit("DEC", 300, "2024-01-05 18:00", tran_code=13),
    make_credit("202401300000004", 400, "2024-01-01 00:00"),
    make_credit("DIFFERS", 1, "2023-12-05 18:00"),
    make_credit("TWICE", 600, "2023-12-05 18:00"),
    make_credit("TWICE", 0, "2024-02-05 18:00"),
    make_credit("UNDATED", 700, None),
    make_credit("EMPTY", 5, "2023-12-05 18:00"),
]
# Card 1 has a balance break between the two archive months, but none between archived and live rows.
TRANSACTIONS = [
    make_txn(1, 1, "2023-11-30", "T1", 9000, 100, lodgement_nr="DEC"),
    make_txn(2, 1, "2023-12-02", "T1", 8900, 200, lodgement_nr="DEC"),
    make_txn(3, 1, "2023-12-03", "T1", 9999, 400, lodgement_nr="202401300000004"),
    make_txn(4, 1, "2023-12-04", "T1", 9599, 500, lodgement_nr="DIFFERS"),
    make_txn(5, 2, "2023-12-04", "T1", 9000, 600, lodgement_nr="TWICE"),
    make_txn(6, 3, "2023-12-04", "T1", 9000, 700, lodgement_nr="UNDATED"),
    make_txn(7, 4, "2023-12-04", "T3", 9000, 8000, lodgement_nr="ORPHAN"),
    make_txn(8, 5, "2023-12-04", "T1", 9000, 2500),
    make_txn(
        9,
        6,
        "2024-02-09",
        "T1",
        0,
        0,
        lodgement_nr="DEC",
        card_id=None,
        amount_cents=None,
    ),
]


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory) -> str:
    feed = [*TRANSACTIONS, make_txn(10, 1, "2023-12-01", "T1", 5, 5)]
    tables = {
        "card_txns": TRANSACTIONS,
        "ledger_entries": LEDGER_ENTRIES,
        "txn_feed": feed,
    }
    return str(
        write_tables(tmp_path_factory.mktemp("history"), small_scheme() | tables)
    )


@pytest.fixture(scope="module")
def closed(spark, input_dir, tmp_path_factory) -> Books:
    store_dir = str(tmp_path_factory.mktemp("closed"))
    close_args = ["close", "--input", input_dir, "--store", store_dir, "--month"]
    assert (
        main([*close_args, "2023-12"], spark)
        == main([*close_args, "2024-01"], spark)
        == 0
    )
    return Books.open(spark, input_dir, store_dir)


def get_archive_month_by_txn(books: Books) -> dict:
    return dict(collect_rows(books.archived(), "txn_id", "archive_month"))


def test_archives_only_reconciled_payments_by_credit_month(closed):
    assert get_archive_month_by_txn(closed) == {
        1: DECEMBER,
        2: DECEMBER,
        9: DECEMBER,
        3: JANUARY,
    }
    assert collect_rows(closed.live_transactions(), "txn_id") == [
        (4,),
        (5,),
        (6,),
        (7,),
        (8,),
    ]
    assert collect_rows(closed.transactions()) == collect_rows(
        closed.tables.transactions
    )


def test_archived_month_is_readable_as_standalone_parquet(spark, closed, tmp_path):
    files = Store(spark, closed.store.root).read(archive_table(JANUARY)).inputFiles()
    expected = collect_rows(closed.tables.transactions.where("txn_id = 3"))
    assert collect_rows(spark.read.parquet(*files)) == expected
    command = [
        "archive",
        "--input",
        str(tmp_path / "none"),
        "--store",
        closed.store.root,
    ]
    assert (
        main([*command, "--month", "2024-01", "--output", f"{tmp_path}/january"], spark)
        == 0
    )
    assert (
        collect_rows(spark.read.parquet(f"{tmp_path}/january").drop("archive_month"))
        == expected
    )


@pytest.mark.parametrize(
    "name", ["fraud_report", "ledger_stamp_reconciliation", "bank_file"]
)
def test_queries_include_live_and_archived_rows(spark, input_dir, closed, name):
    result_df = run_store_query(spark, name, input_dir, closed.store.root)
    assert (
        collect_rows(result_df) == collect_rows(QUERIES[name](spark, input_dir)) != []
    )


def test_settled_history_archive_returns_expected_rows(spark, input_dir):
    result_df = QUERIES["settled_history_archive"](spark, input_dir)
    assert collect_rows(result_df, "txn_id", "archive_month", "is_break") == [
        (1, DECEMBER, False),
        (2, DECEMBER, True),
        (3, JANUARY, True),
        *((txn_id, None, False) for txn_id in range(4, 9)),
        (9, DECEMBER, False),
        (10, None, True),
    ]


def test_close_month_is_atomic_and_idempotent(spark, input_dir, store_dir):
    def open_books() -> Books:
        return Books.open(spark, input_dir, store_dir)

    all_txns = collect_rows(open_books().transactions())
    for crash_at_write, archived_count in (1, 0), (2, 3):
        with pytest.raises(SimulatedCrash):
            close_month(inject_crash_at_write(open_books(), crash_at_write), DECEMBER)
        assert (
            collect_rows(
                transactions_with_archive_month(open_books()).drop("archive_month")
            )
            == all_txns
        )
        assert len(get_archive_month_by_txn(open_books())) == archived_count

    paths_before = sorted(Path(store_dir).rglob("*"))
    assert collect_rows(close_month(open_books(), date(2023, 12, 24))) == [
        ("amount_differs", 1, 1, 500, 1),
        ("no_transactions", 1, 0, 0, 5),
        ("ok", 1, 3, 300, 300),
        ("repeated_credit", 1, 1, 600, 600),
    ]
    assert collect_rows(close_month(open_books(), date(2020, 2, 1))) == []
    assert sorted(Path(store_dir).rglob("*")) == paths_before


def test_settlement_resumes_from_snapshot_with_closed_months(
    spark, closed, store_dir, tmp_path
):
    snapshot_dir = str(tmp_path / "snapshot")
    write_snapshot(closed, snapshot_dir)
    books = Books.open(spark, snapshot_dir, store_dir)
    assert get_archive_month_by_txn(books) == get_archive_month_by_txn(closed)
    assert books.tables.live_transactions.count() == 5
    assert collect_rows(
        QUERIES["first_break"](spark, snapshot_dir), "first_break_txn_id"
    ) == [(3,)]

    assert collect_rows(books.load_feed(), "txn_id") == [(10,)]
    assert collect_rows(release_orphans(books), "txn_id") == [(7,)]
    (bank_file,) = run_payment(books)
    assert [line[20:30] + line[79] for line in read_lines(bank_file)[1:-1]] == [
        "00000025055",
        "00000080006",
        "00000105057",
    ]
    close_month(books, JANUARY)
    assert collect_rows(books.archived(JANUARY), "txn_id") == [(3,), (7,), (8,), (10,)]
    assert collect_rows(books.transactions(), "txn_id") == [(n,) for n in range(1, 11)]
    assert books.load_feed().isEmpty()


@pytest.mark.parametrize(
    "last", [date(2023, 12, 31), date(2024, 2, 29), date(2023, 2, 28)]
)
def test_month_period_ends_on_last_day_of_month(last):
    assert Period.month_of(last.replace(day=9)) == Period(last.replace(day=1), last)
