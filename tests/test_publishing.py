"""Tests for bank file reissues, report regeneration and the transaction export."""

from datetime import date
from pathlib import Path

import pytest

from tests.helpers import (
    parse_ts,
    make_df,
    read_lines,
    collect_rows,
    list_visible_files,
)
from tests.schemes import BANK_FILE, small_scheme
from tillsweep.operators.calendar import Period
from tillsweep.plans.banking import records
from tillsweep.plans.banking.bank_file import detail_line
from tillsweep.plans.banking.publishing import Dispatch
from tillsweep.plans.banking.reissue import reissue_bank_files, get_withheld_days
from tillsweep.plans.banking.summary import publish_summaries
from tillsweep.plans.feed.export import export_transactions
from tillsweep.plans.fraud.queries import fraud_report, text_sink
from tillsweep.plans.fraud.report import publish_report
from tillsweep.plans.settlement.books import Books
from tillsweep.sources.schemas import LEDGER, TRANSACTIONS
from tillsweep.sources.store import Store


def make_ledger_entry(day: int, tran_code: int, cents: int, **overrides) -> dict:
    return {
        "bsb": "062000",
        "account_nr": "1",
        "tran_code": tran_code,
        "amount_cents": cents,
        "lodgement_nr": f"202401{day:02d}{100 - tran_code:07d}",
        "created_ts": parse_ts(f"2024-01-{day:02d} 18:00"),
        **overrides,
    }


def test_reissue_publishes_valid_files_and_reports_withheld_reasons(
    spark, scheme, store_dir
):
    ledger = [
        make_ledger_entry(1, 50, 7, title="Straße\n😀" * 4, remitter="OF THE TIME"),
        make_ledger_entry(1, 13, 7),
        make_ledger_entry(2, 50, 7),
        make_ledger_entry(3, 50, 0, account_nr="1234567890"),
        *[make_ledger_entry(4, 50, 6 * 10**9), make_ledger_entry(4, 13, 6 * 10**9)] * 2,
    ]
    books = Books.open(spark, scheme(ledger_entries=ledger), store_dir)
    for _ in range(2):
        reissued_df = reissue_bank_files(books, Dispatch.check(books, "TST"))
        assert collect_rows(reissued_df, "line_no", "remitter") == [
            (2, "OF THE TIME"),
            (3, None),
        ]
    assert collect_rows(
        get_withheld_days(books), "business_date", "withheld_reason"
    ) == [
        (date(2024, 1, 2), "unbalanced"),
        (date(2024, 1, 3), "unfit_entries"),
        (date(2024, 1, 4), "total_too_large"),
    ]
    lines = read_lines(Path(store_dir) / "out" / "DS_01012024_TST.dat")
    assert lines[1][30:62] == ("STRASSE 😀" * 4)[:32]
    validation_df = records.validate_files(
        records.read_bank_files(spark, f"{store_dir}/out")
    )
    assert collect_rows(validation_df, "file_name", "is_valid") == [
        ("DS_01012024_TST.dat", True)
    ]


@pytest.mark.parametrize(
    "fault",
    [
        {"account_nr": "1234567890"},
        {"account_nr": None},
        {"bsb": "0620001"},
        {"amount_cents": -1},
    ],
)
def test_detail_line_rejects_invalid_fields_instead_of_truncating(spark, fault):
    with pytest.raises(Exception, match=f"{next(iter(fault))} must be"):
        make_df(spark, LEDGER, [{**make_ledger_entry(1, 50, 7), **fault}]).select(
            detail_line()
        ).collect()


def test_folder_scan_quarantines_malformed_lines_idempotently(
    spark, tmp_path, store_dir
):
    # The second line is deliberately truncated for the test.
    (tmp_path / "DS_30012024_A.dat").write_text(
        "\n".join([BANK_FILE[0], "1062", *BANK_FILE[2:]])
    )
    (tmp_path / "FR_30012024_A.dat").write_text("not a bank file")
    lines_df = records.read_bank_files(spark, str(tmp_path))
    store = Store(spark, store_dir)
    for _ in range(2):
        scanned_df = records.scan_bank_files(lines_df, store)
        assert collect_rows(scanned_df, "line_no", "amount_cents") == [
            (3, 3100),
            (4, 5600),
        ]
        assert collect_rows(store.read(records.MALFORMED_LINES)) == [
            ("DS_30012024_A.dat", 2, "1062")
        ]


def test_backfill_overwrites_only_days_in_its_period(spark, tmp_path):
    ledger_df = make_df(
        spark, LEDGER, [make_ledger_entry(day, 50, 7) for day in (1, 2, 3)]
    )
    publish_summaries(
        ledger_df, Period(date(2024, 1, 1), date(2024, 1, 3)), "TST", str(tmp_path)
    )
    publish_summaries(
        ledger_df.limit(0),
        Period(date(2024, 1, 2), date(2024, 1, 2)),
        "TST",
        str(tmp_path),
    )
    assert [
        len(read_lines(tmp_path / name)) for name in list_visible_files(tmp_path)
    ] == [14, 13, 14]


def test_empty_fraud_report_has_header_and_trailer(spark, tmp_path):
    publish_report(
        make_df(spark, TRANSACTIONS, []), date(2024, 9, 5), "TST", str(tmp_path)
    )
    lines = read_lines(tmp_path / "FR_05092024_TST.dat")
    assert (len(lines), lines[3], lines[9][-11:]) == (
        11,
        "Date 05-SEP-2024",
        "05 Sep 2024",
    )


def test_written_fraud_report_matches_query_output(spark, awkward_data):
    written_lines = collect_rows(text_sink(spark, str(awkward_data)), "line_no", "line")
    assert written_lines[6:-5] == collect_rows(
        fraud_report(spark, str(awkward_data)), "line_no", "line"
    )


def test_export_overwrites_previous_export(spark, tmp_path):
    transactions_df = make_df(spark, TRANSACTIONS, small_scheme()["txn_feed"])
    export_dir = str(tmp_path / "export")
    export_transactions(transactions_df, export_dir)
    export_transactions(transactions_df.where("txn_id = 8"), export_dir)
    exported_df = spark.read.parquet(f"{export_dir}/transactions.parquet")
    assert collect_rows(exported_df, "txn_id", "amount_dollars") == [(8, "00-1.50")]
