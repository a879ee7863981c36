"""Tests that a published summary lists all of its day's bank files after any job adds or renames one."""

from pathlib import Path

import pytest

from tests.helpers import read_lines, list_visible_files
from tests.schemes import small_scheme
from tests.test_filing import RUN_TIME, make_purchases, run_payment
from tests.test_register import FIRST, SECOND, SUMMARY_FILE_NAME, inject_crash_on
from tillsweep.operators.calendar import Period
from tillsweep.plans.banking.publishing import Dispatch, deliver
from tillsweep.plans.banking.recovery import recover_crashed_days
from tillsweep.plans.banking.summary import BANK_FILE_LABEL, publish_summaries
from tillsweep.plans.settlement.books import Books
from tillsweep.plans.settlement.daily import DailySettlement
from tillsweep.plans.settlement.drills import SimulatedCrash
from tillsweep.plans.settlement.settle import Terms
from tillsweep.sources.documents import SUPERSEDED_FOLDER
from tillsweep.streaming import settlement

NOON_SUMMARY_FILE_NAME = "DailyBankingSummary_30012024_NOON.dat"


def publish_noon_summary(books: Books) -> Path:
    output_dir = Path(books.store.root, "out")
    period = Period(RUN_TIME.date(), RUN_TIME.date())
    publish_summaries(
        books.ledger(), period, "NOON", str(output_dir), books.bank_files()
    )
    return output_dir


def parse_bank_file_names(summary_path: Path) -> list[str]:
    return read_lines(summary_path)[-3].removeprefix(BANK_FILE_LABEL).split(", ")


def test_daily_job_regenerates_each_summary_once(spark, scheme, store_dir):
    input_dir = scheme(card_txns=small_scheme()["txn_feed"][:3])
    books = Books.open(spark, input_dir, store_dir)
    period = Period(RUN_TIME.date(), RUN_TIME.date())
    run_payment(books, "AM")
    output_dir = publish_noon_summary(books)
    publish_summaries(
        books.ledger(), period, "TST", str(output_dir), books.bank_files()
    )
    DailySettlement(spark, input_dir, store_dir, "TST").run(RUN_TIME)
    assert parse_bank_file_names(output_dir / NOON_SUMMARY_FILE_NAME) == [
        "DS_30012024_AM.dat",
        FIRST,
    ]
    assert read_lines(output_dir / NOON_SUMMARY_FILE_NAME) == read_lines(
        output_dir / SUMMARY_FILE_NAME
    )
    assert len(list_visible_files(output_dir / SUPERSEDED_FOLDER)) == 2


def test_recovery_adds_debit_to_existing_summary(spark, scheme, store_dir):
    credit = {
        "tran_code": 50,
        "bsb": "062000",
        "account_nr": "12345678",
        "amount_cents": 2500,
    }
    credit.update(txn_id=1, lodgement_nr="202401300000001", created_ts=RUN_TIME)
    books = Books.open(
        spark, scheme(ledger_entries=[credit], card_txns=[credit]), store_dir
    )
    output_dir = publish_noon_summary(books)
    recover_crashed_days(books, Dispatch.check(books, "TST"))
    assert parse_bank_file_names(output_dir / NOON_SUMMARY_FILE_NAME) == [FIRST]
    assert read_lines(output_dir / NOON_SUMMARY_FILE_NAME) == read_lines(
        output_dir / SUMMARY_FILE_NAME
    )


def test_stream_regenerates_existing_summary_without_creating_new_ones(
    spark, scheme, store_dir
):
    books = Books.open(spark, scheme(card_txns=make_purchases([6000])), store_dir)
    output_dir = publish_noon_summary(books)
    source_dir = books.tables.path("card_txns")
    settlement_args = Terms.check(books.tables), Dispatch.check(books, "TST")
    settlement.start(
        books.tables, source_dir, store_dir, *settlement_args, lambda: RUN_TIME
    ).awaitTermination()
    assert list_visible_files(output_dir) == [FIRST, NOON_SUMMARY_FILE_NAME]
    assert parse_bank_file_names(output_dir / NOON_SUMMARY_FILE_NAME) == [FIRST]


def test_pending_summary_with_different_tag_lists_renamed_bank_file(
    spark, scheme, store_dir
):
    books = Books.open(spark, scheme(card_txns=make_purchases([6000])), store_dir)
    output_dir = publish_noon_summary(books)
    with pytest.raises(SimulatedCrash):
        run_payment(inject_crash_on(books, "commit"))
    (output_dir / FIRST).write_text("a made-up file of another store\n")
    assert deliver(Books.open(spark, books.tables, store_dir)) == [
        str(output_dir / SECOND)
    ]
    assert parse_bank_file_names(output_dir / NOON_SUMMARY_FILE_NAME) == [SECOND]
