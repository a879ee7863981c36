"""Tests that each booked payment appears in the bank files exactly once across reruns and crashes."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest

from tests.helpers import parse_ts, read_lines, collect_rows, list_visible_files
from tests.schemes import small_scheme, make_txn
from tillsweep.errors import SettingError, SettlementError
from tillsweep.plans.accounting.controls import (
    classify_payment,
    aggregate_payment_sides,
)
from tillsweep.plans.banking import records
from tillsweep.plans.banking.bank_file import FILE_LIMITS
from tillsweep.plans.banking.publishing import Dispatch, pay_and_publish
from tillsweep.plans.banking.recovery import recover_crashed_days
from tillsweep.plans.banking.reissue import reissue_bank_files, get_withheld_days
from tillsweep.plans.settlement.books import LEDGER, Books
from tillsweep.plans.settlement.daily import DailySettlement
from tillsweep.plans.settlement.drills import SimulatedCrash
from tillsweep.plans.settlement.payouts import BatchLimits
from tillsweep.plans.settlement.settle import Terms

RUN_TIME = parse_ts("2024-01-30 18:00")
MAX_FILE_CENTS = FILE_LIMITS.cents


def run_payment(
    books: Books, tag: str = "TST", limits: BatchLimits | None = None
) -> list[str]:
    dispatch = Dispatch.check(books, tag, limits=limits)
    return pay_and_publish(books, Terms.check(books.tables), dispatch, RUN_TIME)


def assert_filed_once(books: Books, entries_df=None) -> None:
    lines_df = records.read_bank_files(books.store.spark, f"{books.store.root}/out")
    assert set(collect_rows(records.validate_files(lines_df), "is_valid")) == {(True,)}
    ledger_rows = collect_rows(
        entries_df or books.store.read(LEDGER), "lodgement_nr", "amount_cents"
    )
    assert (
        collect_rows(
            records.parse_payment_records(lines_df), "lodgement_nr", "amount_cents"
        )
        == ledger_rows
    )
    assert len(dict(ledger_rows)) == len(ledger_rows)


def inject_crash_at_write(books: Books, write_number: int) -> Books:
    write_counter = count(1)

    def crash_on_write(description: str) -> None:
        if next(write_counter) == write_number:
            raise SimulatedCrash(description)

    books.store.on_write = crash_on_write
    return books


def make_purchases(*amounts_by_terminal: list[int]) -> list[dict]:
    txn_ids = count()
    return [
        make_txn(next(txn_ids), 1, "2024-01-29", f"T{terminal}", 0, cents)
        for terminal, amounts in enumerate(amounts_by_terminal, 2)
        for cents in amounts
    ]


def test_payouts_over_file_limit_are_split_and_can_be_reissued(
    spark, scheme, store_dir
):
    amounts = [MAX_FILE_CENTS // 7] * 20 + [
        MAX_FILE_CENTS,
        MAX_FILE_CENTS // 2 + 1,
        10**15,
        -(10**15),
        -MAX_FILE_CENTS // 3,
        0,
    ]
    input_dir = scheme(
        card_txns=make_purchases(
            amounts, [MAX_FILE_CENTS, 1], [2 * MAX_FILE_CENTS + 5, -5], [3000]
        )
    )
    books = Books.open(spark, input_dir, store_dir)
    run_payment(books, limits=FILE_LIMITS)
    assert_filed_once(books)
    merchant_totals_df = (
        books.ledger()
        .where("tran_code = 50")
        .groupBy("merchant_id")
        .sum("amount_cents")
    )
    assert collect_rows(merchant_totals_df) == [
        (1001, sum(amounts)),
        (1002, MAX_FILE_CENTS + 1),
        (1003, 2 * MAX_FILE_CENTS),
        (1004, 3000),
    ]
    assert books.unsettled().isEmpty()
    # Only the two instalments of the single over-limit amount cannot match their settled transactions.
    mismatched_df = aggregate_payment_sides(books.ledger(), books.transactions()).where(
        classify_payment() != "ok"
    )
    assert collect_rows(mismatched_df, "credit_cents", "txn_cents") == [
        (MAX_FILE_CENTS, 0),
        (MAX_FILE_CENTS, 2 * MAX_FILE_CENTS),
    ]

    published_files = list_visible_files(f"{store_dir}/out")
    for by_batch, expected_reasons in ((False, [("total_too_large",)]), (True, [])):
        reissue_bank_files(books, Dispatch.check(books, "TST"), by_batch)
        assert (
            collect_rows(get_withheld_days(books), "withheld_reason")
            == expected_reasons
        )
        assert list_visible_files(f"{store_dir}/out") == published_files
        assert_filed_once(books)


def test_sample_bulk_feed_is_paid_in_full(spark, sample_data, store_dir):
    output_dir = f"{store_dir}/out"
    job = DailySettlement(
        spark, f"{sample_data}/sf0.01", store_dir, "T", FILE_LIMITS, output_dir, True
    )
    job.run(parse_ts("2024-02-28 18:00"))
    assert len(list_visible_files(output_dir)) > 3
    books = job.books()
    assert_filed_once(books)
    payment_sides_df = aggregate_payment_sides(
        books.store.read(LEDGER), books.stored_transactions()
    )
    credit_cents, txn_cents = (
        payment_sides_df.groupBy().sum("credit_cents", "txn_cents").first()
    )
    assert credit_cents == txn_cents > MAX_FILE_CENTS


def test_overflow_fails_before_any_transaction_is_settled(spark, scheme, store_dir):
    books = Books.open(
        spark, scheme(card_txns=make_purchases([MAX_FILE_CENTS], [2001])), store_dir
    )
    with pytest.raises(
        SettlementError, match="2 credits of 10000002000 cents overflow"
    ):
        run_payment(books)
    assert books.settled().isEmpty() and books.store.version == 0


def test_reissue_supersedes_all_files_for_the_day(spark, scheme, store_dir):
    books = Books.open(
        spark, scheme(card_txns=make_purchases([6000], [5000], [4000])), store_dir
    )
    assert len(run_payment(books, "AM", BatchLimits(1, MAX_FILE_CENTS))) == 3
    reissue_bank_files(books, Dispatch.check(books, "TST"))
    assert list_visible_files(f"{store_dir}/out") == ["DS_30012024_TST.dat"]
    assert_filed_once(books)

    books.store.append(
        LEDGER, books.ledger().where("tran_code = 50 AND amount_cents = 4000")
    )
    assert reissue_bank_files(books, Dispatch.check(books, "TST")).isEmpty()
    assert list_visible_files(f"{store_dir}/out") == []
    assert len(list_visible_files(f"{store_dir}/out/_superseded")) == 4


def test_crashes_and_reused_tag_do_not_drop_or_duplicate_payments(
    spark, scheme, store_dir
):
    input_dir = scheme(card_txns=small_scheme()["txn_feed"][:3])

    def reopen_books() -> Books:
        return Books.open(spark, input_dir, store_dir)

    # The sixth write is the commit, after which only file delivery remains.
    for write_number in (3, 4, 5, 6):
        with pytest.raises(SimulatedCrash):
            run_payment(inject_crash_at_write(reopen_books(), write_number))
        assert list_visible_files(f"{store_dir}/out") == []
    reopen_books().load_feed()
    run_payment(reopen_books())
    assert run_payment(reopen_books()) == []
    assert list_visible_files(f"{store_dir}/out") == [
        "DS_30012024_TST-2.dat",
        "DS_30012024_TST.dat",
    ]
    assert_filed_once(reopen_books())


def test_rejects_tag_with_file_sequence_suffix(spark, scheme, store_dir):
    with pytest.raises(SettingError, match="further file"):
        Dispatch.check(Books.open(spark, scheme(), store_dir), "TST-2")


def test_crashed_day_is_recovered_once_and_only_if_it_reconciles(
    spark, scheme, store_dir
):
    def credit(
        day: int, counter: int, cents: int, hour: int = 18, account: str = "1"
    ) -> dict:
        lodgement_nr = f"202401{day:02d}{counter:07d}"
        created_ts = parse_ts(f"2024-01-{day:02d} {hour}:00")
        details = {
            "bsb": "062000",
            "account_nr": account,
            "tran_code": 50,
            "amount_cents": cents,
        }
        return {**details, "lodgement_nr": lodgement_nr, "created_ts": created_ts}

    ledger = [
        credit(1, 1, 5),
        credit(1, 2, 6, hour=19),
        credit(2, 1, 7),
        credit(5, 1, 9),
    ]
    ledger += [
        credit(3, 1, 8, account="1234567890"),
        {**credit(4, 1, 1), "tran_code": None},
    ]
    settled_txns = [
        {**row, "txn_id": txn_id}
        for txn_id, row in enumerate([*ledger, ledger[2], credit(1, 8, 1)])
    ]
    input_dir = scheme(ledger_entries=ledger, card_txns=settled_txns)
    output_dir = Path(store_dir) / "out"
    output_dir.mkdir(parents=True)
    (output_dir / "DS_01012024_TST.dat").write_text("a made-up partial file\n")

    def recover(books: Books) -> list[tuple]:
        return collect_rows(recover_crashed_days(books, Dispatch.check(books, "TST")))

    with pytest.raises(SimulatedCrash):
        recover(inject_crash_at_write(Books.open(spark, input_dir, store_dir), 2))
    unrecovered_days = [
        (date(2024, 1, 2), 1, 7, "unreconciled", None, None),
        (date(2024, 1, 3), 1, 8, "unfit", None, None),
    ]
    assert recover(Books.open(spark, input_dir, store_dir)) == [
        (date(2024, 1, 1), 2, 11, "completed", "202401010000009", 5),
        *unrecovered_days,
        (date(2024, 1, 5), 1, 9, "completed", "202401050000002", 4),
    ]
    books = Books.open(spark, input_dir, store_dir)
    assert recover(books) == unrecovered_days
    debits = collect_rows(books.store.read(LEDGER), "created_ts", "amount_cents")
    assert debits == [
        (parse_ts("2024-01-01 19:00"), 11),
        (parse_ts("2024-01-05 18:00"), 9),
    ]
    assert_filed_once(books, books.ledger().where("day(created_ts) IN (1, 5)"))
    assert [
        len(read_lines(output_dir / name)) for name in list_visible_files(output_dir)
    ] == [5, 4, 16, 15]
