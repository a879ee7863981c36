"""Tests for the bank file register: store migration, crash recovery and output folder audits."""

import hashlib
import shutil
from itertools import count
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
from tests.test_filing import (
    RUN_TIME,
    MAX_FILE_CENTS,
    assert_filed_once,
    make_purchases,
    inject_crash_at_write,
    run_payment,
)
from tillsweep.cli import EXIT_FAILED, EXIT_AUDIT_FINDINGS, main
from tillsweep.errors import InputError, StorageError
from tillsweep.operators.calendar import Period
from tillsweep.plans.banking.publishing import Dispatch, deliver, pay_and_publish
from tillsweep.plans.banking.queries import bank_file_register
from tillsweep.plans.banking.recovery import recover_crashed_days
from tillsweep.plans.banking.register import audit_folder, filed_entries
from tillsweep.plans.banking.reissue import reissue_bank_files
from tillsweep.plans.banking.summary import BANK_FILE_LABEL, publish_summaries
from tillsweep.plans.settlement.books import LEDGER, Books
from tillsweep.plans.settlement.daily import DailySettlement
from tillsweep.plans.settlement.drills import SimulatedCrash, killed_after
from tillsweep.plans.settlement.payouts import BatchLimits
from tillsweep.plans.settlement.settle import Terms
from tillsweep.plans.settlement.snapshot import write_snapshot
from tillsweep.sources.documents import read_whole_files
from tillsweep.sources.outbox import deliver_documents

FIRST, SECOND, THIRD, FOURTH = (
    f"DS_30012024_TST{n}.dat" for n in ("", "-2", "-3", "-4")
)
SUMMARY_FILE_NAME = "DailyBankingSummary_30012024_TST.dat"
SINGLE_CREDIT_LIMITS = BatchLimits(1, MAX_FILE_CENTS)
# Synthetic bank file representing another store's payments for the same day.
EXTERNAL_FILE_BYTES = "".join(f"{line}\n" for line in BANK_FILE).encode()


def read_published_lodgement_nrs(folder: Path) -> list[str]:
    """Return the sorted lodgement numbers from all bank files published in the folder."""
    lines = (line for path in folder.glob("DS_*.dat") for line in read_lines(path))
    return sorted(line[65:80] for line in lines if line.startswith("1"))


def collect_audit_findings(books: Books, folder: Path) -> dict:
    return dict(collect_rows(audit_folder(books, str(folder)), "file_name", "finding"))


def inject_crash_on(books: Books, crash_event: str) -> Books:
    def crash_on_event(event: str) -> None:
        if event == crash_event:
            raise SimulatedCrash(event)

    books.store.on_write = crash_on_event
    return books


def crash_at_every_write(open_books, job, folder: Path) -> int:
    """Crash a job after each write up to its commit, then crash its delivery after each rename."""
    published_nrs = set(read_published_lodgement_nrs(folder))
    initial_version = open_books().store.version
    for attempt in count(1):
        books = open_books()
        try:
            if books.store.version == initial_version:
                job(inject_crash_at_write(books, attempt))
            else:
                deliver(inject_crash_at_write(books, 1))
        except SimulatedCrash:
            assert published_nrs <= set(read_published_lodgement_nrs(folder))
        else:
            return attempt


def test_register_spans_manual_store_migration_within_a_day(spark, scheme):
    register_df = bank_file_register(
        spark, scheme(card_txns=small_scheme()["txn_feed"][:3]), RUN_TIME
    )
    trailer = f"Deskbank file Name : {FIRST}, {SECOND}"
    assert collect_rows(register_df) == [
        (1, FIRST, "202401300000001", "202401300000002", 1, 5000, 5000, 5000, trailer),
        (2, SECOND, "202401300000003", "202401300000004", 1, 3100, 3100, 3100, trailer),
    ]


def test_settle_snapshot_and_daily_with_same_tag_preserve_all_payments(
    spark, scheme, store_dir, tmp_path
):
    input_dir = scheme(card_txns=small_scheme()["txn_feed"][:3])
    folder = Path(store_dir, "out")
    snapshot_dir = str(tmp_path / "snapshot")
    with pytest.raises(SimulatedCrash):
        run_payment(inject_crash_on(Books.open(spark, input_dir, store_dir), "commit"))
    old_books = Books.open(spark, input_dir, store_dir)
    assert collect_audit_findings(old_books, folder) == {FIRST: "undelivered"}
    write_snapshot(old_books, snapshot_dir)
    first_file_bytes = (folder / FIRST).read_bytes()

    job = DailySettlement(
        spark, snapshot_dir, str(tmp_path / "new"), "TST", folder=str(folder)
    )
    job.run(RUN_TIME)
    new_books = job.books()
    assert_filed_once(old_books, new_books.ledger())
    assert (folder / FIRST).read_bytes() == first_file_bytes
    assert (
        read_lines(folder / SUMMARY_FILE_NAME)[-3]
        == f"{BANK_FILE_LABEL}{FIRST}, {SECOND}"
    )
    assert dict(collect_rows(new_books.bank_files(), "file_name", "sha256")) == {
        name: hashlib.sha256((folder / name).read_bytes()).hexdigest()
        for name in (FIRST, SECOND)
    }
    assert collect_audit_findings(new_books, folder) == {FIRST: "ok", SECOND: "ok"}
    with pytest.raises(StorageError, match="exists already"):
        write_snapshot(new_books, snapshot_dir)


def test_published_summary_is_refreshed_by_later_settlements_and_reissues(
    spark, scheme, store_dir
):
    books = Books.open(
        spark, scheme(card_txns=small_scheme()["txn_feed"][:3]), store_dir
    )
    folder = Path(store_dir, "out")
    today = Period(RUN_TIME.date(), RUN_TIME.date())

    def read_listed_file_names() -> str:
        return read_lines(folder / SUMMARY_FILE_NAME)[-3].removeprefix(BANK_FILE_LABEL)

    run_payment(books)
    assert list_visible_files(folder) == [FIRST]
    publish_summaries(books.ledger(), today, "TST", str(folder), books.bank_files())
    (folder / SUMMARY_FILE_NAME.replace("TST", "TST copy")).mkdir()
    books.load_feed()
    run_payment(books, "PM")
    assert read_listed_file_names() == f"{FIRST}, DS_30012024_PM.dat"
    reissue_bank_files(books, Dispatch.check(books, "ALL"))
    assert read_listed_file_names() == "DS_30012024_ALL.dat"

    (folder / THIRD).write_bytes(EXTERNAL_FILE_BYTES)
    Dispatch.check(books, "TST").renew_summaries(books, [today.first])
    assert deliver_documents(books.store) == []


def test_retired_store_rejects_new_payments(spark, scheme, store_dir, tmp_path):
    cli_args = [
        "--input",
        scheme(card_txns=make_purchases([6000])),
        "--store",
        store_dir,
    ]
    assert (
        main(["snapshot", *cli_args, "--to", str(tmp_path / "next"), "--retire"], spark)
        == 0
    )
    assert main(["daily", *cli_args, "--tag", "TST"], spark) == EXIT_FAILED
    assert main(["show", "live", *cli_args], spark) == 0
    assert list_visible_files(f"{store_dir}/out") == []


def test_rerun_on_another_store_does_not_duplicate_payments(spark, scheme, tmp_path):
    input_dir = scheme(card_txns=make_purchases([6000]))
    folder = tmp_path / "bank"

    def open_books(store_name: str) -> Books:
        return Books.open(spark, input_dir, str(tmp_path / store_name))

    terms = Terms.check(open_books("a").tables)
    dispatch = Dispatch.check(open_books("a"), "TST", str(folder))
    with pytest.raises(SimulatedCrash):
        pay_and_publish(
            inject_crash_on(open_books("stopped"), "commit"), terms, dispatch, RUN_TIME
        )
    for store_name in "a", "b":
        assert pay_and_publish(open_books(store_name), terms, dispatch, RUN_TIME) == [
            str(folder / FIRST)
        ]
    assert deliver(open_books("stopped")) == [str(folder / FIRST)]
    assert collect_audit_findings(open_books("b"), folder) == {FIRST: "ok"}


def test_incomplete_snapshot_is_rejected_as_input(
    spark, scheme, store_dir, tmp_path, monkeypatch
):
    books = Books.open(spark, scheme(), store_dir)
    failing_df = spark.range(1).selectExpr(
        "CAST(raise_error('disk full') AS string) AS file_name"
    )
    with monkeypatch.context() as patched, pytest.raises(Exception, match="disk full"):
        patched.setattr(Books, "bank_files", lambda _: failing_df)
        write_snapshot(books, str(tmp_path / "snapshot"))
    with pytest.raises(InputError, match="card_txns"):
        run_payment(
            Books.open(spark, str(tmp_path / "snapshot"), str(tmp_path / "new"))
        )


def test_file_names_in_folder_or_register_are_never_reused(
    spark, scheme, store_dir, tmp_path
):
    books = Books.open(
        spark, scheme(card_txns=small_scheme()["txn_feed"][:3]), store_dir
    )
    folder = Path(store_dir, "out")
    folder.mkdir(parents=True)
    (folder / FIRST).write_bytes(EXTERNAL_FILE_BYTES)
    (folder / "DS_30012024_TSTX-7.dat").write_bytes(EXTERNAL_FILE_BYTES)
    assert run_payment(books) == [str(folder / SECOND)]
    (folder / SECOND).rename(tmp_path / "sent.dat")
    books.load_feed()
    assert run_payment(books) == [str(folder / THIRD)]
    assert (folder / FIRST).read_bytes() == EXTERNAL_FILE_BYTES


def test_name_collision_between_commit_and_delivery_uses_next_name(
    spark, scheme, store_dir
):
    job = DailySettlement(spark, scheme(), store_dir, "TST")
    folder = Path(store_dir, "out")
    commit_counter = count(1)

    def crash_after_payment_commit(event: str) -> None:
        if event == "commit" and next(commit_counter) == 2:
            raise SimulatedCrash(event)

    job.on_write = crash_after_payment_commit
    with killed_after(job, "nothing else"):
        job.run(RUN_TIME)
    (folder / FIRST).write_text("a made-up file of another store\n")
    with pytest.raises(StorageError):
        deliver_documents(job.books().store)

    assert deliver(job.books()) == [str(folder / SECOND)]
    assert read_lines(folder / FIRST) == ["a made-up file of another store"]
    assert read_lines(folder / SECOND) == BANK_FILE
    assert read_lines(folder / SUMMARY_FILE_NAME)[-3] == BANK_FILE_LABEL + SECOND
    assert collect_audit_findings(job.books(), folder) == {
        FIRST: "unregistered",
        SECOND: "ok",
    }


@pytest.mark.parametrize("by_batch", [False, True])
def test_reissue_preserves_all_payments_after_crash_at_any_step(
    spark, scheme, store_dir, by_batch
):
    rows = make_purchases([6000], [5000], [4000])
    input_dir = scheme(card_txns=rows[:1], txn_feed=rows)
    folder = Path(store_dir, "out")

    def open_books() -> Books:
        return Books.open(spark, input_dir, store_dir)

    # With by_batch, the names of the two later files are reused for files with different payments.
    run_payment(open_books(), "AM")
    open_books().load_feed()
    run_payment(open_books(), "TST", SINGLE_CREDIT_LIMITS)
    dispatch = Dispatch.check(open_books(), "TST")
    attempts = crash_at_every_write(
        open_books, lambda b: reissue_bank_files(b, dispatch, by_batch), folder
    )
    assert attempts == (14 if by_batch else 10)
    assert_filed_once(open_books())
    names = [FIRST, SECOND, THIRD] if by_batch else [FIRST]
    assert collect_audit_findings(open_books(), folder) == dict.fromkeys(names, "ok")
    assert open_books().bank_files().where("withdrawn").count() == 3

    # Repeating the delivery must not touch a new file that reuses a withdrawn file's name.
    (folder / "DS_30012024_AM.dat").write_bytes(EXTERNAL_FILE_BYTES)
    assert deliver(open_books()) == []
    assert list_visible_files(folder) == sorted([*names, "DS_30012024_AM.dat"])


def test_recovery_preserves_all_payments_after_crash_at_any_step(
    spark, scheme, store_dir
):
    credits = [
        {"bsb": "062000", "account_nr": "12345678", "amount_cents": 2500},
        {"bsb": "033123", "account_nr": "987654321", "amount_cents": 3100},
    ]
    for n, credit in enumerate(credits, 1):
        credit.update(
            tran_code=50, txn_id=n, lodgement_nr=f"20240130{n:07d}", created_ts=RUN_TIME
        )
    input_dir = scheme(ledger_entries=credits, card_txns=credits)
    folder = Path(store_dir, "out")
    folder.mkdir(parents=True)
    (folder / "DS_30012024_OLD.dat").write_text(
        "".join(f"{line}\n" for line in BANK_FILE[:2])
    )

    def open_books() -> Books:
        return Books.open(spark, input_dir, store_dir)

    dispatch = Dispatch.check(open_books(), "TST")
    assert (
        crash_at_every_write(
            open_books, lambda b: recover_crashed_days(b, dispatch), folder
        )
        == 10
    )
    assert list_visible_files(folder) == [FIRST, SUMMARY_FILE_NAME]
    assert_filed_once(open_books(), open_books().ledger())


def test_reissue_repairs_own_files_and_preserves_external_files(
    spark, scheme, store_dir
):
    books = Books.open(spark, scheme(card_txns=make_purchases([6000])), store_dir)
    folder = Path(store_dir, "out")
    (own_file,) = map(Path, run_payment(books, "AM"))
    # The payee's account number is deliberately tampered with for the test.
    own_file.write_text(own_file.read_text().replace("012345678", "066666666"))
    (folder / FIRST).write_bytes(EXTERNAL_FILE_BYTES)
    reissued_df = reissue_bank_files(books, Dispatch.check(books, "TST"))
    assert collect_rows(reissued_df, "file_name", "account_nr")[0] == (
        SECOND,
        "012345678",
    )
    assert (folder / FIRST).read_bytes() == EXTERNAL_FILE_BYTES
    assert collect_audit_findings(books, folder) == {
        FIRST: "unregistered",
        SECOND: "ok",
    }


def test_audit_reports_each_discrepancy_type(
    spark, scheme, store_dir, tmp_path, slicing
):
    input_dir = scheme(card_txns=make_purchases([6000], [5000], [4000], [3000]))
    books = Books.open(spark, input_dir, store_dir)
    folder = Path(store_dir, "out")
    assert collect_audit_findings(books, folder) == {}
    run_payment(books, limits=SINGLE_CREDIT_LIMITS)
    expected_names = [name for name in (FIRST, SECOND, THIRD, FOURTH) for _ in range(2)]
    assert [
        row[1]
        for row in collect_rows(filed_entries(books), "lodgement_nr", "file_name")
    ] == expected_names

    (folder / SECOND).rename(folder / "DS_junk [1].dat")
    (folder / THIRD).write_bytes((folder / THIRD).read_bytes().replace(b"\n", b"\r\n"))
    manual_entries = [
        {
            "tran_code": 50,
            "amount_cents": 1,
            "lodgement_nr": lodgement_nr,
            "created_ts": created_ts,
        }
        for lodgement_nr, created_ts in (
            ("202401300000007", RUN_TIME),
            ("202401300000009", RUN_TIME),
            (None, RUN_TIME),
            ("202401290000001", parse_ts("2024-01-29 18:00")),
        )
    ]
    books.store.append(LEDGER, make_df(spark, LEDGER.schema, manual_entries))
    assert collect_rows(
        audit_folder(books, str(folder)), "file_name", "finding", "booked_cents"
    ) == [
        (None, "unfiled", 2),
        (SECOND, "missing", 5000),
        (THIRD, "altered", 4000),
        (FOURTH, "ledger_differs", 3001),
        (FIRST, "ok", 6000),
        ("DS_junk [1].dat", "unregistered", None),
    ]


def test_files_predating_the_register_can_be_adopted(
    spark, scheme, store_dir, tmp_path
):
    old_books = Books.open(
        spark, scheme(card_txns=make_purchases([6000], [5000], [4000])), store_dir
    )
    run_payment(old_books, limits=SINGLE_CREDIT_LIMITS)
    input_dir = scheme(ledger_entries=collect_rows(old_books.ledger()))
    folder = Path(store_dir, "out")
    new_store_dir = str(tmp_path / "new")
    audit_args = [
        "audit",
        "--input",
        input_dir,
        "--store",
        new_store_dir,
        "--documents",
        str(folder),
    ]
    assert main(audit_args, spark) == EXIT_AUDIT_FINDINGS

    duplicate_file = folder / "DS_30012024_TWIN.dat"
    external_file = folder / "DS_30012024_OTHER.dat"
    shutil.copy(folder / THIRD, duplicate_file)
    external_file.write_bytes(
        EXTERNAL_FILE_BYTES.replace(b"2024013000000", b"2024013000009")
    )
    assert main([*audit_args, "--adopt"], spark) == EXIT_AUDIT_FINDINGS
    adopted_df = Books.open(spark, input_dir, new_store_dir).bank_files()
    assert collect_rows(adopted_df) == collect_rows(
        old_books.bank_files().where(f"file_name != '{THIRD}'")
    )

    duplicate_file.rename(tmp_path / duplicate_file.name)
    external_file.rename(tmp_path / external_file.name)
    assert main([*audit_args, "--adopt"], spark) == 0


def test_oversized_file_is_listed_but_not_read(spark, tmp_path):
    paths = [tmp_path / "a b+c.dat", tmp_path / "large.dat"]
    for size, path in enumerate(paths, 3):
        path.write_bytes(bytes(size))
    files_df = read_whole_files(spark, list(map(str, paths)), most_bytes=3)
    assert collect_rows(files_df) == [("a b+c.dat", bytes(3)), ("large.dat", None)]
