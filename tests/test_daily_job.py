"""End-to-end tests for the daily job: payments, documents, duplicate-run guard and recovery."""

from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pytest

from tests.helpers import (
    parse_ts,
    connect_duckdb,
    read_lines,
    collect_rows,
    list_visible_files,
)
from tests.schemes import BANK_FILE, parameters, small_scheme, make_txn, write_tables
from tillsweep.errors import InputError, SettingError, SettlementError
from tillsweep.operators.calendar import Period
from tillsweep.plans.banking import records
from tillsweep.plans.banking.bank_file import FILE_LIMITS
from tillsweep.plans.fraud.report import publish_report
from tillsweep.plans.settlement.daily import DailySettlement
from tillsweep.plans.settlement.drills import SimulatedCrash, killed_after
from tillsweep.plans.settlement.payouts import BatchLimits
from tillsweep.plans.settlement.queries import split_settlement
from tillsweep.plans.settlement.runs import run_log
from tillsweep.sql_checks import render_check_sql

RUN_TIME = parse_ts("2024-01-30 18:00")
FIRST_PAYMENTS = [
    ("202401300000001", 50, 1001, 2500),
    ("202401300000002", 50, 1002, 3100),
    ("202401300000003", 13, 1, 5600),
]
SWEEP_PAYMENTS = [
    ("202401310000001", 50, 1003, 2000),
    ("202401310000002", 50, 1004, 5),
    ("202401310000003", 13, 1, 2005),
]
FIRST_DOCUMENTS = ["DS_30012024_TST.dat", "DailyBankingSummary_30012024_TST.dat"]
EXPECTED_DIR = Path(__file__).parent / "expected"


def collect_payments(job) -> list[tuple]:
    return collect_rows(
        job.books().ledger(), "lodgement_nr", "tran_code", "merchant_id", "amount_cents"
    )


def collect_unsettled_ids(job) -> list[int]:
    return [txn_id for (txn_id,) in collect_rows(job.books().unsettled(), "txn_id")]


def collect_run_outcomes(job) -> list[tuple]:
    return [
        row[1:]
        for row in collect_rows(run_log(job.books()), "run_id", "outcome", "remarks")
    ]


def output(job) -> Path:
    return Path(job.store_dir) / "out"


@pytest.fixture(scope="module")
def settled(spark, tmp_path_factory):
    """Return the daily job after its first run on the small scheme."""
    base_dir = tmp_path_factory.mktemp("daily")
    input_dir = write_tables(base_dir / "input", small_scheme())
    job = DailySettlement(spark, str(input_dir), str(base_dir / "store"), "TST")
    job.run(RUN_TIME)
    return job


def test_pays_only_totals_strictly_above_minimum(settled):
    assert collect_payments(settled) == FIRST_PAYMENTS
    assert collect_unsettled_ids(settled) == [5, 6, 8, 9]
    assert collect_run_outcomes(settled) == [("SUCCESS", "Run completed successfully")]


def test_bank_file_matches_expected(settled):
    assert read_lines(output(settled) / "DS_30012024_TST.dat") == BANK_FILE


def test_summary_matches_expected(settled):
    summary_path = output(settled) / "DailyBankingSummary_30012024_TST.dat"
    assert read_lines(summary_path) == read_lines(EXPECTED_DIR / "banking_summary.txt")


def test_fraud_report_matches_expected(settled, tmp_path):
    publish_report(
        settled.books().transactions(), RUN_TIME.date(), "TST", str(tmp_path)
    )
    assert read_lines(tmp_path / "FR_30012024_TST.dat") == read_lines(
        EXPECTED_DIR / "fraud_report.txt"
    )


def test_catch_up_resumes_after_crash_sweeps_at_month_end_and_handles_empty_day(
    spark, scheme, store_dir
):
    feed = small_scheme()["txn_feed"] + [
        make_txn(10, 4, "2024-02-01 09:00", "T1", 9000, 9000)
    ]
    input_dir = scheme(
        txn_feed=feed,
        run_log=[(7, parse_ts("2024-01-29 18:00"), None, "FAILURE", None)],
    )
    period = Period(date(2024, 1, 29), date(2024, 2, 1))
    crashed_job = DailySettlement(spark, input_dir, store_dir, "TST")
    crashed_job.run(RUN_TIME, only_delivered=True)
    with killed_after(crashed_job, "payouts"):
        crashed_job.catch_up(period)

    job = DailySettlement(spark, input_dir, store_dir, "TST")
    assert [run.run_id for run in job.catch_up(period)] == [10, 11]
    assert job.catch_up(period) == []
    assert collect_payments(job) == FIRST_PAYMENTS + SWEEP_PAYMENTS
    assert collect_unsettled_ids(job) == [8, 9]
    assert not (output(job) / "DS_01022024_TST.dat").exists()
    empty_summary = read_lines(output(job) / "DailyBankingSummary_01022024_TST.dat")
    assert (len(empty_summary), empty_summary[7].split()[2:]) == (
        13,
        ["00.00", "00.00"],
    )


def test_crash_after_any_write_publishes_nothing_and_retry_pays_exactly_once(
    spark, scheme, store_dir
):
    input_dir = scheme()
    for crash_at_write in count(1):
        writes = []

        def crash_on_write(target: str) -> None:
            writes.append(target)
            if len(writes) == crash_at_write:
                raise SimulatedCrash(target)

        job = DailySettlement(
            spark, input_dir, store_dir, "TST", on_write=crash_on_write
        )
        with pytest.raises(SimulatedCrash):
            job.run(RUN_TIME, retry=True)
        assert list_visible_files(output(job)) == []
        if writes.count("commit") == 2:
            break
        assert collect_payments(job) == []
        assert collect_rows(job.books().transactions(), "txn_id") == [(1,)]

    # The last crash occurred after the commit but before the documents were published.
    job = DailySettlement(spark, input_dir, store_dir, "TST")
    with killed_after(job, str(output(job) / FIRST_DOCUMENTS[0])):
        job.run(RUN_TIME, retry=True)
    assert not job.run(RUN_TIME, retry=True).admitted
    assert collect_payments(job) == FIRST_PAYMENTS
    assert collect_unsettled_ids(job) == [5, 6, 8, 9]
    assert job.books().transactions().count() == 9
    assert list_visible_files(output(job)) == FIRST_DOCUMENTS
    assert read_lines(output(job) / FIRST_DOCUMENTS[0]) == BANK_FILE
    assert [outcome for outcome, _ in collect_run_outcomes(job)].count("SUCCESS") == 1


@pytest.mark.parametrize("limits", [FILE_LIMITS, BatchLimits(3, FILE_LIMITS.cents)])
def test_day_exceeding_file_limits_is_split_into_valid_files(
    spark, scheme, store_dir, limits
):
    half_limit = limits.cents // 2
    amounts = [
        half_limit - 1,
        half_limit,
        5,
        half_limit + 1,
        limits.cents,
        -7,
        *[3000] * 8,
        half_limit,
        half_limit,
        3000,
    ]
    input_dir = scheme(
        card_txns=[
            make_txn(n, n, "2024-01-29", f"T{n}", 0, cents)
            for n, cents in enumerate(amounts)
        ],
        txn_feed=[],
        terminals=[(f"T{n}", n) for n in range(len(amounts))],
        merchants=[(n, "Shop", "062000", "1") for n in range(len(amounts))],
    )
    job = DailySettlement(spark, input_dir, store_dir, "TST", limits)
    job.run(RUN_TIME)

    lines_df = records.read_bank_files(spark, str(output(job)))
    files = records.validate_files(lines_df).collect()
    assert all(
        file.is_valid and file.detail_count <= limits.credits + 1 for file in files
    )
    suffixed_names = {f"DS_30012024_TST-{n}.dat" for n in range(2, len(files) + 1)}
    assert {file.file_name for file in files} == {
        "DS_30012024_TST.dat",
        *suffixed_names,
    }
    ledger_rows = collect_payments(job)
    assert len({lodgement_nr for lodgement_nr, *_ in ledger_rows}) == len(ledger_rows)
    assert [row[3] for row in ledger_rows if row[1] == 50] == [
        n for n in amounts if n > 2000
    ]
    published_rows = collect_rows(
        records.parse_payment_records(lines_df), "lodgement_nr", "amount_cents"
    )
    assert published_rows == [(row[0], row[3]) for row in ledger_rows]


def test_split_file_debits_sum_to_unsplit_debit_on_sample_data(spark, sample_data):
    input_dir = sample_data / "sf0.01"
    limits = BatchLimits(20, 200_000)
    files = split_settlement(
        spark, str(input_dir), limits=limits, with_bulk_feed=False
    ).collect()
    unsplit_debit = (
        connect_duckdb(input_dir)
        .sql(render_check_sql("daily_settlement"))
        .filter("tran_code = 13")
    )
    assert len(files) > 1 and all(file.is_valid for file in files)
    assert [(sum(file.debit_cents for file in files),)] == unsplit_debit[
        "amount_cents"
    ].fetchall()


def test_explicit_output_dir_does_not_require_setting(
    spark, scheme, store_dir, tmp_path
):
    input_dir = scheme(app_parameters=parameters()[1:])
    output_dir = str(tmp_path / "named")
    DailySettlement(spark, input_dir, store_dir, "TST", folder=output_dir).run(RUN_TIME)
    assert list_visible_files(output_dir) == FIRST_DOCUMENTS


def test_crashed_run_blocks_same_day_rerun(spark, scheme, store_dir):
    job = DailySettlement(spark, scheme(), store_dir, "TST")
    with killed_after(job, "commit"):
        job.run(RUN_TIME)
    assert not job.run(RUN_TIME + timedelta(hours=1)).admitted
    assert collect_run_outcomes(job) == [
        ("FAILURE", "Initial run entry creation"),
        ("FAILURE", "Run has already been run today"),
    ]
    assert (collect_payments(job), list_visible_files(output(job))) == ([], [])


@pytest.mark.parametrize(
    ("tables", "error", "message"),
    [
        ({"app_parameters": parameters(FILLER=None)}, SettingError, "FILLER"),
        ({"app_parameters": parameters()[1:]}, SettingError, "OUTPUT_DIRECTORY"),
        ({"reference_values": []}, SettingError, "DMIN"),
        ({"terminals": [("T1", 1001), ("T1", 1002)]}, InputError, "terminal T1"),
        (
            {"txn_feed": [make_txn(2, 1, "2024-01-29", "T1", 0, 10**10)]},
            SettlementError,
            "overflow",
        ),
    ],
)
def test_failed_run_is_logged_and_publishes_nothing(
    spark, scheme, store_dir, tables, error, message
):
    job = DailySettlement(spark, scheme(**tables), store_dir, "TST")
    with pytest.raises(error, match=message):
        job.run(RUN_TIME)
    [(outcome, remarks)] = collect_run_outcomes(job)
    assert outcome == "FAILURE"
    assert (
        remarks.startswith("ERROR ENCOUNTERED")
        and message in remarks
        and len(remarks) <= 255
    )
    assert (
        collect_payments(job),
        collect_unsettled_ids(job),
        list_visible_files(output(job)),
    ) == ([], [], [])
