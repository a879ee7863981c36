"""Edge-case tests for the queries, using small synthetic inputs and hand-computed results."""

from datetime import date, timedelta

import pytest

from tests.helpers import assert_same_rows, parse_ts
from tests.schemes import BANK_FILE, empty_scheme, write_tables
from tillsweep.catalog import QUERIES

NOON = parse_ts("2024-01-10 12:00")
DAY, JANUARY = date(2024, 1, 10), date(2024, 1, 1)
MERCHANTS = [(1, "One", "062000", "7"), (2, "Two", "06200", "8")]
TERMINALS = [("T1", 1), ("T2", 2), ("T3", None), ("T4", 99), ("T5", 1)]


def offset_from_noon(days: int = 0, seconds: int = 0):
    return NOON + timedelta(days, seconds)


def table(columns: str, *rows, **constants) -> list[dict]:
    """Build row dicts from the named columns and constants; txn_id defaults to 1, 2, 3, ..."""
    return [
        {"txn_id": n, **constants, **dict(zip(columns.split(), row, strict=True))}
        for n, row in enumerate(rows, 1)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables) -> list[tuple]:
        inputs = {
            **empty_scheme(),
            "merchants": MERCHANTS,
            "terminals": TERMINALS,
            **tables,
        }
        return QUERIES[name](spark, str(write_tables(tmp_path, inputs))).collect()

    return run_query


def test_run_guard_admits_lowest_run_id_per_day(run):
    run_log = [
        (1, offset_from_noon(0, 60), None, "FAILURE"),
        (2, NOON, None, "SUCCESS"),
        (3, NOON, None, "success"),
        (4, None, None, "SUCCESS"),
        (5, None, None, None),
    ]
    expected = [
        (1, DAY, True, None, False),
        (2, DAY, False, 1, True),
        (3, DAY, False, 1, False),
    ]
    expected += [(4, None, True, None, False), (5, None, True, None, False)]
    assert_same_rows(run("run_guard", run_log=run_log), expected)


def test_run_calendar_includes_inactive_days_and_month_ends(run):
    november = parse_ts("2023-11-05")
    actual = run(
        "run_calendar",
        run_log=[
            (1, november, None, "SUCCESS"),
            (2, NOON, None, None),
            (3, NOON, None, "SUCCESS"),
        ],
        card_txns=table("download_ts", [NOON], [NOON], [None]),
        ledger_entries=table(
            "tran_code amount_cents", (50, 7), (50, 7), (13, 14), created_ts=NOON
        ),
    )
    rows_by_day = {row[0]: row[1:] for row in actual}
    assert len(rows_by_day) == len(actual) == 91
    assert rows_by_day[date(2023, 12, 31)] == (0, 0, False, november.date(), 0, 0)
    assert rows_by_day[DAY] == (2000, 2, True, DAY, 2, 14)
    assert rows_by_day[date(2024, 2, 28)] == (2000, 0, False, DAY, 0, 0)
    assert rows_by_day[date(2024, 2, 29)] == (0, 0, False, DAY, 0, 0)


def test_active_terminals_require_exact_id_match_and_known_merchant(run):
    txns = table("terminal_id", ["T1"], ["T1"], ["t2"], ["T3"], ["T4"], ["T5 "], [None])
    assert run("active_terminals", card_txns=txns) == [(1, "T1")]


def test_control_totals_treat_any_code_other_than_50_as_debit(run):
    rows = (
        (50, 5, NOON),
        (50, 5, NOON),
        (None, 4, NOON),
        (99, 6, NOON),
        (50, None, None),
    )
    ledger = table("tran_code amount_cents created_ts", *rows, (13, 3, None))
    expected = [(DAY, 2, 2, 4, 10, 10, 0, True), (None, 1, 1, 2, 0, 3, -3, False)]
    assert_same_rows(run("daily_control_totals", ledger_entries=ledger), expected)


def test_payee_details_check_reports_first_validation_error(run):
    details = [("062000", "7"), ("062000", "007"), (None, None), ("06200٠", None)]
    details += [("062000", None), ("062000", "1234567890"), ("062000", "7\n")]
    actual = run(
        "payee_details_check",
        merchants=[(n, "Shop", *pair) for n, pair in enumerate(details, 1)],
        card_txns=table(
            "amount_cents lodgement_nr", (5, None), (9, "x"), terminal_id="T1"
        ),
    )
    errors = "no_bsb", "bad_bsb", "no_account", "bad_account", "bad_account"
    expected = [
        (1, None, "062-000", "000000007", 1, 5),
        (2, None, "062-000", "000000007", 1, 0),
    ]
    expected += [(n, error, None, None, None, 0) for n, error in enumerate(errors, 3)]
    assert_same_rows(actual, expected)


def test_feed_load_audit_classifies_each_row_once(run):
    rows = (1, 1), (1, 2), (2, 10), (2, 10), (2, 10), (3, None), (3, 100), (None, None)
    actual = run(
        "feed_load_audit",
        txn_feed=table("txn_id amount_cents", *rows),
        card_txns=[(1,)],
    )
    expected = [
        ("already_loaded", 2, 3),
        ("new", 1, 10),
        ("copy", 2, 20),
        ("conflict", 2, 100),
    ]
    assert_same_rows(actual, [(None, *row) for row in [*expected, ("null_id", 1, 0)]])


def test_feed_revision_audit_detects_value_moved_between_columns(run):
    columns = "txn_id old_cents amount_cents status lodgement_nr"
    loaded = [(n, 5, None, "A", "x" if n == 2 else None) for n in (1, 2, 3, 4)]
    feed = [
        loaded[0],
        loaded[0],
        (2, None, 5, "A", None),
        loaded[2],
        (3, 5, None, "a", None),
    ]
    actual = run(
        "feed_revision_audit",
        txn_feed=table(columns, *feed, (9, 1, 1, "A", None)),
        card_txns=table(columns, *loaded),
    )
    expected = [
        (2, "revised", 1, "old_cents,amount_cents", True),
        (3, "second_version", 2, "status", False),
        (4, "missing_upstream", 0, None, False),
    ]
    assert_same_rows(actual, expected)


def test_unmatched_transactions_report_reason(run):
    rows = (
        (" t1 ", 1, NOON),
        (" t1 ", 2, offset_from_noon(1)),
        ("TX", None, None),
        ("T3", 3, None),
    )
    txns = table(
        "terminal_id amount_cents txn_ts", *rows, ("T4", 4, None), (None, 5, None)
    )
    txns += [{"txn_id": 8, "terminal_id": "T1"}, {"txn_id": 9, "lodgement_nr": "x"}]
    expected = [
        (" t1 ", "unknown_terminal", 2, 3, NOON, offset_from_noon(1), "T1"),
        ("TX", "unknown_terminal", 1, 0, None, None, None),
        ("T3", "no_merchant", 1, 3, None, None, None),
        ("T4", "unknown_merchant", 1, 4, None, None, None),
        (None, "null_terminal", 1, 5, None, None, None),
    ]
    assert_same_rows(run("unmatched_transactions", card_txns=txns), expected)


def test_download_lag_of_exactly_one_day_is_not_late(run):
    timestamps = [[offset_from_noon(0, lag)] for lag in (-1, 0, 86_400, 86_401)]
    txns = table("download_ts", *timestamps, [None], terminal_id="T1", txn_ts=NOON)
    assert run("terminal_download_lag", card_txns=txns) == [
        ("T1", 4, 43200, 0, 86401, 86401, 1, 1)
    ]


def test_download_gap_of_exactly_seven_days_is_not_reported(run):
    timestamps = (
        NOON,
        offset_from_noon(7),
        offset_from_noon(7),
        offset_from_noon(14, 1),
        parse_ts("2024-02-28 18:00:01"),
        None,
    )
    txns = table("download_ts", *zip(timestamps), terminal_id="T3")
    expected = [
        ("T3", None, offset_from_noon(7), offset_from_noon(14, 1), 7),
        ("T3", None, offset_from_noon(14, 1), None, 35),
    ]
    assert_same_rows(run("terminal_silences", card_txns=txns), expected)


def test_archive_payouts_deduplicate_identical_files(run):
    actual = run(
        "archive_payouts_by_account",
        bank_archive=[
            (name, *line) for name in "ab" for line in enumerate(BANK_FILE, 1)
        ],
        merchants=[(1, "A", "062000", "0012345678"), (2, "B", "033123", "987654321")],
        ledger_entries=[
            (1, "033123", "987654321", 50, 1, 3),
            (1, "062000", "12345678", 13, 1, 4),
        ],
    )
    expected = [
        ("062000", "012345678", 1, 2500, 1, 1),
        ("033123", "987654321", 1, 3100, 2, None),
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(("extra", "state"), [(0, "below_minimum"), (1, "payable")])
def test_total_must_exceed_minimum_to_be_payable(run, extra, state):
    rows = ("T1", 2000, NOON, None), ("T5", extra, None, None), ("T2", 2001, NOON, None)
    columns = "terminal_id amount_cents download_ts lodgement_nr"
    txns = table(columns, *rows, ("T4", None, NOON, None), ("T1", 9, NOON, "x"))
    expected = [
        (DAY, state, 1, 2000),
        (None, state, 1, extra),
        (DAY, "bad_account", 1, 2001),
    ]
    expected += [(DAY, "unmatched", 1, 0), (DAY, "paid", 1, 9)]
    assert_same_rows(run("settlement_position", card_txns=txns), expected)


def test_ageing_buckets_change_after_7_and_30_days(run):
    rows = [
        (parse_ts("2024-02-28") - timedelta(age), 10**n)
        for n, age in enumerate((-1, 7, 8, 30, 31))
    ]
    txns = table("txn_ts amount_cents", *rows, (None, -5), terminal_id="T1")
    expected = [(1, 11, 1100, 10_000, -5, 11_106, date(2024, 1, 28))]
    assert run("held_balance_ageing", card_txns=txns) == expected


def test_statement_opening_balance_includes_all_prior_activity(run):
    rows = (
        (parse_ts("2001-01-01"), 100),
        (parse_ts("2024-01-31 23:59:59"), 20),
        (NOON, -3),
        (None, 9000),
    )
    actual = run(
        "merchant_monthly_statement",
        merchants=MERCHANTS[:1],
        card_txns=table("download_ts amount_cents", *rows, terminal_id="T1"),
        ledger_entries=table(
            "tran_code",
            [50],
            [50],
            [13],
            merchant_id=1,
            amount_cents=40,
            created_ts=offset_from_noon(22),
        ),
    )
    expected = [
        (1, date(2023, 12, 1), 100, 0, 0, 0, 100),
        (1, JANUARY, 100, 20, -3, 0, 117),
        (1, date(2024, 2, 1), 117, 0, 0, 80, 37),
    ]
    assert_same_rows(actual, expected)


def test_remittance_advice_deduplicates_credits(run):
    entries = (
        (50, "a", 2, NOON),
        (50, "a", 1, offset_from_noon(1)),
        (13, "b", 1, NOON),
        (50, "c", 1, NOON),
    )
    txns = ("a", "T1", 10, NOON), ("a", "T1", -3, None), ("a", None, None, None)
    columns = "lodgement_nr terminal_id amount_cents txn_ts"
    actual = run(
        "remittance_advice",
        ledger_entries=table("tran_code lodgement_nr merchant_id created_ts", *entries),
        card_txns=table(columns, *txns, ("b", "T1", 1, NOON)),
    )
    expected = [
        ("a", "T1", 1, DAY, 2, 10, -3, 7, NOON, NOON),
        ("a", None, 1, DAY, 1, 0, 0, 0, None, None),
    ]
    assert_same_rows(actual, expected)


def test_settlement_delay_of_seven_days_is_not_over_a_week(run):
    rows = (
        (offset_from_noon(-7), 100),
        (offset_from_noon(-8), 200),
        (offset_from_noon(3), 100),
        (offset_from_noon(-50), -1),
    )
    actual = run(
        "settlement_delay",
        ledger_entries=table(
            "created_ts", [offset_from_noon(5)], [NOON], tran_code=50, lodgement_nr="a"
        ),
        card_txns=table(
            "txn_ts amount_cents", *rows, terminal_id="T1", lodgement_nr="a"
        ),
    )
    assert actual == [(1, 3, 4.0, 5.0, 8, 200)]


def test_reverting_to_previous_account_starts_new_period(run):
    rows = (
        (NOON, "7", 1),
        (offset_from_noon(1), "7", 2),
        (offset_from_noon(2), "07", None),
        (offset_from_noon(2), "7", 8),
    )
    columns = "created_ts account_nr amount_cents"
    ledger = table(columns, *rows, tran_code=50, merchant_id=1, bsb="062000")
    expected = [
        (1, 1, "062000", "7", NOON, offset_from_noon(2), 2, 3, True),
        (1, 2, "062000", "07", offset_from_noon(2), offset_from_noon(2), 1, 0, False),
        (1, 3, "062000", "7", offset_from_noon(2), None, 1, 8, True),
    ]
    assert_same_rows(run("payee_account_history", ledger_entries=ledger), expected)


def test_turnover_rollup_counts_distinct_cards_per_level(run):
    rows = (
        ("T1", "c", 5),
        ("T1", "c", -2),
        ("T5", "c", 10),
        ("T2", None, None),
        ("T4", "d", 1),
    )
    txns = table("terminal_id card_id amount_cents", *rows, txn_ts=NOON)
    expected = [
        ("terminal", JANUARY, 1, "T1", 2, 5, -2, 1),
        ("terminal", JANUARY, 1, "T5", 1, 10, 0, 1),
        ("terminal", JANUARY, 2, "T2", 1, 0, 0, 0),
        ("merchant", JANUARY, 1, None, 3, 15, -2, 1),
        ("merchant", JANUARY, 2, None, 1, 0, 0, 0),
        ("month", JANUARY, None, None, 4, 15, -2, 1),
        ("all", None, None, None, 4, 15, -2, 1),
    ]
    assert_same_rows(run("turnover_rollup", card_txns=txns), expected)


def test_largest_payouts_break_ties_by_merchant_and_report_share_of_daily_total(run):
    rows = *((n, 10) for n in range(1, 13)), (12, 80), (13, -500)
    ledger = table("merchant_id amount_cents", *rows, tran_code=50, created_ts=NOON)
    expected = [
        (DAY, 1, 12, 90, 0.45),
        *((DAY, n + 1, n, 10, 0.05) for n in range(1, 10)),
    ]
    assert_same_rows(run("largest_daily_payouts", ledger_entries=ledger), expected)


def test_balance_breaks_get_first_matching_cause(run):
    columns = "txn_id txn_ts old_cents new_cents"
    balances = (100, 90), (80, 70), (60, 50), (60, 40), (99, None), (5, 4)
    loaded = [(n, offset_from_noon(n), *pair) for n, pair in enumerate(balances, 1)]
    pending = (
        (7, offset_from_noon(2), 90, 80),
        (8, offset_from_noon(3, 1), 70, 60),
        (None, offset_from_noon(3), 70, 60),
    )
    actual = run(
        "balance_break_causes",
        card_txns=table(columns, *loaded, card_id="c"),
        txn_feed=table(columns, *pending, card_id="c"),
    )
    expected = [(2, "c", 1, 1, -10, "awaiting_load"), (3, "c", 2, 2, -10, "lowered")]
    expected += [(4, "c", 3, 3, 10, "restored"), (5, "c", 4, 4, 59, "raised")]
    assert_same_rows(actual, expected)


TAMPERED_CARD = table(
    "terminal_id old_cents amount_cents new_cents lodgement_nr",
    ("T2", 100, 10, 90, None),
    ("T1", 95, 20, 75, "x"),
    ("T1", 77, 30, 47, None),
    ("T1", 47, -3, 50, None),
    (None, 40, 40, 0, None),
    card_id="c",
)


def test_fraud_exposure_starts_at_first_balance_break(run):
    actual = run("fraud_exposure_by_merchant", card_txns=TAMPERED_CARD)
    assert_same_rows(actual, [(1, 2, 1, 20, 30), (None, 1, 1, 0, 40)])


def test_last_clean_terminal_precedes_first_upward_balance_break(run):
    actual = run("terminal_break_hotspots", card_txns=TAMPERED_CARD)
    assert_same_rows(actual, [("T1", 3, 2, 1, 7, 2 / 3, 0), ("T2", 1, 0, 0, 0, 0.0, 1)])


def test_card_balances_use_latest_non_null_balance(run):
    rows = [
        *TAMPERED_CARD,
        {"txn_id": 6, "card_id": "c"},
        {"txn_id": 7, "card_id": "0c"},
    ]
    expected = [
        ("c", 6, 0, None, 100, 3, 3, -3, 2),
        ("0c", 1, None, None, 0, 0, 0, 0, None),
    ]
    assert_same_rows(run("card_balances", card_txns=rows), expected)


def test_error_code_exposure_sums_signed_discrepancies(run):
    rows = ("E", 100, 30, 90, "x"), ("E", 100, 5, 90, None), ("e", None, 7, 90, None)
    txns = table(
        "status old_cents amount_cents new_cents lodgement_nr", *rows, txn_ts=NOON
    )
    expected = [
        (JANUARY, "E", None, 2, 30, 5, 2, 15),
        (JANUARY, "e", None, 1, 0, 7, 0, 0),
    ]
    assert_same_rows(run("error_code_exposure", card_txns=txns), expected)


def test_double_charge_window_includes_60_seconds_and_excludes_61(run):
    rows = (
        (NOON, 5, "x"),
        (NOON, 5, "x"),
        (offset_from_noon(0, 30), 6, None),
        (offset_from_noon(0, 60), 5, None),
    )
    columns = "txn_ts amount_cents lodgement_nr"
    txns = table(
        columns,
        *rows,
        (offset_from_noon(0, 121), 5, None),
        card_id="c",
        terminal_id="T1",
    )
    expected = [(2, 1, "c", "T1", 5, 0, True), (4, 2, "c", "T1", 5, 60, False)]
    assert_same_rows(run("double_charge_suspects", card_txns=txns), expected)


def test_card_is_dormant_after_31_days(run):
    rows = (
        ("c", NOON, 70),
        ("c", NOON, 50),
        ("d", parse_ts("2020-01-01"), -8),
        ("e", NOON, None),
    )
    actual = run("daily_card_float", card_txns=table("card_id txn_ts new_cents", *rows))
    rows_by_day_offset = {(row[0] - DAY).days: row[1:] for row in actual}
    assert len(rows_by_day_offset) == 90
    expected = [(1, -8, 1, -8), (2, 42, 1, -8), (2, 42, 1, -8), (2, 42, 2, 42)]
    assert [rows_by_day_offset[n] for n in (-1, 0, 30, 31)] == expected


def test_payout_of_exactly_five_times_median_is_not_an_outlier(run):
    amounts = 1, 1, 1, 1, 10, 20, 20, 20, 9000, 50, 101
    rows = [(offset_from_noon(3 * n), cents) for n, cents in enumerate(amounts)]
    ledger = table("created_ts amount_cents", *rows, tran_code=50, merchant_id=1)
    assert run("payout_outliers", ledger_entries=ledger) == [
        (1, date(2024, 2, 9), 101, 20, 5.05)
    ]


def test_risk_score_propagates_for_ten_iterations(run):
    rows = ("c", "T1", 9, 5), ("c", "T2", 6, 1), ("c", "T2", 1, 0), ("d", "T3", 9, 5)
    txns = table("card_id terminal_id old_cents new_cents", *rows)
    # The card's score c is split evenly between its two terminals and propagated back, so every two
    # iterations it becomes 0.15 + 0.85 * 0.85 * c: 0.15 after one iteration, 0.434122 after nine.
    terminal_score = pytest.approx(0.85 * 0.434122 / 2)
    expected = [("T1", 1, terminal_score), ("T2", 1, terminal_score), ("T3", 1, 0)]
    assert sorted(run("terminal_risk_rank", card_txns=txns)) == expected


def test_audit_sample_selects_row_whose_running_total_reaches_sampling_point(run):
    rows = (
        (49_999, "x"),
        (1, "x"),
        (70_000, None),
        (99_999, "x"),
        (-5, "x"),
        (100_001, "x"),
    )
    actual = run("audit_sample", card_txns=table("amount_cents lodgement_nr", *rows))
    assert_same_rows(actual, [(2, "x", 1, 50_000, 1), (6, "x", 100_001, 250_000, 2)])


def test_hourly_window_includes_start_and_excludes_end(run):
    rows = (
        (NOON, "E", None, 5),
        (offset_from_noon(0, 3599), "e", None, -2),
        (offset_from_noon(0, 3600), "A", "", None),
    )
    columns = "txn_ts status error_code amount_cents"
    txns = table(columns, *rows, terminal_id="t", download_ts=offset_from_noon(1, 3599))
    expected = [("t", NOON, 2, 3, 1, 1), ("t", offset_from_noon(0, 3600), 1, 0, 1, 0)]
    assert_same_rows(run("stream_terminal_hourly", card_txns=txns), expected)


def test_payment_match_requires_exactly_one_credit_and_a_transaction(run):
    columns = "lodgement_nr amount_cents"
    credits = ("fine", 5), ("twice", 2), ("twice", 2), ("bare", 0), ("short", 9)
    settled_txns = ("fine", 5), ("fine", None), ("twice", 4), ("", 1), ("short", 8)
    actual = run(
        "stream_payment_matching",
        ledger_entries=table(columns, *credits, tran_code=50),
        card_txns=table(columns, *settled_txns),
    )
    expected = [("twice", 2, 4, 1, 4), ("bare", 1, 0, 0, 0), ("short", 1, 9, 1, 8)]
    assert_same_rows(actual, [*expected, ("", 0, 0, 1, 1)])


def test_any_single_defect_invalidates_bank_file(run):
    # All files but the first are deliberately corrupted for the test.
    header, *details, footer = BANK_FILE

    def replace_at(line: str, position: int, text: str) -> str:
        return line[: position - 1] + text + line[position - 1 + len(text) :]

    larger_debit = replace_at(details[2], 30, "1")
    files = {
        "sound": BANK_FILE,
        "bad line": [header, *details, "", footer],
        "no header": [*details, footer],
        "two headers": [header, *BANK_FILE],
        "late header": [*details, header, footer],
        "no footer": [header, *details],
        "two footers": [*BANK_FILE, footer],
        "early footer": [header, footer, *details],
        "no details": [header, replace_at(replace_at(footer, 31, "0" * 20), 80, "0")],
        "unbalanced": [header, *details[:2], larger_debit, replace_at(footer, 50, "1")],
        **{
            f"footer at {n}": [header, *details, replace_at(footer, n, "1")]
            for n in (30, 40, 50, 80)
        },
    }
    lines = [
        (name, *line) for name, text in files.items() for line in enumerate(text, 1)
    ]
    actual = run("bank_file_validation", bank_archive=lines)
    assert {row.file_name: row.is_valid for row in actual} == {
        n: n == "sound" for n in files
    }
