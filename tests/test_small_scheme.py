"""Tests for queries on the small example scheme, using hand-calculated expected results."""

import pytest

from tests.helpers import parse_ts, collect_rows
from tests.schemes import SETTINGS, small_scheme, write_tables
from tillsweep.catalog import QUERIES

RUN_TIME = parse_ts("2024-01-30 18:00")
ACTIVE_SETTINGS = {
    name: SETTINGS[name.upper()] for name in ("trace", "remitter", "gst")
}
PAYER_TITLE = "Example Card Services Großhandel Limited"


def make_ledger_entry(
    lodgement_nr: str,
    tran_code: int | None,
    merchant_id: int,
    account: str,
    **overrides,
) -> dict:
    payment = {
        "lodgement_nr": lodgement_nr,
        "tran_code": tran_code,
        "merchant_id": merchant_id,
    }
    return {
        **payment,
        "bsb": "999001",
        "account_nr": account,
        "amount_cents": 2500,
        **overrides,
    }


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    """Return a query runner with all nine transactions loaded and only the first one paid."""
    tables = small_scheme()
    tables["card_txns"] += tables["txn_feed"][1:]
    tables["organisations"] = [(1, "999001", "100200300", PAYER_TITLE)]
    tables["ledger_entries"] = [
        make_ledger_entry("A", 50, 1001, "12345678", **ACTIVE_SETTINGS),
        make_ledger_entry(
            "B", 13, 1, "0100200300", **ACTIVE_SETTINGS | {"remitter": "OLD NAME"}
        ),
        make_ledger_entry("C", None, 1001, "7"),
        make_ledger_entry("D", 50, 1, "100200300", amount_cents=None),
    ]
    input_dir = str(write_tables(tmp_path_factory.mktemp("small"), tables))
    return lambda name, *args: QUERIES[name](spark, input_dir, *args)


def test_debits_have_null_merchant_and_unknown_code_defaults_to_debit(query):
    columns = "lodgement_nr", "merchant_id", "debit_cents", "credit_cents"
    assert collect_rows(query("debit_credit_split"), *columns) == [
        ("A", 1001, None, 2500),
        ("B", None, 2500, None),
        ("C", None, 2500, None),
        ("D", 1, None, None),
    ]


def test_organisation_lookup_truncates_payer_title_to_32_characters(query):
    result_df = query("organisation_lookup")
    payer = 1, "999001", "100200300", "Example Card Services Großhandel"
    assert collect_rows(result_df, "lodgement_nr", *result_df.columns[-5:]) == [
        ("A", *payer, False),
        ("B", *payer, False),
        ("C", *payer, True),
        ("D", *payer, True),
    ]


def test_entry_is_current_only_if_all_three_active_settings_match(query):
    actual = collect_rows(
        query("parameter_lookup"), "lodgement_nr", "active_remitter", "is_current"
    )
    assert actual == [
        (lodgement_nr, "CARD SETTLEMENTS", lodgement_nr == "A")
        for lodgement_nr in "ABCD"
    ]


def test_total_equal_to_minimum_has_one_cent_shortfall(query):
    assert collect_rows(query("reference_lookup")) == [
        (1001, 2500, 2000, 0),
        (1002, 3100, 2000, 0),
        (1003, 2000, 2000, 1),
        (1004, 5, 2000, 1996),
        (1005, -150, 2000, 2151),
    ]


def test_small_totals_are_payable_only_at_month_end(query):
    assert collect_rows(query("payable_count", RUN_TIME.date())) == [(2,)]
    assert collect_rows(query("payable_count", parse_ts("2024-01-31").date())) == [(4,)]


def test_returns_full_history_for_flagged_card_only(query):
    assert collect_rows(query("distinct_cards")) == [
        (f"6{card:016d}",) for card in (1, 2, 3)
    ]
    assert collect_rows(query("flagged_card_history"), "txn_id") == [
        (4,),
        (5,),
        (6,),
        (7,),
    ]


def test_live_books_reflect_each_run_immediately(query):
    result_df = query("live_books_analysis", RUN_TIME, parse_ts("2024-01-31 18:00"))
    assert collect_rows(result_df.where("merchant_id IN (1001, 1003, 1006)")) == [
        ("after_daily", 1001, 0, 0, False, 5000, 5000),
        ("after_daily", 1003, 1, 2000, False, 0, 0),
        ("after_daily", 1006, 0, 0, False, 0, 0),
        ("after_month_end", 1001, 0, 0, False, 5000, 5000),
        ("after_month_end", 1003, 0, 0, False, 2000, 2000),
        ("after_month_end", 1006, 0, 0, False, 0, 0),
        ("before", 1001, 2, 2500, True, 2500, 2500),
        ("before", 1003, 1, 2000, False, 0, 0),
        ("before", 1006, 0, 0, False, 0, 0),
    ]


def test_lodgement_numbers_are_sequential_across_same_day_settlements(spark, scheme):
    input_dir = scheme(card_txns=small_scheme()["txn_feed"][:3])
    morning_file = "DS_30012024_AM.dat"
    afternoon_file = "DS_30012024_PM.dat"
    assert collect_rows(QUERIES["settle_and_publish"](spark, input_dir, RUN_TIME)) == [
        (morning_file, 2, "202401300000001", 50, "062000", "012345678", 5000, 1001, 3),
        (morning_file, 3, "202401300000002", 13, "999001", "100200300", 5000, 1, 0),
        (
            afternoon_file,
            2,
            "202401300000003",
            50,
            "033123",
            "987654321",
            3100,
            1002,
            2,
        ),
        (afternoon_file, 3, "202401300000004", 13, "999001", "100200300", 3100, 1, 0),
    ]
