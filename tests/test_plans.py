"""Tests that physical plans avoid unnecessary scans and shuffles."""

import re

import pytest

from tests.helpers import configured, get_final_plan
from tillsweep.catalog import QUERIES
from tillsweep.operators.ordered import MIN_SLICE_SETTING
from tillsweep.plans.banking.bank_file import build_bank_file_lines
from tillsweep.plans.banking.publishing import Dispatch
from tillsweep.plans.feed import audit
from tillsweep.plans.settlement.books import Books
from tillsweep.sources.store import Store


@pytest.fixture
def plan_of(spark, sample_data):
    def get_query_plan(query_name: str) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            return get_final_plan(
                QUERIES[query_name](spark, str(sample_data / "sf0.01"))
            )

    return get_query_plan


def is_aggregated_before_any_join(plan: str) -> bool:
    above_scan, scan, _ = plan.partition("card_txns")
    return bool(scan) and "HashAggregate" in above_scan.rpartition("Join ")[2]


def test_merchant_totals_prunes_columns_and_pushes_down_unpaid_filter(plan_of):
    plan = plan_of("merchant_totals")
    assert "struct<terminal_id:string,amount_cents:bigint,lodgement_nr:string>" in plan
    assert re.search(r"PushedFilters: \[[^]]*IsNull\(lodgement_nr\)", plan)


def test_report_date_filter_is_pushed_down(plan_of):
    assert "GreaterThanOrEqual(created_ts,2024-01-31T00:00)" in plan_of(
        "ledger_for_date"
    )


@pytest.mark.parametrize("name", ["fraud_trail", "first_break", "card_balances"])
def test_break_detection_shuffles_and_sorts_once(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_sliced_fraud_trail_final_plan_scans_transactions_once(spark, plan_of):
    with configured(
        spark, {MIN_SLICE_SETTING: "1", "spark.sql.shuffle.partitions": "64"}
    ):
        plan = plan_of("fraud_trail")
    assert "_slice" in plan and len(re.findall(r"FileScan .*card_txns", plan)) == 1


def test_turnover_is_aggregated_before_terminal_join(plan_of):
    assert is_aggregated_before_any_join(plan_of("turnover_rollup"))


def test_card_sketches_are_built_before_terminal_join(plan_of, monkeypatch):
    plans = []
    monkeypatch.setattr(
        Store, "upsert", lambda store, table, df: plans.append(get_final_plan(df))
    )
    plan_of("approx_cards_per_merchant")
    assert is_aggregated_before_any_join(plans[0])


def test_revision_audit_shuffles_on_txn_id_and_digests(spark, sample_data, monkeypatch):
    plans = []
    monkeypatch.setattr(
        audit, "materialize", lambda df: plans.append(get_final_plan(df)) or df
    )
    QUERIES["feed_revision_audit"](spark, str(sample_data / "sf0.01"))
    shuffle_keys = set(
        re.findall(
            r"(\w+)#", " ".join(re.findall(r"hashpartitioning\(.*?\)", plans[0]))
        )
    )
    assert shuffle_keys == {"txn_id", "digest_0", "digest_1"}


def test_largest_daily_payouts_applies_window_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("largest_daily_payouts"))


def test_bank_files_scan_and_shuffle_entries_once(spark, sample_data, store_dir):
    books = Books.open(spark, str(sample_data / "sf0.01"), store_dir)
    entries_df = books.ledger().where("date(created_ts) = '2024-02-23'")
    plan = get_final_plan(
        build_bank_file_lines(entries_df, Dispatch.check(books, "TST").envelope, "TST")
    )
    assert [
        plan.count(operator) for operator in ("FileScan", "Exchange", "Sort [")
    ] == [1, 1, 1]


@pytest.mark.parametrize(
    ("name", "most_jobs"),
    [("card_history", 5), ("settle_transactions", 35), ("bank_file", 44)],
)
def test_daily_queries_stay_within_spark_job_limit(spark, sample_data, name, most_jobs):
    sc = spark.sparkContext
    sc.setJobGroup(name, name)
    try:
        QUERIES[name](spark, str(sample_data / "sf0.01")).write.mode("append").save(
            format="noop"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(name)) <= most_jobs
