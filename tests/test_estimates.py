"""Test that approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.helpers import connect_duckdb, collect_rows
from tillsweep.plans.estimates import queries, sketches
from tillsweep.sources.store import Store
from tillsweep.sources.tables import Tables
from tillsweep.sql_checks import render_check_sql

MERCHANT_TRANSACTIONS_SQL = render_check_sql("merchant_transactions")


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample_data, awkward_data):
    return sample_data / "sf0.1" if request.param == "sample" else awkward_data


def near(true_count: int):
    return pytest.approx(true_count, rel=0.05, abs=min(true_count, 2))


def test_cards_per_merchant(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT merchant_id, period, count(*), count(DISTINCT card_id)
        FROM (SELECT *, unnest([strftime(txn_ts, '%Y-%m'), 'all']) AS period FROM ({MERCHANT_TRANSACTIONS_SQL}))
        WHERE card_id IS NOT NULL AND txn_ts IS NOT NULL
        GROUP BY ALL ORDER BY ALL
    """)
    estimates = collect_rows(queries.approx_cards_per_merchant(spark, str(folder)))
    assert estimates == [
        (*key, near(card_count)) for *key, card_count in exact.fetchall()
    ]


def test_incremental_sketches_match_full_computation(spark, awkward_data, store_dir):
    tables = Tables(spark, str(awkward_data))
    for month_filter in ("month(txn_ts) <= 2", "month(txn_ts) >= 2"):
        transactions_df = tables.transactions.where(month_filter)
        sketches_df = sketches.store_card_sketches(
            Store(spark, store_dir), transactions_df, tables.owners
        )
    expected_df = queries.approx_cards_per_merchant(spark, tables.folder)
    assert collect_rows(
        sketches.estimate_cards_per_merchant(sketches_df)
    ) == collect_rows(expected_df)


def test_rolling_active_cards(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT day::DATE, count(DISTINCT card_id) FILTER (used = day),
            count(DISTINCT card_id) FILTER (used > day::DATE - 7), count(DISTINCT card_id)
        FROM generate_series(DATE '2023-12-01', DATE '2024-02-28', INTERVAL 1 DAY) days (day)
        LEFT JOIN (SELECT DISTINCT card_id, txn_ts::DATE AS used FROM txn_feed)
            ON used BETWEEN day::DATE - 29 AND day
        GROUP BY ALL ORDER BY ALL
    """)
    estimates = collect_rows(queries.approx_rolling_active_cards(spark, str(folder)))
    assert estimates == [(day, *map(near, counts)) for day, *counts in exact.fetchall()]


def test_amount_quantiles(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT merchant_id, list(amount_cents ORDER BY amount_cents)
        FROM ({MERCHANT_TRANSACTIONS_SQL}) WHERE amount_cents > 0 GROUP BY ALL ORDER BY ALL
    """)
    estimates = collect_rows(queries.approx_amount_quantiles(spark, str(folder)))
    for row, (merchant_id, amounts) in zip(estimates, exact.fetchall(), strict=True):
        assert row[:4] == (merchant_id, len(amounts), amounts[0], amounts[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            assert estimate in amounts
            assert (
                bisect_left(amounts, estimate) <= (quantile + 0.01) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, estimate) >= (quantile - 0.01) * len(amounts) - 1
            )


def test_heavy_hitters(spark, folder):
    estimates = collect_rows(queries.approx_heavy_hitters(spark, str(folder)))
    for kind in ("card", "terminal"):
        count_sql = f"SELECT {kind}_id, count(*) FROM txn_feed WHERE {kind}_id IS NOT NULL GROUP BY 1"
        exact = dict(connect_duckdb(folder).sql(count_sql).fetchall())
        row_count = sum(exact.values())
        reported = {
            key: (count, total)
            for row_kind, key, count, total in estimates
            if row_kind == kind
        }
        assert reported.keys() >= {
            key for key, count in exact.items() if count >= 0.01 * row_count
        }
        for key, count_and_total in reported.items():
            assert exact[key] >= 0.005 * row_count
            assert count_and_total == (
                pytest.approx(exact[key], abs=0.002 * row_count),
                row_count,
            )
