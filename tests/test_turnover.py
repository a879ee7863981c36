"""Tests that the turnover rollup keeps tasks small and counts exact for any data distribution."""

import random
import re
from datetime import datetime

import pytest

from tests.helpers import assert_same_rows, get_final_plan, make_df
from tillsweep.plans.accounting import queries, statements

COLUMNS = {
    "txn_ts": "timestamp_ntz",
    "terminal_id": "string",
    "card_id": "string",
    "amount_cents": "bigint",
}


def random_transactions(count: int) -> list[dict]:
    rng = random.Random(1)
    timestamps = None, datetime(2024, 1, 31, 23, 59), datetime(2024, 2, 1)
    column_values = (
        timestamps,
        [None, "T1", "T2", "T3", "T5"],
        [None, *"abcdefghij"],
        [None, -3, 0, 7],
    )
    return [
        dict(zip(COLUMNS, map(rng.choice, column_values)), txn_id=n)
        for n in range(count)
    ]


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_partitions_scale_with_row_count_and_plan_avoids_expand(
    spark, scheme, monkeypatch, tasks_per_core
):
    monkeypatch.setattr(statements, "_TRANSACTIONS_PER_TASK", 10, raising=False)
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    plan = get_final_plan(
        queries.turnover_rollup(
            spark, scheme(card_txns=random_transactions(10 * n_tasks))
        )
    )
    assert "Expand" not in plan
    assert re.search(
        rf"merchant_id#\w+, card_id#\w+, {n_tasks}\), REPARTITION_BY_NUM", plan
    )
    assert len(re.findall(r"FileScan parquet \[[^]]*card_id", plan)) == 1


def test_matches_sql_rollup_with_duplicate_and_shared_terminals(spark):
    transactions_df = make_df(spark, COLUMNS, random_transactions(200))
    owner_rows = [("T1", 1), ("T1", 1), ("T2", 1), ("T2", 2), ("T5", None), (None, 3)]
    owners_df = make_df(
        spark, {"terminal_id": "string", "merchant_id": "bigint"}, owner_rows
    )
    expected_df = spark.sql(
        """
        SELECT decode(grouping_id(), 0, 'terminal', 1, 'merchant', 3, 'month', 'all'),
            month_start, merchant_id, terminal_id, count(*), sum(greatest(amount_cents, 0)),
            sum(least(amount_cents, 0)), count(DISTINCT card_id)
        FROM (SELECT *, trunc(date(txn_ts), 'month') AS month_start FROM {transactions})
        JOIN {owners} USING (terminal_id)
        WHERE txn_ts IS NOT NULL
        GROUP BY ROLLUP (month_start, merchant_id, terminal_id)
        """,
        transactions=transactions_df,
        owners=owners_df,
    )
    assert_same_rows(
        statements.turnover_rollup(transactions_df, owners_df).collect(),
        expected_df.collect(),
    )
