"""Tests that sliced window functions exactly match a sequential scan of each sorted group."""

import random
from itertools import groupby
from math import comb

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, when

from tests.helpers import configured, get_final_plan, make_df, sort_rows, collect_rows
from tillsweep.operators import ordered
from tillsweep.operators.ordered import MIN_SLICE_SETTING, OrderedGroups

SCHEMA = {"id": "bigint", "key": "string", "time": "bigint", "value": "bigint"}


def make_skewed_rows(count=900):
    """Generate rows with a hot key, a frequent null key, many rare keys, and tied or null times."""
    rng = random.Random(1)
    return [
        (
            n,
            rng.choice(["hot", "hot", None, f"k{rng.randrange(60)}"]),
            rng.choice([None, 5, rng.randrange(40)]),
            rng.randrange(-9, 9) if rng.random() < 0.08 else None,
        )
        for n in range(count)
    ]


def reference_window_results(rows, grouped):
    def group_key(row):
        return (row[1] is None, row[1] or "") if grouped else 0

    rows = sorted(
        rows, key=lambda row: (group_key(row), row[2] is None, row[2] or 0, row[0])
    )
    for _, group_rows in groupby(rows, group_key):
        group_rows = list(group_rows)
        ids = [None, *(row[0] for row in group_rows), None]
        running_sum, last_non_null = 0, None
        for n, (row_id, _, _, value) in enumerate(group_rows, 1):
            running_sum += value or 0
            yield row_id, n, running_sum, len(group_rows), ids[n - 1], ids[
                n + 1
            ], last_non_null
            last_non_null = last_non_null if value is None else value


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_functions_match_reference_implementation(spark, slicing, keys):
    rows = make_skewed_rows()
    groups = OrderedGroups.of(
        make_df(spark, SCHEMA, rows), keys, [ordered.NullsLast("time"), "id"]
    )
    result_df = groups.measure(
        place=ordered.row_position(),
        running=ordered.running_sum(coalesce("value", lit(0))),
        size=ordered.group_sum(lit(1)),
        before=ordered.lag_struct("id"),
        after=ordered.lead_struct("id"),
        latest=ordered.last_non_null_before(col("value")),
    ).rows
    actual = collect_rows(
        result_df, "id", "place", "running", "size", "before.id", "after.id", "latest"
    )
    assert actual == sort_rows(reference_window_results(rows, grouped=bool(keys)))


def test_lag_does_not_skip_nulls(spark, slicing):
    rows = [(n, "k", n, n if n % 2 else None) for n in range(200)]
    groups = OrderedGroups.of(make_df(spark, SCHEMA, rows), ["key"], ["id"])
    result_df = groups.measure(before=ordered.lag_struct("value")).rows
    assert collect_rows(result_df, "id", "before.value") == [
        (n, rows[n - 1][3] if n else None) for n in range(200)
    ]


def test_windows_chain_across_filters_that_leave_empty_slices(spark, slicing):
    rows = [(n, "k", n, None) for n in range(600)]
    groups = OrderedGroups.of(make_df(spark, SCHEMA, rows), ["key"], ["id"])
    result_df = (
        groups.measure(place=ordered.row_position())
        .where(col("place") % 100 == 0)
        .measure(among_kept=ordered.row_position())
        .rows
    )
    assert collect_rows(result_df, "place", "among_kept") == [
        (100 * n, n) for n in range(1, 7)
    ]
    assert result_df.columns == [*SCHEMA, "place", "among_kept"]


def test_empty_input(spark, slicing):
    groups = OrderedGroups.of(make_df(spark, SCHEMA, []), ["key"], ["id"])
    assert groups.measure(place=ordered.row_position()).rows.count() == 0


def test_hot_key_is_spread_across_partitions_even_when_all_times_tie(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    df = spark.range(90_000).select("id", key.alias("key"), lit(0).alias("time"))
    conf = {
        MIN_SLICE_SETTING: "125",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, conf):
        numbered = OrderedGroups.of(df, ["key"], ["time", "id"]).measure(
            place=ordered.row_position()
        )
        partition_stats_df = numbered.rows.groupBy(spark_partition_id()).agg(
            F.count("*"), F.max("place")
        )
        _, partition_sizes, max_positions = zip(*partition_stats_df.collect())
    assert max(max_positions) == 30_000
    assert max(partition_sizes) < 2 * 90_000 / 32


def test_chained_windows_over_unsliced_groups_shuffle_and_sort_once(spark):
    groups = OrderedGroups.of(
        make_df(spark, SCHEMA, make_skewed_rows()), ["key"], ["time", "id"]
    )
    chained = groups.measure(place=ordered.row_position()).measure(
        running=ordered.running_sum(col("place"))
    )
    plan = get_final_plan(chained.rows)
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_input_is_scanned_three_times_regardless_of_chained_window_count(spark):
    source_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = source_df.mapInArrow(count_rows, "id bigint, key bigint")
    groups = OrderedGroups.of(df, ["key"], ["id"]).measure(sum_0=ordered.row_position())
    for n in range(3):
        groups = groups.measure(
            **{f"sum_{n + 1}": ordered.running_sum(col(f"sum_{n}"))}
        )
    assert groups.rows.agg(F.max("sum_3")).first()[0] == comb(10_003, 4)
    assert rows_read.value == 3 * 30_000


def test_plan_stays_small_with_thousands_of_slice_boundaries(spark, monkeypatch):
    assigned_dfs = []
    original_assign = ordered._SliceBoundaries.assign
    monkeypatch.setattr(
        ordered._SliceBoundaries,
        "assign",
        lambda *args: assigned_dfs.append(original_assign(*args)) or assigned_dfs[0],
    )
    conf = {MIN_SLICE_SETTING: "1", "spark.sql.shuffle.partitions": "1024"}
    with configured(spark, conf):
        groups = OrderedGroups.of(spark.range(40_000), [], ["id"])
    mismatched_df = groups.measure(place=ordered.row_position()).rows.where(
        col("place") != col("id") + 1
    )
    assert 12 < get_final_plan(assigned_dfs[0]).count("CASE WHEN") < 60
    assert get_final_plan(mismatched_df).count("CASE WHEN") == 0
    assert mismatched_df.isEmpty()


@pytest.mark.parametrize(
    ("hot_rows", "is_cut"), [(0, False), (3000, False), (20_000, True)]
)
def test_boundary_search_runs_only_if_a_group_may_exceed_slice_size(
    spark, hot_rows, is_cut
):
    df = spark.range(60_000).selectExpr(
        "id", f"IF(id < {hot_rows}, NULL, id % 999) AS key"
    )
    sc = spark.sparkContext
    job_group = f"slicing {hot_rows}"
    sc.setJobGroup(job_group, job_group)
    try:
        boundaries = ordered._SliceBoundaries.choose(df, ["key"], ["id"])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert bool(boundaries) == is_cut
    assert (len(sc.statusTracker().getJobIdsForGroup(job_group)) > 1) == is_cut


def test_sample_stats_estimate_row_count_and_largest_group(spark, monkeypatch):
    monkeypatch.setattr(
        ordered._SliceBoundaries, "_among", lambda sample, stats, *_: stats
    )
    df = spark.range(500_000).selectExpr("id", "IF(id % 16 = 1, -1, id) AS key")
    stats = ordered._SliceBoundaries.choose(df, ["key"], ["id"])
    assert stats.row_count == pytest.approx(500_000, rel=0.05)
    assert stats.largest_group() == pytest.approx(500_000 / 16, rel=0.12)
