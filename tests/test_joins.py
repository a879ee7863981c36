"""Tests that lookup joins match standard join semantics and split skewed keys across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.helpers import configured, get_final_plan, make_df, collect_rows
from tillsweep.operators.joins import lookup_join

# Thresholds scaled down so that a small table behaves like one far too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.mark.parametrize(
    ("how", "nulls_match", "expected"),
    [
        ("inner", False, [("a", 1)]),
        ("inner", True, [(None, 0), ("a", 1)]),
        ("left", False, [(None, None), ("A", None), ("a", 1)]),
        ("left_semi", False, [("a",)]),
        ("left_anti", False, [(None,), ("A",)]),
    ],
)
def test_lookup_join_matches_keys_exactly(spark, how, nulls_match, expected):
    df = make_df(spark, {"key": "string"}, [("a",), ("A",), (None,)])
    lookup_df = make_df(spark, {"key": "string", "value": "int"}, [("a", 1), (None, 0)])
    assert collect_rows(lookup_join(df, lookup_df, "key", how, nulls_match)) == expected


def test_int_and_bigint_join_keys_match(spark):
    df, lookup_df = (
        make_df(spark, {"key": key_type}, [(1,)]) for key_type in ("int", "bigint")
    )
    assert collect_rows(lookup_join(df, lookup_df, "key")) == [(1,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_the_join_key(spark, how):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    df = spark.range(150_000, numPartitions=8).select(
        key.alias("key"), F.hash("id").alias("x")
    )
    with configured(spark, LARGE_TABLE_CONF):
        odd_keys_df = df.where(col("key") % 2 != 0).groupBy("key").count()
        joined_df = lookup_join(df, odd_keys_df, "key", how)
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").max(*joined_df.columns)
        )
