"""Tests for temporary tables: write metrics, rolling checkpoints and shuffle file cleanup."""

import time
from pathlib import Path

import pytest
from pyspark import SparkFiles
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.helpers import collect_rows
from tillsweep.sources.files import FileSystem
from tillsweep.sources.scratch import (
    freeing_shuffles,
    materialize,
    materialize_with_metrics,
    rolling_table,
    get_checkpoint_dir,
)


@pytest.mark.parametrize(("count", "total"), [(0, None), (5, 10)])
def test_materialize_returns_metrics_even_for_empty_input(spark, count, total):
    df = spark.range(count).selectExpr("id", "int(id % 2) AS half")
    materialized_df, metrics = materialize_with_metrics(
        df, partition_by=["half"], total=F.sum("id")
    )
    assert (collect_rows(materialized_df), metrics) == (
        collect_rows(df),
        {"total": total},
    )


def test_rolling_table_keeps_only_latest_checkpoint(spark):
    checkpoint_dir = get_checkpoint_dir(spark)
    fs = FileSystem(spark, checkpoint_dir)
    state_df = spark.range(2)
    initial_names = set(fs.names(checkpoint_dir))
    with rolling_table() as checkpoint:
        for _ in range(3):
            state_df = checkpoint(state_df.selectExpr("id + 1 AS id"))
            assert len(set(fs.names(checkpoint_dir)) - initial_names) == 1
        assert collect_rows(state_df) == [(3,), (4,)]
    assert set(fs.names(checkpoint_dir)) == initial_names


def test_materialize_with_shuffle_cleanup_leaves_no_shuffle_files(spark):
    def list_shuffle_files() -> set[Path]:
        return set(
            Path(SparkFiles.getRootDirectory())
            .parents[1]
            .glob("blockmgr-*/*/shuffle_*")
        )

    counts_df = spark.range(1000).groupBy(expr("id % 2 AS half")).count()
    initial_files = list_shuffle_files()
    counts_df.collect()
    files_after_collect = list_shuffle_files()
    assert files_after_collect - initial_files
    with freeing_shuffles(spark):
        materialized_df = materialize(counts_df)
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_after_collect and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_after_collect
    assert collect_rows(materialized_df) == [(0, 500), (1, 500)]
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
