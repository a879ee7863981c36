"""Helpers that compute the change set for incrementally updating a stored table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, some, struct

from tillsweep.operators.joins import lookup_join
from tillsweep.sources.scratch import materialize


def in_batch_range(batch_df: DataFrame, col_name: str) -> Column:
    """Return a predicate that a column lies between its minimum and maximum in the batch.

    Stored tables are written in arrival order, so this filter lets a scan skip most historical
    data. The bounds are collected as strings to avoid time zone conversion of timestamps.
    """
    bounds = batch_df.agg(
        F.min(col_name).cast("string"), F.max(col_name).cast("string")
    ).first()
    return col(col_name).between(
        *(lit(bound).cast(batch_df.schema[col_name].dataType) for bound in bounds)
    )


def merge_totals(
    stored_df: DataFrame,
    increments_df: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Return updated totals for the keys with increments, flagging existing keys as `was_stored`.

    Both inputs have one row per key, and keys are matched null-safely. The increments are
    materialized first so that their size is known and a small batch can filter the stored table
    without shuffling it.
    """
    increments_df = materialize(increments_df)
    matched_df = lookup_join(
        stored_df, increments_df.select(*keys), keys, "left_semi", nulls_match=True
    )
    return (
        increments_df.select(*keys, *sum_cols, lit(False).alias("was_stored"))
        .unionByName(matched_df.select(*keys, *sum_cols, lit(True).alias("was_stored")))
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            some("was_stored").alias("was_stored")
        )
    )


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows inserted or updated in `new_df`, plus deleted rows flagged as `is_gone`."""
    old, new = col("old"), col("new")
    join_condition = [old[name].eqNullSafe(new[name]) for name in keys]
    return (
        old_df.select(struct(*old_df.columns).alias("old"))
        .join(
            new_df.select(struct(*old_df.columns).alias("new")), join_condition, "full"
        )
        .where(~old.eqNullSafe(new))
        .select(coalesce(new, old).alias("row"), new.isNull().alias("is_gone"))
        .select("row.*", "is_gone")
    )
