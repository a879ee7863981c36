"""Reconcile the feed with loaded transactions to find data quality issues that loading ignores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    every,
    inline,
    isnull,
    lit,
    some,
    struct,
    when,
    xxhash64,
)

from tillsweep.functions.nulls import total
from tillsweep.functions.rules import is_settled
from tillsweep.functions.times import truncate_to_date
from tillsweep.operators.id_sets import find_id_gaps
from tillsweep.operators.joins import lookup_join
from tillsweep.plans.feed.verdicts import NEW, classify_feed_rows
from tillsweep.sources.schemas import FEED
from tillsweep.sources.scratch import materialize

_VALUE_COLUMNS = [name for name in FEED if name != "txn_id"]


def audit_load(feed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Aggregate feed row counts and amounts by download date and load verdict.

    Nearly all rows are already loaded, so every row is first counted as `already_loaded` without
    a join. The few unloaded rows are then subtracted and counted under their own verdicts.
    """

    def count_delta(verdict: Column | str, row_count: Column) -> Column:
        return struct(
            lit(verdict).alias("verdict"), row_count.cast("long").alias("rows")
        )

    copies = col("copies")
    duplicate_count = when(col("verdict") == NEW, copies - 1).otherwise(0)
    adjustments = array(
        count_delta("already_loaded", -copies),
        count_delta(col("verdict"), copies - duplicate_count),
        count_delta("copy", duplicate_count),
    )
    base_columns = (
        truncate_to_date("download_ts").alias("download_date"),
        "amount_cents",
    )
    return (
        feed.select(
            *base_columns, lit("already_loaded").alias("verdict"), lit(1).alias("rows")
        )
        .unionByName(
            classify_feed_rows(feed, loaded).select(*base_columns, inline(adjustments))
        )
        .groupBy("download_date", "verdict")
        .agg(
            total("rows").alias("row_count"),
            total(col("rows") * col("amount_cents")).alias("amount_cents"),
        )
        .where(col("row_count") > 0)
    )


def audit_revisions(feed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Find loaded transactions that upstream has since deleted, revised or sent in a second version.

    The tables are compared by a 128-bit digest of each row. Full rows are fetched and compared
    column by column only for the few transaction IDs whose digests differ.
    """
    # xxhash64 skips nulls, so each column's null flag is hashed as well.
    hash_inputs = [*_VALUE_COLUMNS, *map(isnull, _VALUE_COLUMNS)]
    digests = [
        xxhash64(lit(seed), *hash_inputs).alias(f"digest_{seed}") for seed in range(2)
    ]
    digest_diff = _symmetric_difference(
        feed.select("txn_id", *digests), loaded.select("txn_id", *digests)
    )
    mismatched_ids = materialize(digest_diff.select("txn_id").distinct())
    loaded = materialize(lookup_join(loaded, mismatched_ids, "txn_id", "left_semi"))
    row_diff = _symmetric_difference(
        lookup_join(feed, mismatched_ids, "txn_id", "left_semi").select(*FEED), loaded
    )
    originals = loaded.select(
        "txn_id",
        struct(*_VALUE_COLUMNS).alias("original"),
        is_settled().alias("already_paid"),
    )
    changed_columns = (
        when(some(~col(name).eqNullSafe(col(f"original.{name}"))), name)
        for name in _VALUE_COLUMNS
    )
    feed_only_count = count_if(~col("is_loaded"))
    is_original_missing = some("only_loaded")
    finding = (
        when(feed_only_count == 0, "missing_upstream")
        .when(is_original_missing, "revised")
        .otherwise("second_version")
    )
    return (
        lookup_join(row_diff, originals, "txn_id")
        .groupBy("txn_id")
        .agg(
            finding.alias("finding"),
            (feed_only_count + (~is_original_missing).cast("long")).alias(
                "feed_versions"
            ),
            when(feed_only_count > 0, concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            some("already_paid").alias("already_paid"),
        )
    )


def _symmetric_difference(feed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the distinct rows present in only one table, compared on the feed's columns."""
    return (
        feed.withColumn("is_loaded", lit(False))
        .unionByName(loaded.select(*feed.columns, lit(True).alias("is_loaded")))
        .groupBy(*feed.columns)
        .agg(
            every("is_loaded").alias("only_loaded"),
            some("is_loaded").alias("is_loaded"),
        )
        .where(col("only_loaded") | ~col("is_loaded"))
    )


def find_sequence_gaps(feed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Find ranges of transaction IDs missing from both tables, to request again from upstream."""
    txn_ids = feed.select("txn_id").unionByName(loaded.select("txn_id"))
    gap_size = col("gap_end") - col("gap_start") + 1
    return find_id_gaps(txn_ids, "txn_id").withColumn("missing_count", gap_size)
