"""Validate and deduplicate feed rows before loading.

The feed is a full upstream snapshot, including duplicates and rows already loaded. A transaction
is loaded once and never updated. Rows with a null ID cannot be deduplicated, and conflicting rows
with the same ID are ambiguous, so both are rejected.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tillsweep.operators.id_sets import anti_join_ids
from tillsweep.operators.joins import lookup_join
from tillsweep.sources.schemas import FEED
from tillsweep.sources.scratch import materialize

NEW = "new"
NULL_ID = "null_id"
CONFLICT = "conflict"


def get_unloaded_versions(feed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return distinct feed rows whose ID is null or not yet loaded, with a count of `copies`."""
    unloaded = anti_join_ids(feed, loaded, "txn_id")
    return materialize(unloaded.groupBy(*FEED).agg(count("*").alias("copies")))


def classify_feed_rows(feed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Label each unloaded row version with a `verdict`: new, null_id or conflict."""
    versions = get_unloaded_versions(feed, loaded)
    conflicting_ids = versions.groupBy("txn_id").count().where(col("count") > 1)
    verdict = (
        when(col("txn_id").isNull(), NULL_ID)
        .when(col("count").isNotNull(), CONFLICT)
        .otherwise(NEW)
    )
    return lookup_join(versions, conflicting_ids, "txn_id", "left").select(
        *versions.columns, verdict.alias("verdict")
    )


def filter_accepted(classified: DataFrame) -> DataFrame:
    return classified.where(col("verdict") == NEW).select(*FEED)


def filter_rejected(classified: DataFrame) -> DataFrame:
    return classified.where(col("verdict") != NEW).withColumnRenamed(
        "verdict", "reason"
    )


def get_new_transactions(feed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the deduplicated transactions that a load would insert."""
    return filter_accepted(classify_feed_rows(feed, loaded))


def to_unpaid_transactions(feed_rows: DataFrame) -> DataFrame:
    """Convert feed rows to unpaid transactions by adding a null `lodgement_nr`."""
    return feed_rows.select(*FEED, lit(None).cast("string").alias("lodgement_nr"))
