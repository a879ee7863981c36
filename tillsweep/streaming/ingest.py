"""Ingest the feed as a stream, loading each transaction exactly once.

A stream cannot wait to see whether another version of a `txn_id` will arrive, so unlike the daily
load it keeps the first version received and quarantines conflicting ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillsweep.functions.nulls import all_not_null
from tillsweep.operators.joins import lookup_join
from tillsweep.operators.upserts import in_batch_range
from tillsweep.plans.feed.verdicts import (
    CONFLICT,
    NULL_ID,
    get_unloaded_versions,
    to_unpaid_transactions,
)
from tillsweep.plans.settlement.books import INGESTED, QUARANTINE, Books
from tillsweep.sources.schemas import FEED
from tillsweep.sources.store import Store
from tillsweep.sources.tables import Tables
from tillsweep.streaming.runner import AVAILABLE_NOW, Pace, start_file_stream


def start(
    tables: Tables, feed_dir: str, store_dir: str, trigger: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that ingests the feed files in `feed_dir` into the store."""

    def process_batch(store: Store, batch: DataFrame) -> None:
        load_batch(Books(tables, store), batch)

    return start_file_stream(
        tables.spark, {feed_dir: FEED}, store_dir, "ingest", process_batch, trigger
    )


def load_batch(books: Books, batch: DataFrame) -> None:
    """Append new transactions and quarantine rows with a null ID or a conflicting version.

    Within a batch, rows are deduplicated on `txn_id`, keeping the earliest delivered version.
    """
    in_range = in_batch_range(batch, "txn_id")
    versions_df = get_unloaded_versions(
        batch, books.tables.transactions.where(in_range)
    )
    existing_df = books.stored_transactions().where(in_range)
    first_versions_df = (
        versions_df.where(all_not_null("txn_id"))
        .groupBy("txn_id")
        .agg(F.min(struct(*FEED)).alias("first"))
        .join(existing_df, "txn_id", "left_anti")
    )
    inserted_df = books.store.append(
        INGESTED, to_unpaid_transactions(first_versions_df.select("first.*"))
    )

    accepted_df = existing_df.unionByName(inserted_df).select(
        "txn_id", struct(*FEED).alias("kept")
    )
    is_accepted = struct(*FEED).eqNullSafe(col("kept"))
    rejected_df = lookup_join(versions_df, accepted_df, "txn_id", "left").where(
        ~is_accepted
    )
    reason = when(all_not_null("txn_id"), CONFLICT).otherwise(NULL_ID)
    books.store.append(QUARANTINE, rejected_df.withColumn("reason", reason))
