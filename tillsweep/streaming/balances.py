"""Stream each merchant's unpaid balance from the raw feed to pre-fund the evening run.

The balance includes exactly the transactions the daily load would accept, so when a conflicting
version of a `txn_id` arrives, the amount added by its first version is retracted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillsweep.functions.nulls import all_not_null, total
from tillsweep.functions.rules import is_settled
from tillsweep.operators.joins import sum_by_merchant
from tillsweep.operators.upserts import merge_totals, in_batch_range
from tillsweep.plans.feed.verdicts import get_unloaded_versions
from tillsweep.sources.schemas import FEED
from tillsweep.sources.store import Store, Table
from tillsweep.sources.tables import Tables
from tillsweep.streaming.runner import AVAILABLE_NOW, Pace, start_file_stream

BALANCES = Table(
    "merchant_balances",
    {"merchant_id": "bigint", "txn_count": "bigint", "owed_cents": "bigint"},
    key=("merchant_id",),
)
# Feed rows received so far that are not in the loaded transactions.
RECEIVED_VERSIONS = Table("balance_versions", FEED)


def start(
    tables: Tables, feed_dir: str, store_dir: str, trigger: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Stream balance updates from `feed_dir`, initialized from the loaded, unpaid transactions."""
    initial_store = Store(tables.spark, store_dir)
    if not initial_store.has(BALANCES):
        unpaid_df = tables.transactions.where(~is_settled())
        _update_balances(
            initial_store, unpaid_df.withColumn("sign", lit(1)), tables.owners
        )
        initial_store.commit()

    def process_batch(store: Store, batch: DataFrame) -> None:
        in_range = in_batch_range(batch, "txn_id")
        versions_df = get_unloaded_versions(
            batch.where(in_range), tables.transactions.where(in_range)
        )
        _update_balances(
            store,
            compute_signed_changes(
                store.read(RECEIVED_VERSIONS).where(in_range), versions_df
            ),
            tables.owners,
        )
        store.append(RECEIVED_VERSIONS, versions_df)

    return start_file_stream(
        tables.spark, {feed_dir: FEED}, store_dir, "balances", process_batch, trigger
    )


def compute_signed_changes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the transactions to add (`sign` 1) or retract (-1) given the incoming versions."""
    version = struct(*FEED).alias("version")

    def unique_version_or_null(versions: Column) -> Column:
        return when(F.min(versions) == F.max(versions), F.min(versions))

    return (
        existing_df.select("txn_id", version, lit(True).alias("is_earlier"))
        .unionByName(
            incoming_df.select("txn_id", version, lit(False).alias("is_earlier"))
        )
        .groupBy("txn_id")
        .agg(
            unique_version_or_null(when(col("is_earlier"), col("version"))).alias(
                "before"
            ),
            unique_version_or_null(col("version")).alias("after"),
        )
        .where(isnull("before") != isnull("after"))
        .select(
            coalesce("after", "before").alias("version"),
            when(all_not_null("after"), 1).otherwise(-1).alias("sign"),
        )
        .select("version.*", "sign")
    )


def _update_balances(store: Store, changes_df: DataFrame, owners_df: DataFrame) -> None:
    aggregations = {
        "txn_count": total("sign"),
        "owed_cents": total(col("sign") * col("amount_cents")),
    }
    increments_df = sum_by_merchant(changes_df, owners_df, **aggregations)
    balances_df = merge_totals(
        store.read(BALANCES), increments_df, BALANCES.key, list(aggregations)
    )
    store.upsert(BALANCES, balances_df, delete_if=col("txn_count") == 0)
