"""Incrementally maintained table of takings per merchant and trading day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tillsweep.functions.nulls import total
from tillsweep.functions.times import truncate_to_date
from tillsweep.operators.joins import sum_by_merchant
from tillsweep.operators.upserts import merge_totals
from tillsweep.plans.feed.verdicts import get_new_transactions
from tillsweep.sources.schemas import FEED
from tillsweep.sources.store import Store, Table

TAKINGS = Table(
    "daily_takings",
    {
        "merchant_id": "bigint",
        "txn_date": "date",
        "txn_count": "bigint",
        "net_cents": "bigint",
        "merge_action": "string",
    },
    key=("merchant_id", "txn_date"),
)
# Feed transactions already merged into the takings table.
MERGED_TRANSACTIONS = Table(
    "daily_takings_merged",
    {name: FEED[name] for name in ("txn_id", "terminal_id", "txn_ts", "amount_cents")},
)


def daily_takings(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    return sum_by_merchant(
        transactions.withColumn("txn_date", truncate_to_date("txn_ts")),
        owners,
        by=["txn_date"],
        txn_count=count("*"),
        net_cents=total("amount_cents"),
    )


def upsert_takings(
    store: Store, feed: DataFrame, history: DataFrame, owners: DataFrame
) -> DataFrame:
    """Merge new feed transactions into the takings table, backfilling from history on first run.

    Only days with new rows are written, regardless of age. `merge_action` records the last merge
    operation applied to each row. Merged transactions are committed together with the totals, so
    reprocessing the same feed is idempotent.
    """
    if not store.has(TAKINGS):
        initial_totals = daily_takings(history, owners)
        store.upsert(
            TAKINGS, initial_totals.withColumn("merge_action", lit("unchanged"))
        )
        store.commit()
    processed_ids = history.select("txn_id").unionByName(
        store.read(MERGED_TRANSACTIONS).select("txn_id")
    )
    increments = daily_takings(
        store.append(MERGED_TRANSACTIONS, get_new_transactions(feed, processed_ids)),
        owners,
    )
    merged = merge_totals(
        store.read(TAKINGS), increments, TAKINGS.key, ("txn_count", "net_cents")
    )
    action = when(col("was_stored"), "updated").otherwise("inserted")
    store.upsert(TAKINGS, merged.withColumn("merge_action", action))
    store.commit()
    return store.read(TAKINGS)
