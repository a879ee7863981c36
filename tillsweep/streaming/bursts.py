"""Detect rapid bursts of purchases on a card, a sign of cloning.

A late-arriving purchase can merge two sessions at any time, so purchases are persisted. Each batch
re-sessionizes only the affected cards and time ranges, reading just those date partitions. Spark's
session windows would need a watermark to emit anything, and would send all of a cloned card's rows
to a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    exists,
    explode,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillsweep.functions.nulls import all_not_null
from tillsweep.functions.rules import is_purchase
from tillsweep.functions.times import truncate_to_date, seconds_interval
from tillsweep.operators.joins import lookup_join
from tillsweep.operators.ordered import OrderedGroups, lag_struct, running_sum
from tillsweep.operators.upserts import diff_snapshots
from tillsweep.sources.schemas import TRANSACTIONS
from tillsweep.sources.scratch import materialize
from tillsweep.sources.store import Store, Table
from tillsweep.streaming.runner import AVAILABLE_NOW, Pace, start_file_stream

MAX_GAP_SECONDS = 600
MIN_PURCHASES = 5

BURSTS = Table(
    "card_bursts",
    {
        "card_id": "string",
        "first_ts": "timestamp_ntz",
        "last_ts": "timestamp_ntz",
        "txn_count": "bigint",
        "spent_cents": "bigint",
        "terminal_count": "bigint",
    },
    key=("card_id", "first_ts"),
)
PURCHASES = Table(
    "burst_purchases",
    {
        "txn_id": "bigint",
        "card_id": "string",
        "txn_ts": "timestamp_ntz",
        "terminal_id": "string",
        "amount_cents": "bigint",
    },
    period="date(txn_ts)",
)


def start(
    spark: SparkSession, arrivals_dir: str, store_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that updates the burst table from the transactions in `arrivals_dir`."""
    return start_file_stream(
        spark, {arrivals_dir: TRANSACTIONS}, store_dir, "bursts", _process_batch, pace
    )


def find_bursts(purchases: DataFrame) -> DataFrame:
    """Return per-card sessions with at least `MIN_PURCHASES` and no gap over `MAX_GAP_SECONDS`."""
    is_same_session = col("txn_ts") - col("prev.txn_ts") <= seconds_interval(
        MAX_GAP_SECONDS
    )
    return (
        OrderedGroups.of(purchases, ["card_id"], ["txn_ts", "txn_id"])
        .measure(prev=lag_struct("txn_ts"))
        .measure(run=running_sum(when(is_same_session, 0).otherwise(1)))
        .rows.groupBy("card_id", "run")
        .agg(
            F.min("txn_ts").alias("first_ts"),
            F.max("txn_ts").alias("last_ts"),
            count("*").alias("txn_count"),
            F.sum("amount_cents").alias("spent_cents"),
            count_distinct("terminal_id").alias("terminal_count"),
        )
        .where(col("txn_count") >= MIN_PURCHASES)
        .drop("run")
    )


def _process_batch(store: Store, batch: DataFrame) -> None:
    incoming_df = batch.where(is_purchase() & all_not_null("card_id", "txn_ts")).select(
        *PURCHASES.schema
    )
    store.append(PURCHASES, incoming_df)
    if not store.has(BURSTS):
        store.upsert(BURSTS, find_bursts(incoming_df))
        return
    # A session too short to be stored lies within this margin of any purchase that extends it.
    # Longer sessions are stored bursts, and the time range is widened to cover them in full.
    margin = seconds_interval((MIN_PURCHASES - 1) * MAX_GAP_SECONDS)
    search_ranges_df = incoming_df.groupBy(
        "card_id", truncate_to_date("txn_ts").alias("day")
    ).agg(
        (F.min("txn_ts") - margin).alias("from_ts"),
        (F.max("txn_ts") + margin).alias("to_ts"),
    )
    search_ranges_df = materialize(search_ranges_df.drop("day"))
    overlaps = (col("last_ts") >= col("from_ts")) & (col("first_ts") <= col("to_ts"))
    affected_bursts_df = lookup_join(
        store.read(BURSTS), search_ranges_df, "card_id"
    ).where(overlaps)
    affected_bursts_df = materialize(
        affected_bursts_df.select(*BURSTS.schema).distinct()
    )
    # Bursts are over ten minutes apart, so the list of ranges per card and day stays small.
    daily_ranges_df = materialize(
        search_ranges_df.union(
            affected_bursts_df.select("card_id", "first_ts", "last_ts")
        )
        .withColumn(
            "day",
            explode(sequence(truncate_to_date("from_ts"), truncate_to_date("to_ts"))),
        )
        .groupBy("card_id", "day")
        .agg(collect_list(struct("from_ts", "to_ts")).alias("spans"))
    )
    partition_dates = daily_ranges_df.agg(collect_set("day")).first()[0]
    purchases_df = store.read(PURCHASES, partition_dates).withColumn(
        "day", truncate_to_date("txn_ts")
    )
    in_range = exists(
        "spans", lambda span: col("txn_ts").between(span["from_ts"], span["to_ts"])
    )
    affected_purchases_df = lookup_join(
        purchases_df, daily_ranges_df, ["card_id", "day"]
    ).where(in_range)
    recomputed_bursts_df = find_bursts(
        materialize(affected_purchases_df.select(*PURCHASES.schema))
    )
    changes_df = diff_snapshots(affected_bursts_df, recomputed_bursts_df, BURSTS.key)
    store.upsert(BURSTS, changes_df, delete_if=col("is_gone"))
