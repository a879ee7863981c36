"""Aggregate transaction totals and error counts by terminal and event-time hour.

Hourly windows are never finalized, and there are nearly as many terminal-hours as transactions.
That is too large for streaming state, so each batch is merged into the affected rows of a stored
table. The table is partitioned by day, so a row with a bad timestamp costs one extra partition
rather than every partition in between.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tillsweep.functions.nulls import all_not_null, total
from tillsweep.functions.times import (
    SECONDS_PER_DAY,
    truncate_to_hour,
    seconds_interval,
)
from tillsweep.operators.upserts import merge_totals
from tillsweep.sources.schemas import TRANSACTIONS
from tillsweep.sources.store import Store, Table
from tillsweep.streaming.runner import AVAILABLE_NOW, Pace, start_file_stream

ERROR_STATUS = "E"

_SUM_COLUMNS = "txn_count", "net_cents", "error_count", "late_count"
HOURLY = Table(
    "terminal_hourly",
    {
        "terminal_id": "string",
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(_SUM_COLUMNS, "bigint"),
    },
    key=("terminal_id", "hour_start"),
    period="date(hour_start)",
)


def start(
    spark: SparkSession, arrivals_dir: str, store_dir: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that updates the hourly table from the transactions in `arrivals_dir`."""
    return start_file_stream(
        spark, {arrivals_dir: TRANSACTIONS}, store_dir, "hourly", _process_batch, pace
    )


def _process_batch(store: Store, batch: DataFrame) -> None:
    valid_df = batch.where(all_not_null("terminal_id", "txn_ts")).withColumn(
        "hour_start", truncate_to_hour("txn_ts")
    )
    is_error = (col("status") == ERROR_STATUS) | all_not_null("error_code")
    is_late = col("download_ts") - col("txn_ts") > seconds_interval(SECONDS_PER_DAY)
    hourly_df = valid_df.groupBy(*HOURLY.key).agg(
        count("*").alias("txn_count"),
        total("amount_cents").alias("net_cents"),
        count_if(is_error).alias("error_count"),
        count_if(is_late).alias("late_count"),
    )
    if store.has(HOURLY):
        hourly_df = merge_totals(
            store.read(HOURLY, HOURLY.periods_of(valid_df)),
            hourly_df,
            HOURLY.key,
            _SUM_COLUMNS,
        )
    store.upsert(HOURLY, hourly_df)
