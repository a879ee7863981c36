"""Reconcile ledger credits with their settled transactions as they arrive, in either order.

Totals per lodgement number are retained indefinitely, because a late row may reopen a matched
payment. They are partitioned by the date in the lodgement number, so a batch reads only the
partitions it affects. Unreconciled lodgements are also stored separately as open items.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillsweep.operators.joins import lookup_join
from tillsweep.operators.upserts import merge_totals, diff_snapshots
from tillsweep.plans.accounting.controls import (
    classify_payment,
    aggregate_payment_sides,
)
from tillsweep.sources.schemas import LEDGER, TRANSACTIONS
from tillsweep.sources.scratch import materialize
from tillsweep.sources.store import Store, Table
from tillsweep.streaming.runner import AVAILABLE_NOW, Pace, start_file_stream

_SUM_COLUMNS = "credit_rows", "credit_cents", "txn_count", "txn_cents"
_TOTALS_SCHEMA = {"lodgement_nr": "string", **dict.fromkeys(_SUM_COLUMNS, "bigint")}
OPEN_ITEMS = Table("open_payments", _TOTALS_SCHEMA, key=("lodgement_nr",))
TOTALS = Table(
    "payment_totals",
    _TOTALS_SCHEMA,
    key=("lodgement_nr",),
    period="""coalesce(
        try_cast(regexp_replace(left(lodgement_nr, 8), '^(2...)(..)(..)$|.+', '$1-$2-$3') AS date),
        DATE '1970-01-01')""",
)


def start(
    spark: SparkSession,
    transactions_dir: str,
    ledger_dir: str,
    store_dir: str,
    trigger: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that updates the open items from incoming transaction and ledger files."""
    sources = {ledger_dir: LEDGER, transactions_dir: TRANSACTIONS}
    return start_file_stream(
        spark, sources, store_dir, "matching", _process_batch, trigger
    )


def _process_batch(store: Store, entries: DataFrame, transactions: DataFrame) -> None:
    increments_df = materialize(aggregate_payment_sides(entries, transactions))
    existing_df = store.read(TOTALS, TOTALS.periods_of(increments_df))
    previous_totals_df = materialize(
        lookup_join(existing_df, increments_df, TOTALS.key, "left_semi")
    )
    updated_totals_df = materialize(
        merge_totals(previous_totals_df, increments_df, TOTALS.key, _SUM_COLUMNS)
    )
    store.upsert(TOTALS, updated_totals_df)
    is_open = classify_payment() != "ok"
    changes_df = diff_snapshots(
        previous_totals_df.where(is_open),
        updated_totals_df.where(is_open),
        OPEN_ITEMS.key,
    )
    store.upsert(OPEN_ITEMS, changes_df, delete_if=col("is_gone"))
