"""Run each stream against a fresh store until all available input files are processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsweep.plans.banking.publishing import Dispatch
from tillsweep.plans.defaults import AS_OF, FILE_TAG, MONTH_END_AS_OF
from tillsweep.plans.fraud.watchlist import WATCHLIST
from tillsweep.plans.settlement.books import INGESTED, Books
from tillsweep.plans.settlement.settle import Terms
from tillsweep.sources.scratch import new_scratch_dir
from tillsweep.sources.settings import read_minimum_cents
from tillsweep.sources.store import Store
from tillsweep.sources.tables import Tables
from tillsweep.streaming import (
    alerts,
    balances,
    bursts,
    hourly,
    ingest,
    matching,
    settlement,
)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the newly ingested transactions."""
    tables, store_dir = _prepare_stream(spark, data_dir)
    ingest.start(tables, tables.path("txn_feed"), store_dir).awaitTermination()
    return Store(spark, store_dir).read(INGESTED)


def stream_settlement(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    month_end: datetime = MONTH_END_AS_OF,
) -> DataFrame:
    """Run streaming settlement and the month-end sweep, then return each merchant's position."""
    tables, store_dir = _prepare_stream(spark, data_dir)
    terms = Terms.check(tables)
    books = Books.open(spark, tables, store_dir)
    dispatch = Dispatch.check(books, FILE_TAG, f"{store_dir}/documents", terms=terms)
    transactions_dir = tables.path("card_txns")
    settlement.start(
        tables, transactions_dir, store_dir, terms, dispatch, lambda: as_of
    ).awaitTermination()
    books = Books.open(spark, tables, store_dir)
    settlement.run_month_end_sweep(books, terms, dispatch, month_end)
    return settlement.compute_merchant_positions(books)


def stream_merchant_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return each merchant's unpaid balance."""
    tables, store_dir = _prepare_stream(spark, data_dir)
    above_minimum = col("owed_cents") > read_minimum_cents(tables.reference_values)
    balances.start(tables, tables.path("txn_feed"), store_dir).awaitTermination()
    balances_df = Store(spark, store_dir).read(balances.BALANCES)
    return balances_df.withColumn("above_minimum", above_minimum)


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transactions and return the balance-break alerts that remain active."""
    tables, store_dir = _prepare_stream(spark, data_dir)
    alerts.start(spark, tables.path("card_txns"), store_dir).awaitTermination()
    return Store(spark, store_dir).read(WATCHLIST)


def stream_terminal_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transactions and return totals and error counts by terminal and hour."""
    tables, store_dir = _prepare_stream(spark, data_dir)
    hourly.start(spark, tables.path("card_txns"), store_dir).awaitTermination()
    return Store(spark, store_dir).read(hourly.HOURLY)


def stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transactions and return the detected spending bursts."""
    tables, store_dir = _prepare_stream(spark, data_dir)
    bursts.start(spark, tables.path("card_txns"), store_dir).awaitTermination()
    return Store(spark, store_dir).read(bursts.BURSTS)


def stream_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transactions and ledger entries and return the unreconciled payments."""
    tables, store_dir = _prepare_stream(spark, data_dir)
    source_paths = tables.path("card_txns"), tables.path("ledger_entries")
    matching.start(spark, *source_paths, store_dir).awaitTermination()
    return Store(spark, store_dir).read(matching.OPEN_ITEMS)


def _prepare_stream(spark: SparkSession, data_dir: str) -> tuple[Tables, str]:
    return Tables(spark, data_dir), new_scratch_dir(spark, "stream")
