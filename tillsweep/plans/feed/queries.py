"""Feed queries over a folder of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillsweep.operators.joins import with_merchant_id
from tillsweep.plans.defaults import AS_OF
from tillsweep.plans.feed import audit, export, takings, terminals, verdicts
from tillsweep.sources.scratch import new_scratch_dir
from tillsweep.sources.store import Store
from tillsweep.sources.tables import Source, open_tables


def scan_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Read the feed with its declared schema."""
    return open_tables(spark, source).feed


def new_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feed transactions that the next load would add."""
    tables = open_tables(spark, source)
    return verdicts.get_new_transactions(tables.feed, tables.transactions)


def ingest_append(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the transaction table after the next load, without writing anything."""
    tables = open_tables(spark, source)
    new_rows = verdicts.get_new_transactions(tables.feed, tables.transactions)
    return tables.transactions.unionByName(verdicts.to_unpaid_transactions(new_rows))


def merchant_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return transactions whose terminal maps to a merchant, with `merchant_id` added."""
    tables = open_tables(spark, source)
    return with_merchant_id(tables.transactions, tables.owners)


def feed_load_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize feed rows by verdict: already loaded, new, duplicate, or rejection reason."""
    tables = open_tables(spark, source)
    return audit.audit_load(tables.feed, tables.transactions)


def feed_revision_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find loaded transactions that upstream has since changed or deleted."""
    tables = open_tables(spark, source)
    return audit.audit_revisions(tables.feed, tables.transactions)


def feed_sequence_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find ranges of transaction IDs that were never received."""
    tables = open_tables(spark, source)
    return audit.find_sequence_gaps(tables.feed, tables.transactions)


def active_terminals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each merchant's terminals that have delivered at least one transaction."""
    tables = open_tables(spark, source)
    return terminals.active_terminals(tables.transactions, tables.owners)


def unmatched_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize unpaid amounts for each terminal that has no matching merchant."""
    tables = open_tables(spark, source)
    return terminals.summarize_unmatched_amounts(
        tables.transactions, tables.terminals, tables.merchants
    )


def terminal_download_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the lag between transaction time and download time for each terminal."""
    return terminals.compute_download_lag(open_tables(spark, source).transactions)


def terminal_silences(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Find periods longer than a week in which a terminal delivered no transactions."""
    tables = open_tables(spark, source)
    return terminals.find_inactive_periods(tables.transactions, tables.terminals, as_of)


def daily_takings_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert the feed's new transactions into takings per merchant and day; return the table."""
    tables = open_tables(spark, source)
    store = Store(spark, new_scratch_dir(spark, "takings"))
    return takings.upsert_takings(
        store, tables.feed, tables.transactions, tables.owners
    )


def transaction_export(spark: SparkSession, source: Source) -> DataFrame:
    """Export and return all transactions, with epoch seconds and formatted dollar amounts."""
    folder = new_scratch_dir(spark, "export")
    return export.export_transactions(open_tables(spark, source).transactions, folder)


def epoch_seconds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw feed with epoch-second columns added for both timestamps."""
    return export.with_epoch_seconds(open_tables(spark, source).feed, "txn", "download")


def cents_to_dollars(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger with `amount_dollars` added, formatted as in the reports."""
    return export.with_dollars(open_tables(spark, source).ledger, "amount")


def dollars_to_cents(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the exported dollar amounts back into cents, as a downstream consumer would."""
    parsed_df = export.with_cents(
        transaction_export(spark, source), "old", "amount", "new"
    )
    return parsed_df.select("txn_id", "old_cents", "amount_cents", "new_cents")
