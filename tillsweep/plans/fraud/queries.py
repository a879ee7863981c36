"""Fraud queries over a directory of input tables. Reports go to a new shared scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsweep.functions.nulls import all_not_null
from tillsweep.operators.calendar import Period
from tillsweep.plans.defaults import FILE_TAG, TO_DATE, TODAY
from tillsweep.plans.fraud import (
    breaks,
    cards,
    causes,
    exposure,
    networks,
    report,
    watchlist,
)
from tillsweep.sources.documents import read_documents
from tillsweep.sources.scratch import new_scratch_dir
from tillsweep.sources.store import Store
from tillsweep.sources.tables import Source, open_tables


def fraud_report(spark: SparkSession, source: Source, today: date = TODAY) -> DataFrame:
    """Publish the fraud report and return its transaction lines."""
    tables = open_tables(spark, source)
    output_dir = new_scratch_dir(spark, "fraud-report")
    lines = report.publish_report(tables.transactions, today, FILE_TAG, output_dir)
    return lines.where(all_not_null("txn_id")).drop("file_name")


def text_sink(spark: SparkSession, source: Source, today: date = TODAY) -> DataFrame:
    """Publish the fraud report and read all its lines back from the text output."""
    tables = open_tables(spark, source)
    output_dir = new_scratch_dir(spark, "fraud-report")
    report.publish_report(tables.transactions, today, FILE_TAG, output_dir)
    return read_documents(spark, output_dir)


def card_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return card transactions with their position, expected opening balance and break flag."""
    history = breaks.card_history(open_tables(spark, source).transactions)
    return history.select("txn_id", "card_id", "position", "prev_new_cents", "is_break")


def distinct_cards(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct card IDs covered by fraud detection."""
    transactions = open_tables(spark, source).transactions
    return transactions.where(all_not_null("card_id")).select("card_id").distinct()


def balance_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full records of transactions with an unexpected opening balance."""
    history = breaks.card_history(open_tables(spark, source).transactions)
    return history.where("is_break").drop("is_break")


def first_break(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flagged card's earliest break."""
    return breaks.find_first_breaks(open_tables(spark, source).transactions)


def fraud_trail(spark: SparkSession, source: Source) -> DataFrame:
    """Return the flagged cards' transactions, marked as before, at or after the first break."""
    return breaks.fraud_trail(open_tables(spark, source).transactions)


def flagged_card_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the flagged cards' unmodified transactions for investigation."""
    return breaks.flagged_card_history(open_tables(spark, source).transactions)


def fraud_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Render report lines for the flagged cards' transactions without publishing the report."""
    return fraud_trail(spark, source).select(
        "txn_id", report.render_trail_line().alias("line")
    )


def balance_break_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Return every balance break with its likely cause."""
    tables = open_tables(spark, source)
    return causes.classify_break_causes(tables.transactions, tables.feed)


def fraud_watchlist_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Update the watchlist from new feed transactions and return each card's merge action."""
    tables = open_tables(spark, source)
    store = Store(spark, new_scratch_dir(spark, "watchlist"))
    return watchlist.update_watchlist(store, tables.feed, tables.transactions)


def fraud_exposure_by_merchant(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate, per merchant, the purchases made at or after each card's first break."""
    tables = open_tables(spark, source)
    return exposure.compute_merchant_exposure(tables.transactions, tables.owners)


def terminal_break_hotspots(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per terminal, raised balances and cards used there just before their first raise."""
    return exposure.find_terminal_hotspots(open_tables(spark, source).transactions)


def double_charge_suspects(spark: SparkSession, source: Source) -> DataFrame:
    """Find purchases that appear to have been charged twice under different transaction IDs."""
    return exposure.find_double_charges(open_tables(spark, source).transactions)


def card_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each card's balance, spending, reloads and unexplained balance change."""
    return cards.card_balances(open_tables(spark, source).transactions)


def daily_card_float(
    spark: SparkSession, source: Source, period: Period = TO_DATE
) -> DataFrame:
    """Return the end-of-day balance across all cards and the portion held on dormant cards."""
    return cards.compute_daily_float(open_tables(spark, source).transactions, period)


def card_chain_rebuild(spark: SparkSession, source: Source) -> DataFrame:
    """Link each transaction to the latest earlier one that closed with its opening balance."""
    return cards.rebuild_chains(open_tables(spark, source).transactions)


def fraud_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Group tampered cards into fraud rings connected by shared terminals."""
    return networks.find_fraud_rings(open_tables(spark, source).transactions)


def terminal_risk_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Score terminal risk with personalized PageRank seeded on tampered cards."""
    return networks.score_terminal_risk(open_tables(spark, source).transactions)
