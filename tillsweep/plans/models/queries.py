"""Entry points for running the models on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsweep.plans.defaults import (
    DELIVERIES_HOLDOUT_START,
    DISPUTES_HOLDOUT_START,
    TAKINGS_HOLDOUT_START,
    VERDICTS_HOLDOUT_START,
)
from tillsweep.plans.models import (
    anomalies,
    classifier,
    forecast,
    late_arrivals,
    misuse,
    segments,
)
from tillsweep.sources.scratch import new_scratch_dir
from tillsweep.sources.store import Store
from tillsweep.sources.tables import Source, open_tables


def card_fraud_classifier(
    spark: SparkSession, source: Source, held_from: date = VERDICTS_HOLDOUT_START
) -> DataFrame:
    """Predict each card's fraud probability with a model trained on reviews before `held_from`."""
    tables = open_tables(spark, source)
    store = Store(spark, new_scratch_dir(spark, "fraud-model"))
    return classifier.train_and_score(
        store, tables.transactions, tables.card_reviews, held_from
    )


def merchant_takings_forecast(
    spark: SparkSession, source: Source, first_day: date = TAKINGS_HOLDOUT_START
) -> DataFrame:
    """Forecast a week of revenue per merchant, alongside actual and previous-week revenue."""
    tables = open_tables(spark, source)
    return forecast.forecast_week(tables.transactions, tables.owners, first_day)


def merchant_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster merchants by purchase amount and trading hours."""
    tables = open_tables(spark, source)
    return segments.segment_merchants(tables.transactions, tables.owners)


def late_arrival_estimate(
    spark: SparkSession, source: Source, cut_off: date = DELIVERIES_HOLDOUT_START
) -> DataFrame:
    """Estimate daily purchase counts for the week before `cut_off`, including late arrivals."""
    return late_arrivals.estimate_late_arrivals(
        open_tables(spark, source).transactions, cut_off
    )


def transaction_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score how anomalous each transaction is for its card and terminal."""
    tables = open_tables(spark, source)
    return anomalies.compute_anomaly_scores(tables.transactions, tables.owners)


def partner_misuse_scores(
    spark: SparkSession, source: Source, held_from: date = DISPUTES_HOLDOUT_START
) -> DataFrame:
    """Score partner transactions for misuse, training on earlier disputes and spot checks."""
    tables = open_tables(spark, source)
    store = Store(spark, new_scratch_dir(spark, "misuse-model"))
    return misuse.train_and_score(
        store,
        tables.partner_transactions,
        tables.owners,
        tables.transaction_reviews,
        held_from,
    )
