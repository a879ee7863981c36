"""Approximate queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillsweep.operators.calendar import Period
from tillsweep.plans.defaults import TO_DATE
from tillsweep.plans.estimates import sketches
from tillsweep.sources.scratch import new_scratch_dir
from tillsweep.sources.store import Store
from tillsweep.sources.tables import Source, open_tables


def approx_cards_per_merchant(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each merchant's distinct cards per month and overall from monthly sketches."""
    tables = open_tables(spark, source)
    store = Store(spark, new_scratch_dir(spark, "sketches"))
    card_sketches = sketches.store_card_sketches(
        store, tables.transactions, tables.owners
    )
    return sketches.estimate_cards_per_merchant(card_sketches)


def approx_rolling_active_cards(
    spark: SparkSession, source: Source, period: Period = TO_DATE
) -> DataFrame:
    """Estimate the distinct cards used on each day and in the trailing 7 and 30 days."""
    return sketches.estimate_rolling_active_cards(
        open_tables(spark, source).feed, period
    )


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each merchant's min, max and approximate quantiles of purchase amounts."""
    tables = open_tables(spark, source)
    return sketches.estimate_amount_quantiles(tables.transactions, tables.owners)


def approx_heavy_hitters(spark: SparkSession, source: Source) -> DataFrame:
    """Find the most frequent cards and terminals in the raw feed."""
    return sketches.find_heavy_hitters(open_tables(spark, source).feed)
