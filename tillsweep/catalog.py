"""Query registry. Each query takes a SparkSession and an input folder and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillsweep.errors import InputError
from tillsweep.plans.accounting import queries as accounting
from tillsweep.plans.banking import queries as banking
from tillsweep.plans.estimates import queries as estimates
from tillsweep.plans.feed import queries as feed
from tillsweep.plans.fraud import queries as fraud
from tillsweep.plans.models import queries as models
from tillsweep.plans.settlement import queries as settlement
from tillsweep.plans.settlement.books import Books
from tillsweep.plans.settlement.snapshot import get_live_tables
from tillsweep.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        feed,
        settlement,
        banking,
        accounting,
        fraud,
        estimates,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def run_store_query(
    spark: SparkSession, name: str, input_dir: str, store_dir: str
) -> DataFrame:
    """Run a read-only query against the store's latest committed state."""
    if QUERIES[name].__module__ == streaming.__name__:
        raise InputError(f"{name} follows arriving files and cannot read a store")
    return QUERIES[name](
        spark, get_live_tables(Books.open(spark, input_dir, store_dir))
    )
