"""Null-handling helpers for accounting aggregations and filters."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def total(
    value: Column | str, where: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Sum `value` over the rows matching `where`. Nulls are ignored and an empty sum is 0."""
    if where is not None:
        value = when(where, col(value) if isinstance(value, str) else value)
    return coalesce(F.sum(value).over(over) if over else F.sum(value), lit(0))


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return reduce(and_, (col(col_name).isNotNull() for col_name in col_names))
