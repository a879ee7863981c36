"""Skew-tolerant many-to-one joins, and helpers that map transactions to merchants."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Iterable[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join rows with skewed keys to a lookup table that has few rows per key.

    There is no broadcast hint: terminals, merchants and cards all grow with the data, so Spark
    broadcasts `lookup_df` only if it is small enough. Otherwise adaptive query execution splits a
    hot key across many tasks. It does that only when both sides come straight from a shuffle and
    no later step relies on the join's partitioning, which fails whenever an aggregation on the
    same key precedes or follows. Adding the key's hash to the join condition gives the join its
    own partitioning, so both conditions always hold, and lets its sort compare integers instead
    of strings.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    key_conditions = (
        f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
    )
    condition = " AND ".join(
        [
            f"{_key_hash_sql(aliases)} = {_key_hash_sql(aliases.values())}",
            *key_conditions,
        ]
    )
    joined = rows.join(lookup_df.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def get_terminal_owners(terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return (terminal_id, merchant_id) for the terminals that belong to a known merchant."""
    return lookup_join(
        terminals, merchants.select("merchant_id"), "merchant_id", "left_semi"
    )


def with_merchant_id(
    rows: DataFrame, owners: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the `merchant_id` of each row's terminal. Unmatched rows are dropped by default."""
    return lookup_join(rows, owners, "terminal_id", how)


def sum_by_merchant(
    rows: DataFrame, owners: DataFrame, /, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Aggregate counts and sums per merchant and `by` columns.

    Rows are pre-aggregated per terminal, so the join sees one row per terminal and `by` value
    regardless of the terminal's volume.
    """
    by_terminal = rows.groupBy("terminal_id", *by).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return (
        by_terminal.join(owners, "terminal_id")
        .groupBy("merchant_id", *by)
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )


def _key_hash_sql(keys: Iterable[str]) -> str:
    """Build SQL that hashes keys as strings, as equal numbers of different widths hash differently."""
    return f"xxhash64({', '.join(f'CAST(`{key}` AS string)' for key in keys)})"
