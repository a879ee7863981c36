"""Quantise embeddings to integer vectors and broadcast them in blocks of bounded size."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    forall,
    format_string,
    pmod,
    raise_error,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillsweep.sources.scratch import materialize_and_clean_up, materialize_with_metrics

BLOCK_BYTES = 32 * 2**20
# Size budget for each block row in addition to its vector, in 8-byte values.
_ROW_OVERHEAD_VALUES = 32


def quantize_embeddings(
    embeddings: DataFrame, scale: float = 256, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return (vec_id, vector) and `extra_cols`, mapping each component x to floor(scale * x).

    Rows with a null id, a null vector or a null or non-finite component are dropped. A component
    that overflows 64 bits fails the job.
    """

    def quantize(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow_error = raise_error(
            format_string("vector %s does not fit 64 bits", "vec_id")
        )
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(overflow_error)

    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = transform("embedding", quantize).alias("vector")
    valid_df = embeddings.where(col("vec_id").isNotNull() & is_finite)
    return valid_df.select(col("vec_id").cast("bigint"), vector, *extra_cols)


def deduplicate_vectors(vectors: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep the row with the greatest vector for each vec_id, breaking ties by `extra_cols`."""
    by_id = vectors.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.max(struct("vector", *extra_cols)).alias("row")).select(
        "vec_id", "row.*"
    )


def to_padded_matrix(
    lists: pa.ListArray, width: int | None = None, padding: int = 0
) -> np.ndarray:
    """Convert integer lists to matrix rows, padded or truncated to `width` (default: the longest)."""
    lengths = lists.value_lengths().to_numpy()
    matrix = np.full(
        (len(lists), max(lengths.max(initial=1), width or 1)), padding, np.int64
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


def map_blocks(
    df: DataFrame, func: Callable[[Broadcast], DataFrame], max_rows: int | None = None
) -> DataFrame:
    """Apply `func` to each block of (vec_id, vector, ...) rows and union the results.

    The rows must have distinct ids. They are measured and hash-partitioned into blocks of about
    `BLOCK_BYTES`. Blocks are broadcast one at a time as Arrow tables, so the table they are
    compared against is not shuffled.
    """
    materialized, metrics = materialize_with_metrics(
        df, count=count("*"), width=F.max(size("vector"))
    )
    rows_per_block = max(
        BLOCK_BYTES // (8 * ((metrics["width"] or 0) + _ROW_OVERHEAD_VALUES)), 1
    )
    n_blocks = max(
        math.ceil(metrics["count"] / min(rows_per_block, max_rows or rows_per_block)), 1
    )
    results = []
    for block_index in range(n_blocks):
        table = materialized.where(
            pmod(xxhash64("vec_id"), n_blocks) == block_index
        ).toArrow()
        block = df.sparkSession.sparkContext.broadcast(table)
        results.append(materialize_and_clean_up(lambda: func(block)))
        block.destroy()
    return reduce(lambda a, b: a.union(b), results)
