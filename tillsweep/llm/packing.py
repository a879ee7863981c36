"""Pack documents into training sequences, splitting only those longer than one sequence.

The whole corpus is treated as one bin-packing problem. Spark computes a histogram of chunk lengths,
`bins` plans a sequence layout from it, and each chunk is assigned a position based on its rank
among chunks of the same length. Neither the histogram nor the layout grows with the corpus. Ranking
is done in slices to handle skew, such as a third of all chunks having the same length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from tillsweep.llm.bins import (
    best_fit_decreasing,
    bin_count_lower_bound,
    fix_dominant_bins,
)
from tillsweep.llm.tokens import ID_BYTES, Encoder
from tillsweep.operators.ordered import OrderedGroups, row_position, running_sum
from tillsweep.sources.scratch import materialize

# Each row places the chunks of length `size` ranked `first` to `last`, `copies` per sequence.
_PLACEMENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["size", "first", "last", "copies", "sequence", "at"], pa.int64()
        ),
        "is_fixed": pa.bool_(),
    }
)


def chunk_documents(
    documents: DataFrame, encoder: Encoder, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into chunks of at most `capacity` tokens.

    Returns (doc_id, piece, start, length, ids), where `piece` is the chunk index and `start` is its
    token offset in the document. A null or empty text yields only `end_id`. Every row is treated as
    a document, even with a null or duplicate doc_id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    end_token = lit(end_id.to_bytes(ID_BYTES, "little"))
    encoded = documents.select(
        "doc_id", concat(encoder.ids(col("text")), end_token).alias("all")
    )
    stride = lit(capacity * ID_BYTES)
    chunk_starts = sequence(lit(1), octet_length("all"), stride)
    chunks = posexplode_outer(
        transform(chunk_starts, lambda pos: substring("all", pos, stride))
    )
    return encoded.select("doc_id", chunks.alias("piece", "ids")).select(
        *("doc_id", "piece", (col("piece").cast("bigint") * capacity).alias("start")),
        *(F.expr(f"octet_length(ids) DIV {ID_BYTES}").alias("length"), "ids"),
    )


def pack(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each (doc_id, piece, length, ...) row.

    Sequences are numbered from 0 and filled contiguously from offset 0. `is_fixed` flags sequences
    that the dominance reduction proved optimal. These three columns overwrite input columns of the
    same name; all other columns and all rows are preserved. Chunks of equal length are placed in
    (doc_id, piece) order, and duplicate rows each get their own position. A length that is null or
    outside 1 to `capacity` fails the job.
    """
    materialized = materialize(
        chunks.select(
            *("length", "doc_id", "piece", monotonically_increasing_id().alias("copy")),
            struct("*").alias("row"),
        )
    )
    length_counts = _count_lengths(materialized, capacity)
    placements = broadcast(
        chunks.sparkSession.createDataFrame(_plan_placements(length_counts))
    )
    length_groups = OrderedGroups.of(
        materialized, ["length"], ["doc_id", "piece", "copy"]
    )
    join_condition = F.expr("length = size AND rank BETWEEN first AND last")
    placement_cols = {
        "sequence_id": F.expr("sequence + (rank - first) DIV copies"),
        "offset": F.expr("at + (rank - first) % copies * size"),
        "is_fixed": col("is_fixed"),
    }
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in chunks.columns
        if name not in placement_cols
    )
    joined = length_groups.measure(rank=row_position()).rows.join(
        placements, join_condition
    )
    return joined.select(
        *passthrough_cols, *(expr.alias(name) for name, expr in placement_cols.items())
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into (sequence_id, ids, doc_ids, lengths) rows.

    `lengths` gives the chunk boundaries for attention masking.
    """
    chunks = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    token_ids = aggregate(chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids))
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["length"].alias("lengths"),
    )


def audit_packing(packed: DataFrame, capacity: int = 2048) -> DataFrame:
    """Return one row of validity and efficiency metrics for a stored packing.

    Reads (sequence_id, offset, length) and ignores other columns. Lengths must be valid for `pack`.

    `n_pieces`, `n_tokens` and `n_sequences` are totals. `fewest_possible` is a lower bound on the
    number of sequences in any packing of these chunks. `fill` is the fraction of capacity used, or
    null for empty input. `n_misplaced` counts chunks that have no position, exceed the capacity or
    have an offset other than the total length of the preceding chunks, which includes duplicates.
    """
    lower_bound = bin_count_lower_bound(_count_lengths(packed, capacity))
    placements = materialize(packed.groupBy("sequence_id", "offset", "length").count())
    n_tokens = col("length") * col("count")
    sequence_groups = OrderedGroups.of(
        placements, ["sequence_id"], ["offset", "length"]
    )
    is_valid = (
        isnotnull("sequence_id")
        & (col("offset") == col("filled") - n_tokens)
        & (col("offset") + col("length") <= capacity)
    )
    sum_exprs = {
        "n_pieces": col("count"),
        "n_misplaced": col("count") - when(is_valid, 1).otherwise(0),
        "n_tokens": n_tokens,
    }
    totals = sequence_groups.measure(filled=running_sum(n_tokens)).rows.agg(
        *(
            coalesce(F.sum(expr), lit(0)).alias(name)
            for name, expr in sum_exprs.items()
        ),
        count_if(isnotnull("sequence_id") & (col("filled") == n_tokens)).alias(
            "n_sequences"
        ),
        lit(lower_bound).cast("bigint").alias("fewest_possible"),
    )
    return totals.withColumn(
        "fill", try_divide("n_tokens", col("n_sequences") * capacity)
    )


def _count_lengths(chunks: DataFrame, capacity: int) -> np.ndarray:
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for size, count in chunks.groupBy(length).count().collect():
        counts[size] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")
    return counts


def _plan_placements(length_counts: np.ndarray) -> pa.Table:
    """Build the placement table for all chunks. There are at most a few bin patterns per length."""
    fixed_bins, remaining_counts = fix_dominant_bins(length_counts)
    placements = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern_index, (runs, count) in enumerate(
        fixed_bins + best_fit_decreasing(remaining_counts)
    ):
        offset = 0
        for size, copies in runs:
            first_rank = assigned_counts[size] + 1
            assigned_counts[size] += count * copies
            placements.append(
                (
                    size,
                    first_rank,
                    assigned_counts[size],
                    copies,
                    sequence_id,
                    offset,
                    pattern_index < len(fixed_bins),
                )
            )
            offset += size * copies
        sequence_id += count
    return pa.Table.from_pylist(
        [dict(zip(_PLACEMENT_SCHEMA.names, row)) for row in placements],
        _PLACEMENT_SCHEMA,
    )
