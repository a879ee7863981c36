"""Exact top-k search by inner product with vector-approximation files (Weber et al. 1998).

Vectors are hash-partitioned into index files of bounded size, each with its own quantisation grid.
A search first scans only the cell indices, without a shuffle, to bound the scores. A query's kth
highest lower bound across all files is its pruning threshold (the `bar` column). The query then
probes the files in which some upper bound reaches the threshold, reading exact vectors in
descending order of upper bound until no unread vector can enter the top k.

Exact vectors are shuffled at most once, regardless of the number of queries, and each probe emits
at most k rows, regardless of ties.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, explode, pmod, row_number, xxhash64

from tillsweep.llm.vectors import to_padded_matrix, map_blocks, deduplicate_vectors
from tillsweep.sources.scratch import materialize

_HITS_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "vec_id", "score", "n_read"], pa.int64())
)
_QUERIES_PER_SCAN = 64


def build_index_files(
    vectors: DataFrame, cell_bits: int = 5, file_vectors: int = 16_384
) -> DataFrame:
    """Build one row per file of about `file_vectors` vectors, with 2 ** `cell_bits` cells per dimension.

    Every (vec_id, vector) is indexed. Duplicate vec_ids keep only their greatest vector.
    """
    if not 1 <= cell_bits <= 8:
        raise ValueError("a cell number has 1 to 8 bits")

    def build_file(key: tuple, table: pa.Table) -> pa.Table:
        exact = to_padded_matrix(table["vector"].combine_chunks())
        # Half of the bin edges are evenly spaced, which keeps the cells of outliers narrow, and
        # half are quantiles, which separate dense clusters of near-duplicates.
        fractions = np.linspace(0, 1, 2**cell_bits + 1)
        uniform_edges = np.linspace(
            exact.min(axis=0), exact.max(axis=0), len(fractions[::2])
        )
        quantile_edges = np.quantile(exact, fractions[1::2], axis=0, method="lower")
        edges = np.sort(np.vstack([uniform_edges, quantile_edges]), axis=0)
        arrays = {
            "ids": table["vec_id"].to_numpy(),
            "cells": sum((exact >= edge).astype(np.uint8) for edge in edges[1:-1]),
            "edges": edges,
            "exact": exact.astype(np.min_scalar_type(min(exact.min(), ~exact.max()))),
        }
        serialized = {name: array.tobytes() for name, array in arrays.items()}
        return pa.Table.from_pylist([{"file": key[0].as_py(), **serialized}])

    n_files = max(math.ceil(vectors.count() / file_vectors), 1)
    bucketed = deduplicate_vectors(vectors).withColumn(
        "file", pmod(xxhash64("vec_id"), n_files)
    )
    schema = "file bigint, ids binary, cells binary, edges binary, exact binary"
    return bucketed.groupBy("file").applyInArrow(build_file, schema)


def search_top_k(
    files: DataFrame,
    queries: DataFrame,
    k: int = 5,
    max_block_queries: int | None = None,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score, n_read) for each query's top k, excluding itself.

    `files` is the materialised output of `build_index_files` and `queries` is (vec_id, vector).
    Ties go to the smaller vec_id. A query with fewer than k other vectors gets them all, and
    shorter vectors are zero-padded. `n_read` counts the exact vectors that the query read in the
    hit's file. A score that overflows 64 bits fails the job.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_offsets = np.flatnonzero(batch["vec_id"].is_null()).tolist()
            for start, end in pairwise(sorted({0, *file_offsets, len(batch)})):
                if start in file_offsets:
                    file = _IndexFile(batch[start : start + 1])
                    start = start + 1
                for offset in range(start, end, _QUERIES_PER_SCAN):
                    results = file.search(
                        batch[offset : min(offset + _QUERIES_PER_SCAN, end)], k
                    )
                    hits = [dict(zip(_HITS_SCHEMA.names, hit)) for hit in results]
                    yield pa.RecordBatch.from_pylist(hits, _HITS_SCHEMA)

    queries = materialize(deduplicate_vectors(queries))
    probes = map_blocks(
        queries,
        lambda block: select_candidate_files(files, block, k),
        max_block_queries,
    )
    # Each file row (null vec_id) sorts just before the queries that probe it, so they can be streamed.
    hits = (
        files.join(probes.select("file").distinct(), "file", "left_semi")
        .unionByName(probes.join(queries, "vec_id"), allowMissingColumns=True)
        .repartition("file")
        .sortWithinPartitions("file", "vec_id")
        .mapInArrow(
            search_partition, ", ".join(f"{name} bigint" for name in _HITS_SCHEMA.names)
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score", "n_read")
    return ranked.where(col("rank") <= k)


def select_candidate_files(
    files: DataFrame, query_block: Broadcast, k: int
) -> DataFrame:
    """Return (vec_id, file, bar) for files whose cell bounds allow a top-k hit for the query."""

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_batches = query_block.value.combine_chunks().to_batches(_QUERIES_PER_SCAN)
        for file in (
            _IndexFile(batch[i : i + 1]) for batch in batches for i in range(len(batch))
        ):
            for queries in query_batches:
                lower, upper = file.bounds(queries)
                padded = np.pad(lower, ((0, 0), (0, k)), constant_values=-math.inf)
                top_k_lower = np.partition(padded, -k)[:, -k:].tolist()
                columns = (
                    queries["vec_id"],
                    [file.number] * len(queries),
                    top_k_lower,
                    upper.max(axis=1),
                )
                yield pa.record_batch(
                    list(columns), ["vec_id", "file", "lowers", "upper"]
                )

    schema = "vec_id bigint, file bigint, lowers array<double>, upper double"
    bounds = materialize(files.drop("exact").mapInArrow(compute_bounds, schema))
    rank = row_number().over(Window.partitionBy("vec_id").orderBy(desc("bar")))
    lower_bounds = bounds.select("vec_id", explode("lowers").alias("bar"))
    thresholds = lower_bounds.withColumn("place", rank).where(col("place") == k)
    return (
        bounds.join(thresholds, "vec_id")
        .where("upper >= bar")
        .select("vec_id", "file", "bar")
    )


class _IndexFile:
    """One decoded row of `build_index_files`. Exact vectors are optional and keep their compact dtype."""

    def __init__(self, row: pa.RecordBatch):
        (record,) = row.to_pylist()
        self.number = record["file"]
        self.ids = np.frombuffer(record["ids"], np.int64)
        cells = (
            np.frombuffer(record["cells"], np.uint8)
            .reshape(len(self.ids), -1)
            .astype(np.intp)
        )
        edges = np.frombuffer(record["edges"]).reshape(-1, cells.shape[1])
        low = np.take_along_axis(edges, cells, 0)
        high = np.take_along_axis(edges, cells + 1, 0)
        self.centres = (high + low) / 2
        self.radii = (high - low) / 2
        self.extents = np.abs(edges).max(axis=0)
        if exact := record.get("exact"):
            self.exact = np.frombuffer(exact, f"i{len(exact) // cells.size}").reshape(
                cells.shape
            )

    def bounds(self, queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each query-vector pair, excluding self-matches."""
        vectors = to_padded_matrix(queries["vector"], len(self.extents)).astype(float)
        # The last term covers floating-point rounding error in the bounds themselves.
        margins = np.abs(vectors) @ (self.radii + 1e-9 * self.extents).T
        approx_scores = vectors @ self.centres.T
        approx_scores[queries["vec_id"].to_numpy()[:, None] == self.ids] = -math.inf
        return approx_scores - margins, np.floor(approx_scores + margins)

    def search(
        self, probes: pa.RecordBatch, k: int
    ) -> Iterator[tuple[int, int, int, int]]:
        ids = self.ids
        vectors = to_padded_matrix(probes["vector"], len(self.extents))
        query_ids = probes["vec_id"].to_pylist()
        thresholds = probes["bar"].to_pylist()
        for query_id, query, threshold, upper in zip(
            query_ids, vectors, thresholds, self.bounds(probes)[1]
        ):
            candidates = np.flatnonzero((ids != query_id) & (upper >= threshold))
            candidates = candidates[np.lexsort((ids[candidates], -upper[candidates]))]
            if np.abs(query.astype(float)) @ self.extents >= 2**62:
                query = query.astype(object)
            top_k, n_read = [], 0
            while n_read < len(candidates) and (
                len(top_k) < k
                or (-int(upper[candidates[n_read]]), ids[candidates[n_read]])
                < top_k[-1]
            ):
                chunk = candidates[n_read : n_read + max(k, n_read // 2)]
                scored = zip(
                    (-(self.exact[chunk] @ query)).tolist(), ids[chunk].tolist()
                )
                top_k, n_read = sorted([*top_k, *scored])[:k], n_read + len(chunk)
            yield from (
                (query_id, vec_id, -neg_score, n_read) for neg_score, vec_id in top_k
            )
