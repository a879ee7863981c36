"""Similarity join of anchors to rows whose inner product meets a threshold, based on L2AP.

This follows Anastasiu and Karypis (2014). Dimensions are sorted by descending sum of squares. Only
a prefix of each anchor goes into the inverted index: the norm of the unindexed suffix is too small
to reach the threshold by itself. Rows accumulate partial scores from the posting lists, and a pair
is fully scored only if its partial score plus the product of the suffix norms meets the threshold.

Each anchor requests its top-k rows within one or more score windows. A task keeps at most k hits
per window and raises a full window's threshold to its lowest score, so a large group of duplicates
is never expanded into all its pairs. Rows are scanned without a shuffle, once per block of anchors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, desc, first, row_number, struct

from tillsweep.llm.vectors import to_padded_matrix, map_blocks

# With norms below this limit, every partial sum of a score fits in 64 bits.
MAX_NORM = 2**31
_ANCHORS_PER_INDEX = 64
_ROWS_PER_PROBE = 1024
_HIT_COLUMNS = "anchor_id", "window_id", "vec_id", "score"


def best_in_windows(
    rows: DataFrame,
    windows: DataFrame,
    count: int,
    same_label: bool,
    block_anchors: int | None,
) -> DataFrame:
    """Return (anchor_id, window_id, rank, vec_id, score) for up to `count` top rows per window.

    `rows` is a materialized (vec_id, vector, label) and `windows` is (anchor_id, vector, label,
    window_id, threshold, ceiling), with inclusive bounds. A row's label must equal the anchor's if
    `same_label` is true and differ otherwise. Self-matches are excluded, and ties go to the
    smaller vec_id.
    """

    def join_block(block: Broadcast) -> DataFrame:
        def probe_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                block.value.sort_by("label")
                .combine_chunks()
                .to_batches(_ANCHORS_PER_INDEX)
            )
            anchor_batches = [
                _AnchorBatch(chunk, count) for chunk in chunks if len(chunk)
            ]
            for shard in (_Shard(batch) for batch in batches if len(batch)):
                for anchor_batch in anchor_batches:
                    anchor_batch.meet(shard, same_label)
            yield from (anchor_batch.hits() for anchor_batch in anchor_batches)

        return rows.mapInArrow(
            probe_partition, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
        )

    window_list = collect_list(struct("window_id", "threshold", "ceiling")).alias(
        "windows"
    )
    anchors = (
        windows.groupBy(col("anchor_id").alias("vec_id"), "label")
        .agg(first("vector").alias("vector"), window_list)
        .select("*", "windows.window_id", "windows.threshold", "windows.ceiling")
        .drop("windows")
    )
    rank_spec = Window.partitionBy("anchor_id", "window_id").orderBy(
        desc("score"), "vec_id"
    )
    hits = map_blocks(anchors, join_block, block_anchors)
    return hits.withColumn("rank", row_number().over(rank_spec)).where(
        col("rank") <= count
    )


def suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of every suffix of each vector, with a trailing column of zeros."""
    squares = np.pad(np.square(vectors, dtype=float), ((0, 0), (0, 1)))
    return np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])


class PrefixIndex:
    """Inverted index of the anchors' non-zero prefix components, for rows up to a maximum norm."""

    def __init__(
        self, anchors: np.ndarray, thresholds: np.ndarray, max_row_norm: float
    ):
        norms = suffix_norms(anchors)
        self.cuts = (norms[:, :-1] * max_row_norm >= thresholds[:, None]).sum(axis=1)
        self.rest = norms[np.arange(len(anchors)), self.cuts]
        # Tolerance for floating-point rounding error in the upper bound.
        self.slack = 1e-9 * norms[:, 0] * max_row_norm
        is_indexed = (np.arange(anchors.shape[1]) < self.cuts[:, None]) & (anchors != 0)
        self.postings = {
            dimension: (anchor_idx, anchors[anchor_idx, dimension, None].astype(float))
            for dimension, anchor_idx in enumerate(map(np.flatnonzero, is_indexed.T))
            if len(anchor_idx)
        }

    def may_reach(
        self, columns: np.ndarray, norms: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (anchor, row) pairs whose score upper bound meets the threshold.

        `columns` and `norms` hold the rows' components and suffix norms, indexed by dimension.
        """
        partial_scores = np.zeros((len(self.cuts), columns.shape[1]))
        for dimension, (anchor_idx, weights) in self.postings.items():
            partial_scores[anchor_idx] += weights * columns[dimension]
        return (
            partial_scores + self.rest[:, None] * norms[self.cuts]
            >= (thresholds - self.slack)[:, None]
        )


class _Shard:
    """A batch of rows sorted by id, with dimensions ordered by descending sum of squares."""

    def __init__(self, batch: pa.RecordBatch):
        batch = batch.sort_by("vec_id")
        vectors = to_padded_matrix(batch["vector"])
        self.ids = batch["vec_id"].to_numpy()
        self.labels = batch["label"].to_numpy()
        self.order = np.argsort(
            -np.square(vectors, dtype=float).sum(axis=0), kind="stable"
        )
        self.vectors = vectors.take(self.order, axis=1)
        self.columns = np.ascontiguousarray(self.vectors.T, float)
        self.norms = np.ascontiguousarray(suffix_norms(self.vectors).T)


class _AnchorBatch:
    """A batch of anchors, their score windows (one row per anchor), and the running top-k hits."""

    def __init__(self, batch: pa.RecordBatch, count: int):
        self.ids = batch["vec_id"].to_numpy()
        self.labels = batch["label"].to_numpy()
        self.vectors, self.count = batch["vector"], count
        self.window_ids = to_padded_matrix(batch["window_id"])
        self.ceilings = to_padded_matrix(batch["ceiling"])
        # A hit must exceed its window's threshold, or equal it with an id of at most `last_ids`.
        self.thresholds = to_padded_matrix(batch["threshold"], padding=2**63 - 1)
        self.last_ids = np.full_like(self.thresholds, 2**63 - 1)
        self.best = np.zeros((3, 0), np.int64)

    def meet(self, shard: _Shard, same_label: bool) -> None:
        vectors = to_padded_matrix(self.vectors, len(shard.order)).take(
            shard.order, axis=1
        )
        index = PrefixIndex(vectors, self.thresholds.min(axis=1), shard.norms[0].max())
        eligible_rows = np.flatnonzero(
            np.isin(shard.labels, self.labels) | (not same_label)
        )
        for start in range(0, len(eligible_rows), _ROWS_PER_PROBE):
            rows = eligible_rows[start : start + _ROWS_PER_PROBE]
            columns = shard.columns.take(rows, axis=1)
            norms = shard.norms.take(rows, axis=1)
            is_candidate = index.may_reach(columns, norms, self.thresholds.min(axis=1))
            is_candidate &= (self.labels[:, None] == shard.labels[rows]) == same_label
            anchor_idx, candidate_idx = np.nonzero(
                is_candidate & (self.ids[:, None] != shard.ids[rows])
            )
            rows = rows[candidate_idx]
            rows_by_anchor = np.split(
                rows, np.searchsorted(anchor_idx, np.arange(1, len(vectors)))
            )
            scores = [
                shard.vectors[row_idx] @ vector
                for row_idx, vector in zip(rows_by_anchor, vectors)
            ]
            self._offer(anchor_idx, shard.ids[rows], np.concatenate(scores))

    def hits(self) -> pa.RecordBatch:
        window_idx, ids, scores = self.best
        anchor_ids = self.ids[window_idx // self.window_ids.shape[1]]
        return pa.record_batch(
            [anchor_ids, self.window_ids.flat[window_idx], ids, scores],
            list(_HIT_COLUMNS),
        )

    def _offer(
        self, anchor_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        adjusted_scores = scores[:, None] - (ids[:, None] > self.last_ids[anchor_idx])
        in_window = (adjusted_scores >= self.thresholds[anchor_idx]) & (
            scores[:, None] <= self.ceilings[anchor_idx]
        )
        pair_idx, window_idx = np.nonzero(in_window)
        new_hits = [
            anchor_idx[pair_idx] * in_window.shape[1] + window_idx,
            ids[pair_idx],
            scores[pair_idx],
        ]
        merged = np.hstack([self.best, new_hits])
        merged = merged[:, np.lexsort((merged[1], -merged[2], merged[0]))]
        ranks = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0]) + 1
        self.best = np.ascontiguousarray(merged[:, ranks <= self.count])
        full_windows, last_ids, last_scores = merged[:, ranks == self.count]
        self.thresholds.flat[full_windows], self.last_ids.flat[full_windows] = (
            last_scores,
            last_ids,
        )
