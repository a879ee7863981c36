"""Test hard negative mining against a brute-force reference that scores every pair."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_matches_sql, collect_rows
from tests.llm.corpora import with_conflicting_columns
from tillsweep.llm import negatives, queries, threshold_join
from tillsweep.llm.negatives import Mining, mine_negatives
from tillsweep.llm.threshold_join import PrefixIndex, suffix_norms

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def collect_negatives(spark, rows, config=Mining()) -> list[tuple]:
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    embeddings = with_conflicting_columns(spark.createDataFrame(table))
    return collect_rows(mine_negatives(embeddings, col("vec_id") % 5 == 0, config))


def brute_force_negatives(rows, config=Mining()) -> list[tuple]:
    valid = {}
    for vec_id, vector, label in (row for row in rows if None not in row):
        if all(x is not None and math.isfinite(x) for x in vector):
            quantized = [math.floor(256 * x) for x in vector], label
            valid[vec_id] = max(quantized, valid.get(vec_id, quantized))
    triplets = []
    for anchor_id, (anchor, label) in valid.items():
        scores = {i: sum(map(int.__mul__, anchor, v)) for i, (v, _) in valid.items()}
        neighbors = sorted(scores.keys() - {anchor_id}, key=lambda i: (-scores[i], i))
        for positive in [i for i in neighbors if valid[i][1] == label][
            : config.positives
        ]:
            low, high = (
                p * scores[positive]
                for p in (config.least_percent, config.most_percent)
            )
            negative_ids = [
                i
                for i in neighbors
                if valid[i][1] != label and low <= 100 * scores[i] <= high
            ]
            for rank, i in enumerate(negative_ids[: config.negatives], 1):
                triplets.append(
                    (anchor_id, positive, rank, i, scores[positive], scores[i])
                )
    return sorted(triplet for triplet in triplets if triplet[0] % 5 == 0)


def random_embeddings(n: int) -> list[tuple]:
    rng = random.Random(n)
    return [
        (i, [rng.gauss(0, 0.2) for _ in range(12)], rng.randrange(4))
        for i in range(-20, n)
    ]


def test_query_matches_reference_sql_and_retries_only_unfilled_windows(
    spark, sample_data, monkeypatch
):
    calls = []

    def search_spy(rows, windows, count, same_label, block_anchors):
        calls.append((same_label, windows.count()))
        return threshold_join.best_in_windows(
            rows, windows, count, same_label, block_anchors
        )

    monkeypatch.setattr(negatives, "best_in_windows", search_spy)
    data_dir = sample_data / "sf0.01"
    assert_matches_sql(
        queries.hard_negatives(spark, str(data_dir)), data_dir, "hard_negatives"
    )
    initial_count, *retry_counts = [
        count for same_label, count in calls if not same_label
    ]
    assert initial_count == 25 and retry_counts and max(retry_counts) < initial_count


def test_edge_cases_ties_and_duplicates_match_reference_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(threshold_join, "_ROWS_PER_PROBE", 16)
    monkeypatch.setattr(threshold_join, "_ANCHORS_PER_INDEX", 7)
    rng, rows = random.Random(1), random_embeddings(120)
    rows += (
        [(200 + i, rows[3][1], i % 3) for i in range(90)] + rows[:10] + [(5, [9.0], 1)]
    )
    rows += [(None, [1.0], 1), (300, None, 1), (305, [None], 1), (310, [math.nan], 1)]
    rows += [
        (315, [math.inf], 1),
        (320, [], 1),
        (325, [0.0] * 12, 2),
        (330, [1.0], None),
    ]
    rows += [
        (335, [0.3] * 20, 0),
        (340, [1.0], 77),
        (345, [1.0], -3),
        (350, [-1.0], -3),
    ]
    rows += [
        (400 + i, rng.choices([0, 0, 0, 0.004], k=12), 8 + i % 2) for i in range(60)
    ]
    assert collect_negatives(
        spark, rows, Mining(block_anchors=40)
    ) == brute_force_negatives(rows)


def test_window_bounds_are_inclusive_beyond_double_precision(spark):
    unit = 2**23 + 1
    magnitudes = {
        0: 100 * unit,
        1: 100 * unit,
        2: 90 * unit + 1,
        3: 90 * unit,
        4: 30 * unit,
    }
    rows = [
        (i, [value / 256], int(i > 1))
        for i, value in (magnitudes | {6: 30 * unit - 1}).items()
    ]
    assert collect_negatives(spark, rows, Mining(lowering=())) == [
        (0, 1, 1, 3, 10_000 * unit**2, 9000 * unit**2),
        (0, 1, 2, 4, 10_000 * unit**2, 3000 * unit**2),
    ]


def test_raises_when_scores_could_overflow(spark):
    with pytest.raises(ValueError, match="64 bits"):
        collect_negatives(spark, [(0, [1e9], 0)])


def test_empty_input_returns_no_rows(spark):
    assert collect_negatives(spark, []) == []


def test_prefix_index_omits_suffixes_and_prunes_most_pairs_without_losing_matches():
    rng = np.random.default_rng(1)
    rows = (rng.normal(0, 100, (3000, 48)) * 0.93 ** np.arange(48)).astype(np.int64)
    anchors, norms = rows[:50], suffix_norms(rows)
    thresholds = np.quantile(anchors @ rows.T, 0.99, axis=1).astype(np.int64)
    index = PrefixIndex(anchors, thresholds, norms[:, 0].max())
    candidate_mask = index.may_reach(rows.T.astype(float), norms.T, thresholds)
    assert (
        sum(len(posting_list) for posting_list, _ in index.postings.values())
        < anchors.size / 2
    )
    assert (
        candidate_mask[anchors @ rows.T >= thresholds[:, None]].all()
        and candidate_mask.mean() < 0.1
    )
