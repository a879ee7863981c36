"""Test top-k vector search against brute-force scoring of every pair."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg

from tests.helpers import assert_matches_sql, collect_rows
from tests.llm.corpora import with_conflicting_columns
from tillsweep.llm import queries
from tillsweep.llm.vector_search import (
    build_index_files,
    select_candidate_files,
    search_top_k,
)
from tillsweep.llm.vectors import map_blocks, quantize_embeddings
from tillsweep.sources.scratch import materialize


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return quantize_embeddings(with_conflicting_columns(spark.createDataFrame(table)))


def search(spark, rows, k=5, block_queries=1000, **index_options):
    vectors = make_vectors_df(spark, rows)
    index_files = materialize(build_index_files(vectors, **index_options))
    return search_top_k(index_files, vectors.where("vec_id % 5 = 0"), k, block_queries)


def brute_force_top_k(rows, k=5) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    hits = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 5 == 0):
        scores = {
            i: sum(map(int.__mul__, vectors[query_id], v)) for i, v in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        hits += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return hits


def random_vectors(n: int, width: int = 12) -> list[tuple]:
    rng = random.Random(n)
    return [(i, [rng.gauss(0, 0.2) for _ in range(width)]) for i in range(-20, n)]


def test_query_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    assert_matches_sql(
        queries.nearest_vectors(spark, str(data_dir)), data_dir, "nearest_vectors"
    )


@pytest.mark.parametrize(("cell_bits", "file_vectors"), [(1, 1000), (4, 40), (8, 3)])
def test_handles_edge_case_tied_and_duplicate_vectors_across_index_layouts(
    spark, cell_bits, file_vectors
):
    rows = random_vectors(120)
    rows += [(200 + i, rows[3][1]) for i in range(60)] + rows[:10]
    rows += [
        (None, [1.0]),
        (300, None),
        (305, [None, 1.0]),
        (310, [math.nan]),
        (315, [-math.inf]),
    ]
    rows += [(320, []), (325, [0.0] * 12), (330, [-0.001]), (335, [0.3] * 20)]
    result_df = search(
        spark, rows, block_queries=16, cell_bits=cell_bits, file_vectors=file_vectors
    )
    assert collect_rows(result_df.drop("n_read")) == brute_force_top_k(rows)


def test_scores_beyond_double_precision_stay_exact(spark):
    rows = [(i, [2.0**22 + i / 256, 2.0**22 - i / 256, i % 3 / 256]) for i in range(30)]
    rows += [(35, [2.0**24, -(2.0**24)])]
    assert collect_rows(search(spark, rows).drop("n_read")) == brute_force_top_k(rows)


def test_reads_few_exact_vectors_despite_duplicates(spark):
    rows = random_vectors(2000) + [(5000 + i, [0.5] * 12) for i in range(1000)]
    assert search(spark, rows).agg(avg("n_read")).first()[0] < 0.2 * len(rows)


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_fewer_vectors_than_k(spark, n_rows):
    rows = [(i, [1.0, -float(i)]) for i in range(n_rows)]
    assert collect_rows(search(spark, rows).drop("n_read")) == brute_force_top_k(rows)


def test_global_threshold_prunes_most_files_without_reading_exact_vectors(spark):
    vectors = make_vectors_df(spark, random_vectors(2000))
    cells_df = materialize(
        build_index_files(vectors, cell_bits=7, file_vectors=40).drop("exact")
    )
    candidates_df = map_blocks(
        vectors.limit(50), lambda block: select_candidate_files(cells_df, block, 5)
    )
    assert candidates_df.count() < 0.2 * 50 * cells_df.count()


@pytest.mark.parametrize(
    ("size", "message"), [(1e30, "does not fit 64 bits"), (1e10, "too large")]
)
def test_raises_on_component_or_score_overflow(spark, size, message):
    with pytest.raises(Exception, match=message):
        search(spark, [(0, [size]), (1, [size]), (2, [2 * size])]).collect()
