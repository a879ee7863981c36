"""Test the toxicity classifier on held-out labels. The toxic words here are made up."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.helpers import make_df, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillsweep.llm import corpus, queries, toxicity
from tillsweep.llm.corpus import SCHEMAS
from tillsweep.llm.toxicity import (
    TrainingConfig,
    filter_toxic_documents,
    train_toxicity_model,
)

TOXIC_WORDS = "zwerk", "skwonky", "grömph"


def hashed_ngrams(text: str | None) -> set[int]:
    code_points = [
        ord(c) if c.isalnum() or not c.isascii() else 32
        for c in f" {text or ''} ".lower()
    ]
    hashes = set()
    for start in range(len(code_points)):
        state = 0
        for length, code_point in enumerate(code_points[start : start + 6], 1):
            state = (state + code_point) * 0x9E3779B1 % 2**32
            state ^= state >> 15
            if length >= 4:
                hashes.add(state >> 10)
    return hashes


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, 40)} {rng.choice(TOXIC_WORDS) * (i % 5 == 0)}"
        for i in range(600)
    ]
    labels = [(i, int(i % 5 == 0 and i < 600)) for i in range(606)] + [
        (7, None),
        (None, 1),
        (5, 0),
    ]
    docs = with_conflicting_columns(documents(spark, texts + EDGE_CASE_TEXTS))
    return docs, make_df(spark, SCHEMAS["labels"], labels)


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity_model(*labelled)


def test_classifies_held_out_documents(spark, sample_data):
    predictions = collect_by_key(
        queries.toxicity_scores(spark, str(sample_data / "sf0.1"))
    )
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [
        row
        for row in read_parquet_rows(sample_data / "sf0.1", "labels")
        if predictions[row["doc_id"]].held_out
    ]
    toxic_scores = np.array(
        [predictions[row["doc_id"]].score for row in held_out if row["toxic"]]
    )
    clean_scores = np.array(
        [predictions[row["doc_id"]].score for row in held_out if not row["toxic"]]
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.97
    assert (toxic_scores >= 0.3).mean() > 0.85 and (clean_scores >= 0.3).mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(labelled, tmp_path):
    docs, labels = labelled
    flipped = when(queries.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels.write.parquet(f"{tmp_path}/true/labels.parquet")
    labels.withColumn("toxic", flipped).write.parquet(
        f"{tmp_path}/flipped/labels.parquet"
    )
    baseline_model = queries.fit_toxicity_classifier(docs, f"{tmp_path}/true")
    assert (
        queries.fit_toxicity_classifier(docs, f"{tmp_path}/flipped") == baseline_model
    )


def test_model_is_independent_of_partitioning_and_join_strategy(
    labelled, model, monkeypatch
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    assert train_toxicity_model(labelled[0].repartition(5), labelled[1]) == model


def test_detects_single_toxic_word_at_end_of_long_text(spark, model):
    long_text = random_text(random.Random(2), 200_000)
    docs = with_conflicting_columns(
        documents(
            spark, [f"{long_text} ZWERK!", "Grömph.", long_text, *EDGE_CASE_TEXTS]
        )
    )
    duplicated_df = docs.union(docs)
    assert collect_rows(filter_toxic_documents(duplicated_df, model)) == collect_rows(
        duplicated_df.where("doc_id >= 2")
    )


def test_score_is_independent_of_adjacent_rows(spark, model):
    docs = documents(spark, ["zwe", "rk", None, "", "zwerk", "ba", "zwerk"]).coalesce(1)
    scores = [
        score for _, score in collect_rows(docs, "doc_id", model.score(col("text")))
    ]
    assert scores[1] == scores[2] == scores[3] < 0.3 < scores[4] == scores[6]


def test_sampled_training_uses_log_count_ratios_from_all_rows(labelled):
    docs, labels = labelled
    sampled_model = train_toxicity_model(docs, labels, TrainingConfig(fit_rows=100))
    assert filter_toxic_documents(docs, sampled_model).count() == 480 + len(
        EDGE_CASE_TEXTS
    )


def test_model_trained_without_toxic_examples_keeps_all_rows(spark, labelled):
    docs, labels = labelled
    empty_df = documents(spark, [])
    clean_labels = labels.where("toxic = 0")
    for trivial_model in train_toxicity_model(empty_df, labels), train_toxicity_model(
        docs, clean_labels
    ):
        assert filter_toxic_documents(docs, trivial_model).count() == docs.count()
        assert filter_toxic_documents(empty_df, trivial_model).collect() == []


def test_log_count_ratios_cover_informative_ngrams_and_count_duplicate_rows(
    spark, monkeypatch
):
    rng = random.Random(3)
    texts = [random_text(rng, 60) for _ in range(40)]
    texts += ["".join(rng.choices("klmnwxyzö!", k=3000)), *EDGE_CASE_TEXTS]
    toxic_ids, captured_examples = {40, 3, 45}, []

    def fake_fit_logistic(examples, targets, ratios, **penalties):
        captured_examples.extend(examples)
        return ratios, 0.0

    monkeypatch.setattr(toxicity, "fit_logistic", fake_fit_logistic)
    docs = documents(spark, texts)
    labels = make_df(
        spark,
        SCHEMAS["labels"],
        [(i, int(i in toxic_ids)) for i in range(len(texts))] * 2,
    )
    ratio_model = train_toxicity_model(docs.union(docs.where("doc_id = 40")), labels)

    p, q = Counter(), Counter()
    for i in [*range(len(texts)), 40]:
        (p if i in toxic_ids else q).update(hashed_ngrams(texts[i]))
    toxic_fraction = p.total() / (p + q).total()
    ratios = {
        g: math.log((p[g] / toxic_fraction + 2) / (q[g] / (1 - toxic_fraction) + 2))
        for g in p + q
    }
    expected = {
        g: ratio for g, ratio in ratios.items() if abs(ratio) >= 1 and p[g] + q[g] > 1
    }
    assert dict(zip(ratio_model.features, ratio_model.weights)) == pytest.approx(
        expected
    )
    assert len(expected) > 5000
    examples = sorted(
        [ratio_model.features[index] for index in row] for row in captured_examples
    )
    expected_examples = (
        sorted(hashed_ngrams(text) & expected.keys())
        for text in [*texts, texts[40], ""]
    )
    assert examples == sorted(expected_examples)


def test_scores_match_sigmoid_of_summed_weights(spark, model):
    rng = random.Random(4)
    weights = dict(zip(model.features, model.weights))
    texts = EDGE_CASE_TEXTS + [
        f"{random_text(rng, n)},{rng.choice(TOXIC_WORDS)[: n % 9]}" for n in range(50)
    ]
    logits = [
        model.bias + sum(weights.get(g, 0) for g in hashed_ngrams(text))
        for text in texts
    ]
    scores = dict(
        collect_rows(documents(spark, texts), "doc_id", model.score(col("text")))
    )
    assert list(scores.values()) == pytest.approx(
        [1 / (1 + math.exp(-x)) for x in logits]
    )
