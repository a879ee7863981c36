"""Test the pipeline on a corpus with known cases. All toxic content and PII are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import make_df, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tillsweep.llm.corpus import SCHEMAS
from tillsweep.llm.pieces import Vocabulary, decode_documents
from tillsweep.sources.files import FileSystem
from tillsweep.sources.scratch import materialize, get_checkpoint_dir

TOXIC_DOC_IDS = set(range(0, 200, 5))


def write_corpus(spark, folder, texts, labels) -> str:
    documents(spark, texts, ("a", "b", None)).write.parquet(
        f"{folder}/documents.parquet"
    )
    make_df(spark, SCHEMAS["labels"], labels).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    texts = [random_text(rng, 60) + " zwerk" * (i in TOXIC_DOC_IDS) for i in range(200)]
    long_text = random_text(rng, 30_000)
    texts += [
        texts[1].upper(),
        long_text,
        long_text + " ba",
        f"{random_text(rng, 30)} ann@mail.test",
        *EDGE_CASE_TEXTS,
    ]
    labels = [(i, int(i in TOXIC_DOC_IDS)) for i in range(150)]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts, labels)


@pytest.fixture(scope="module")
def tables(spark, folder):
    """Return the input (with duplicate rows and extra columns), then each stage's output."""
    docs = with_conflicting_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    results = [docs.union(docs.where("doc_id IN (0, 2)"))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    return results


def count_doc_ids(df) -> Counter:
    return Counter(doc_id for (doc_id,) in collect_rows(df, "doc_id"))


def test_stages_before_encoding_preserve_schema(tables):
    assert all(df.dtypes == tables[0].dtypes for df in tables[:-1])


def test_removes_toxic_documents_including_unlabeled(tables):
    assert (
        count_doc_ids(tables[0]).keys() - count_doc_ids(tables[1]).keys()
        == TOXIC_DOC_IDS
    )


def test_deduplication_keeps_first_document_per_cluster(tables):
    assert count_doc_ids(tables[1]) - count_doc_ids(tables[2]) == Counter(
        [2, 200, 202, 205, 206]
    )


def test_redaction_changes_only_pii(tables):
    (changed,) = tables[3].exceptAll(tables[2]).collect()
    assert changed.text.endswith(" [EMAIL]") and changed.n_chars == len(changed.text)
    assert count_doc_ids(tables[3]) == count_doc_ids(tables[2])


def test_mixing_increases_word_count_by_50_percent(tables):
    def count_words(df) -> int:
        return sum(len((text or "").split()) for (text,) in collect_rows(df, "text"))

    assert count_words(tables[4]) == pytest.approx(
        1.5 * count_words(tables[3]), rel=0.005
    )


def test_token_ids_decode_to_mixed_documents(tables):
    decoded = decode_documents(tables[5], Vocabulary.load())
    assert collect_rows(decoded) == collect_rows(tables[4], "doc_id", "text")


def test_full_run_matches_staged_run_and_keeps_only_final_checkpoint(
    spark, folder, tables
):
    checkpoint_dir = get_checkpoint_dir(spark)
    fs = FileSystem(spark, checkpoint_dir)
    existing_names = set(fs.names(checkpoint_dir))
    assert collect_rows(corpus_pipeline.run(spark, folder)) == collect_rows(tables[5])
    assert len(set(fs.names(checkpoint_dir)) - existing_names) == 1


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_handles_duplicates_differing_in_extra_column_and_missing_n_chars(
    spark, folder
):
    schema = {
        "doc_id": "bigint",
        "text": "string",
        "source": "string",
        "note": "string",
    }
    docs = make_df(
        spark, schema, [(1, "mail a@b.c now", "web", note) for note in "mzak"]
    )
    assert collect_rows(
        corpus_pipeline.remove_near_copies(spark, docs, folder), "note"
    ) == [("a",)]
    assert set(
        collect_rows(corpus_pipeline.mix_sources(spark, docs, folder), "note")
    ) == {("a",)}
    redacted = corpus_pipeline.redact_personal_data(spark, docs, folder)
    assert collect_rows(redacted) == [
        (1, "mail [EMAIL] now", "web", note) for note in "akmz"
    ]
