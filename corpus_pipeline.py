"""Corpus pipeline: toxicity filtering, near-deduplication, PII redaction, mixing and tokenization.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Stage
outputs are checkpointed to shared storage, so executor loss never recomputes an earlier stage. Each
checkpoint is deleted once the next is written, so at most two versions of the corpus are stored.
See each operator's documentation for how it handles nulls, duplicate rows and extra columns.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tillsweep.llm.corpus import read_corpus
from tillsweep.llm.mixing import mix_documents
from tillsweep.llm.pieces import Vocabulary, encode_documents
from tillsweep.llm.pii import redact_pii, train_pii_model
from tillsweep.llm.queries import (
    NEAR_DEDUP_CONFIG,
    TRAINING_MIX,
    fit_toxicity_classifier,
)
from tillsweep.llm.simhash import drop_near_duplicates
from tillsweep.llm.toxicity import filter_toxic_documents
from tillsweep.session import build_session
from tillsweep.sources.scratch import materialize_and_clean_up


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in `sf_dir`."""
    return filter_toxic_documents(docs, fit_toxicity_classifier(docs, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, NEAR_DEDUP_CONFIG)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders, keeping every document."""
    return _update_char_count(redact_pii(docs, train_pii_model(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix. Texts with no words are dropped."""
    return _update_char_count(mix_documents(docs, TRAINING_MIX))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids."""
    return encode_documents(docs, Vocabulary.load())


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    return materialize_and_clean_up(lambda: _run_stages(spark, sf_dir, len(STAGES)))


def _run_stages(spark: SparkSession, sf_dir: str, n_stages: int) -> DataFrame:
    """Run the first `n_stages` stages, materializing every output except the last."""
    if n_stages == 1:
        docs = read_corpus(spark, sf_dir, "documents")
    else:
        docs = materialize_and_clean_up(
            lambda: _run_stages(spark, sf_dir, n_stages - 1)
        )
    _, stage = STAGES[n_stages - 1]
    return stage(spark, docs, sf_dir)


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` if the column exists. Rows with null text keep their existing value."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


if __name__ == "__main__":
    input_folder, output_folder = sys.argv[1:]
    session = build_session("corpus-pipeline")
    _run_stages(session, input_folder, len(STAGES)).write.parquet(output_folder)
