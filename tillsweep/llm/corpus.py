"""Corpus table schemas, and helpers to join metadata to documents without shuffling the text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, min_by, struct, to_json

from tillsweep.llm.expressions import coalesce_empty
from tillsweep.sources.scratch import materialize
from tillsweep.sources.tables import read_table

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "page_labels": {"page_id": "bigint", "blocked": "boolean"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}
BROADCAST_BYTES = 64 * 2**20


def read_corpus(
    spark: SparkSession, data_dir: str, table: str, **further: str
) -> DataFrame:
    """Read a corpus table with its declared schema, plus any extra columns given as name=type."""
    return read_table(spark, f"{data_dir}/{table}.parquet", SCHEMAS[table] | further)


def broadcast_if_small(df: DataFrame, width: int = 1) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its estimated size fits `BROADCAST_BYTES`.

    The estimate assumes a key and `width` numeric values per row. Broadcasting avoids shuffling
    the document text; larger inputs fall back to a shuffle join with the same result.
    """
    materialized = materialize(df)
    row_bytes = 8 * (width + 4)
    return (
        broadcast(materialized)
        if materialized.count() * row_bytes <= BROADCAST_BYTES
        else materialized
    )


def packed(documents: DataFrame) -> DataFrame:
    """Return (doc_id, document), nesting each row in a struct to avoid name collisions in joins."""
    return documents.select("doc_id", struct("*").alias("document"))


def first_document_by_text() -> Column:
    """Return an aggregate that picks a group's first packed row, ordered by text, then by JSON."""
    sort_key = struct(coalesce_empty("document.text"), to_json("document"))
    return min_by("document", sort_key).alias("document")
