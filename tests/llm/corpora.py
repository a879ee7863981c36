"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.helpers import make_df
from tillsweep.llm.corpus import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r",
    "one",
    "\ufeffé😀 \xa0two\vthree\u2028",
    "a\x00b ▁ </s> İ ſ",
]
# Intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    bitmaps block count digest document draw encoded end fingerprint host ids is_first n_rows part
    path pieces row said score shard size spans start taken toxic vector word words
""".split()


def documents(spark, texts, sources=("web",)):
    """Build a DataFrame with one document per text, ids from 0 and sources assigned round-robin."""
    rows = [
        (i, text, "en", sources[i % len(sources)], text and len(text) or 0)
        for i, text in enumerate(texts)
    ]
    return make_df(spark, SCHEMAS["documents"], rows)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def random_text(rng: random.Random, n_words: int) -> str:
    syllables = "ba co de fi gu la me ni or pa qui ra se tu vo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def read_parquet_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def collect_by_key(df, key="doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
