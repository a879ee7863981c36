"""Rank frequent phrases by the strength of association between their parts."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from tillsweep.llm.phrase_counts import Counting, count_frequent_phrases
from tillsweep.operators.joins import lookup_join
from tillsweep.sources.scratch import materialize_and_clean_up

# Maximum score, reached when a phrase's two parts only ever occur together.
PERFECT_SCORE = 1_000_000


def mine_collocations(
    documents: DataFrame,
    config: Counting = Counting(),
    top: int = 2000,
    nested_percent: int = 80,
) -> DataFrame:
    """Return each language's `top` multi-word phrases as (lang, rank, phrase, a, l, r, n, score).

    Texts are counted in full regardless of length, and duplicate rows are not removed. A null text
    is treated as empty and a null lang as `und`. Other columns are ignored, and a language with no
    frequent phrases produces no rows.
    """
    return materialize_and_clean_up(
        lambda: rank_phrases(
            count_frequent_phrases(documents, config), top, nested_percent
        )
    )


def rank_phrases(
    phrases: DataFrame, top: int = 2000, nested_percent: int = 80
) -> DataFrame:
    """Rank phrases by their minimum Dice coefficient over all split points.

    `phrases` is the materialized output of `count_frequent_phrases`. In the result, `a` is the
    phrase count, `l` and `r` are the counts of its left and right parts, and `n` is the language's
    word count. The score uses exact floor division, and the earliest split wins ties. A phrase is
    dropped if a longer phrase containing it has at least `nested_percent` percent of its count.
    Rank ties are broken by descending count, then by byte order.
    """
    n_words = size(split("phrase", " "))
    candidates = phrases.where(n_words > 1).withColumnRenamed("count", "a")

    def take_words(word_count: Column) -> Column:
        """Return the first `word_count` words of the phrase, or the last ones if negative."""
        return call_function("substring_index", col("phrase"), lit(" "), word_count)

    # Checking one-word extensions is enough: any longer phrase contains one at least as frequent.
    subphrase = explode(array(take_words(n_words - 1), take_words(1 - n_words))).alias(
        "phrase"
    )
    join_key = ["lang", "phrase"]
    extension_counts = (
        candidates.select("lang", subphrase, "a")
        .groupBy(join_key)
        .agg(F.max("a").alias("longer"))
    )
    is_nested = (
        100 * _as_decimal("longer") >= nested_percent * _as_decimal("a")
    ).eqNullSafe(True)
    standalone = candidates.join(extension_counts, join_key, "left").where(~is_nested)

    splits = standalone.withColumn("cut", explode(sequence(lit(1), n_words - 1)))
    for side, word_count in ("l", col("cut")), ("r", col("cut") - n_words):
        counts = phrases.withColumnsRenamed({"phrase": "part", "count": side})
        splits = lookup_join(
            splits.withColumn("part", take_words(word_count)), counts, ["lang", "part"]
        )
    score = call_function(
        "div", 2 * PERFECT_SCORE * _as_decimal("a"), _as_decimal("l") + _as_decimal("r")
    )
    weakest_split = F.min(struct(score.alias("score"), "cut", "l", "r")).alias(
        "weakest"
    )
    scored = (
        splits.groupBy("lang", "phrase", "a")
        .agg(weakest_split)
        .select("*", "weakest.*")
    )

    # Phrases may be skewed toward one language, so take the top-k per hash bucket, then rerank.
    n_buckets = math.isqrt(phrases.count() // top) + 1
    for partition_cols in ["lang", pmod(xxhash64("phrase"), n_buckets)], ["lang"]:
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        ranked = scored.withColumn(
            "rank", row_number().over(rank_window).cast("bigint")
        )
        scored = ranked.where(col("rank") <= top)
    word_totals = phrases.where(col("phrase") == "").select(
        "lang", col("count").alias("n")
    )
    columns = "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    return lookup_join(scored, word_totals, "lang").select(*columns)


def _as_decimal(name: str) -> Column:
    return col(name).cast("decimal(20, 0)")
