"""Hard negative mining: find rows with a different label that score close to a positive.

Positives and negatives are both top-k rows within a score window. Each window is searched with a
threshold join, starting near its upper bound. Only windows with fewer than k matches are retried
with a lower threshold. The last threshold is the window's lower bound, so the result is exact.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    sqrt,
    struct,
)

from tillsweep.llm.threshold_join import MAX_NORM, best_in_windows
from tillsweep.llm.vectors import deduplicate_vectors, quantize_embeddings
from tillsweep.sources.scratch import materialize_and_clean_up, materialize_with_metrics


@dataclass(frozen=True)
class Mining:
    """Settings for hard negative mining.

    A negative must score between `least_percent` and `most_percent` of its positive's score,
    inclusive. Higher-scoring rows are excluded as likely mislabelled. `lowering` lists the
    thresholds to try, as fractions of a window's upper bound. Like `block_anchors`, it affects
    performance only.
    """

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: float = 256
    lowering: tuple[float, ...] = (0.75, 0.25)
    block_anchors: int | None = None

    def __post_init__(self):
        if min(self.positives, self.negatives) < 1:
            raise ValueError("at least one positive and one negative must be wanted")
        if not 0 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError("the percentages must rise within 0 to 100")


def mine_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: Mining = Mining()
) -> DataFrame:
    """Return the hard negatives of each anchor-positive pair, ranked by descending score.

    Output columns: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Only `vec_id`, `embedding` and the integer `label` are read, and `is_anchor` may reference the
    id and the label. Scores are inner products of the vectors from `quantize_embeddings`, whose
    input rules apply. Rows with a null label are also excluded.

    An anchor's positives are the top-scoring other rows with the same label. Ties are broken by
    the smaller vec_id. If too few rows qualify, all of them are returned, so a positive with no
    negatives, such as one that scores below zero, produces no output row.

    Shorter and empty vectors are zero-padded. Rows are deduplicated by vec_id, keeping the greatest
    vector and label. A norm of 2 ** 31 or more fails the job, since scores could overflow 64 bits.
    """
    return materialize_and_clean_up(
        lambda: _mine_negatives(embeddings, is_anchor, mining)
    )


def _mine_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: Mining
) -> DataFrame:
    labelled = embeddings.select("vec_id", "embedding", col("label").cast("bigint"))
    vectors = quantize_embeddings(
        labelled.where(isnotnull("label")), mining.scale, ["label"]
    )
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    rows, metrics = materialize_with_metrics(
        deduplicate_vectors(vectors, "label").withColumn("norm", norm),
        largest=F.max("norm"),
    )
    largest_norm = metrics["largest"] or 0.0
    if largest_norm >= MAX_NORM:
        raise ValueError(
            f"a vector has norm {largest_norm:g}, so its scores might not fit 64 bits"
        )

    score_bound = ceil(col("norm") * largest_norm * (1 + 1e-9))
    full_range = {
        "window_id": lit(0).cast("bigint"),
        "floor": -score_bound,
        "ceiling": score_bound,
    }
    anchors = rows.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")
    positives = _top_k_per_window(
        rows, anchors.withColumns(full_range), mining.positives, True, mining
    )

    score = col("score")
    windows = positives.select(
        *("anchor_id", "vector", "label", col("vec_id").alias("window_id")),
        score.alias("positive_score"),
        (-_percent_of(-score, mining.least_percent)).alias("floor"),
        _percent_of(score, mining.most_percent).alias("ceiling"),
    )
    return _top_k_per_window(
        rows, windows.where("floor <= ceiling"), mining.negatives, False, mining
    ).select(
        *("anchor_id", col("window_id").alias("positive_id"), "rank"),
        *(
            col("vec_id").alias("negative_id"),
            "positive_score",
            score.alias("negative_score"),
        ),
    )


def _top_k_per_window(
    rows: DataFrame, windows: DataFrame, count: int, same_label: bool, mining: Mining
) -> DataFrame:
    """Return each window's columns with the (rank, vec_id, score) of its top `count` rows."""
    columns = windows.columns
    join_keys = ["anchor_id", "window_id"]
    results = []
    is_full = coalesce(array_size("hits"), lit(0)) == count
    is_done = is_full | (col("threshold") == col("floor"))
    thresholds = (
        greatest("floor", floor(col("ceiling") * fraction))
        for fraction in mining.lowering
    )
    for threshold in (*thresholds, col("floor")):
        queries = windows.withColumn("threshold", threshold)
        top_k = best_in_windows(
            rows.drop("norm"), queries, count, same_label, mining.block_anchors
        )
        hits = collect_list(struct("rank", "vec_id", "score")).alias("hits")
        joined, metrics = materialize_with_metrics(
            queries.join(top_k.groupBy(join_keys).agg(hits), join_keys, "left"),
            unfilled=count_if(~is_done),
        )
        results.append(joined.where(is_done).select(*columns, inline("hits")))
        if not metrics["unfilled"]:
            break
        windows = joined.where(~is_done).select(*columns)
    return reduce(lambda a, b: a.union(b), results)


def _percent_of(score: Column, percent: int) -> Column:
    """Return `percent` percent of `score`, rounded down using exact decimal arithmetic."""
    return floor(score.cast("decimal(20, 0)") * percent / 100).cast("bigint")
