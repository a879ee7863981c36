"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

This is the model of Wang and Manning (2012) with a logistic loss. The ratios are computed over all
labeled texts. Only the linear weights are fitted on a sample, of at most `fit_rows` documents.
Features are binary and not length-normalized, so one insult in a long page is not diluted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, log

from tillsweep.llm.batches import slice_by_size
from tillsweep.llm.corpus import broadcast_if_small
from tillsweep.llm.expressions import hash_to_uniform
from tillsweep.llm.logistic import fit_logistic, sigmoid
from tillsweep.operators.joins import lookup_join
from tillsweep.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.3
_HASH_BITS = 22
_BUCKETS = 1 << _HASH_BITS
_SLICE_BYTES = 1 << 17
_ASCII_FOLD = np.array(
    [c if chr(c).isalnum() else ord(" ") for c in range(128)], np.uint32
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Features are n-grams in at least two texts with |ratio| >= `min_ratio`."""

    lengths: tuple[int, ...] = (4, 5, 6)
    smoothing: float = 2.0
    min_ratio: float = 1.0
    fit_rows: int = 20_000
    l1: float = 1.0
    l2: float = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """`weights[i]` is the log-odds contribution of hashed n-gram `features[i]`, ratio included."""

    lengths: tuple[int, ...]
    features: tuple[int, ...]
    weights: tuple[float, ...]
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic. Null or empty texts use only the bias."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_index = _build_feature_index(self.features)
            weights = np.array(self.weights)
            for texts in batches:
                logits = np.full(len(texts), self.bias)
                for rows, ngrams in _extract_hashed_ngrams(
                    texts, self.lengths, feature_index >= 0
                ):
                    logits += np.bincount(
                        rows, weights[feature_index[ngrams]], len(texts)
                    )
                yield pa.array(sigmoid(logits))

        return toxicity(text)


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the texts whose doc_id has `toxic` 0 or 1 in `labels`; nothing else is read.

    Null labels are ignored, and a document with conflicting labels is toxic. Duplicate labels count
    once, but duplicate document rows all count. With no toxic examples, no text reaches the threshold.
    """
    valid_labels = labels.where(col("toxic").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    with scratch_scope():
        texts = documents.select("doc_id", "text")
        labeled_docs = materialize(
            lookup_join(texts, broadcast_if_small(valid_labels), "doc_id")
        )
        features, ratios = _compute_log_count_ratios(labeled_docs, config)
        examples, targets = _sample_training_rows(labeled_docs, features, config)
    # Always include the empty text as a non-toxic example.
    weights, bias = fit_logistic(
        [*examples, []], np.array([*targets, 0]), ratios, l1=config.l1, l2=config.l2
    )
    is_nonzero = weights != 0
    return ToxicityModel(
        config.lengths,
        tuple(features[is_nonzero].tolist()),
        tuple(weights[is_nonzero].tolist()),
        bias,
    )


def filter_toxic_documents(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores below `threshold`, preserving duplicates and all columns."""
    return documents.where(model.score(col("text")) < threshold)


def _compute_log_count_ratios(
    labeled_docs: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted features and their ratios. The hash space bounds the number of features."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _BUCKETS, np.int32)
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            for rows, ngrams in _extract_hashed_ngrams(batch["text"], config.lengths):
                np.add.at(counts, 2 * ngrams + toxic[rows], np.int32(1))
        seen = np.flatnonzero(counts[0::2] | counts[1::2]).astype(np.int32)
        yield pa.record_batch(
            [seen, counts[2 * seen], counts[2 * seen + 1]], ["gram", "q", "p"]
        )

    counts = materialize(
        labeled_docs.select("text", "toxic")
        .mapInArrow(count_ngrams, "gram int, q int, p int")
        .groupBy("gram")
        .agg(F.sum("p").alias("p"), F.sum("q").alias("q"))
    )
    p = col("p")
    q = col("q")
    smoothing = config.smoothing
    total_p, total_q = counts.agg(F.sum(p), F.sum(q)).first()
    if not (total_p and total_q):
        return np.zeros(0, np.intp), np.zeros(0)

    # Smoothing in proportion to the class priors gives an unseen n-gram a ratio of zero.
    def log_lift(count: Column, prior: float) -> Column:
        return log((count / prior + smoothing) / (p + q + smoothing))

    toxic_lift = log_lift(p, total_p / (total_p + total_q))
    clean_lift = log_lift(q, total_q / (total_p + total_q))
    selected_features = (
        counts.withColumn("ratio", toxic_lift - clean_lift)
        .where((F.abs("ratio") >= config.min_ratio) & (p + q > 1))
        .select("gram", "ratio")
        .toArrow()
        .sort_by("gram")
    )
    return selected_features["gram"].to_numpy(), selected_features["ratio"].to_numpy()


def _sample_training_rows(
    labeled_docs: DataFrame, features: np.ndarray, config: TrainingConfig
) -> tuple[list, list]:
    """Return the feature indices and labels of at most `fit_rows` rows, sampled by doc_id hash."""

    @arrow_udf("binary")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_index = _build_feature_index(features)
        for texts in batches:
            packed_features = [b""] * len(texts)
            for rows, ngrams in _extract_hashed_ngrams(
                texts, config.lengths, feature_index >= 0
            ):
                unique_rows, starts = np.unique(rows, return_index=True)
                for row, row_features in zip(
                    unique_rows, np.split(feature_index[ngrams], starts[1:])
                ):
                    packed_features[row] = row_features.tobytes()
            yield pa.array(packed_features, pa.binary())

    # Prefilter to slightly more than `fit_rows` rows, so only those need to be sorted.
    sample = (
        labeled_docs.withColumn("draw", hash_to_uniform("doc_id"))
        .where(col("draw") * labeled_docs.count() < 1.1 * config.fit_rows)
        .select("draw", extract_features("text").alias("held"), "toxic")
        .orderBy("draw", "held")
        .take(config.fit_rows)
    )
    return [np.frombuffer(row.held, np.int32) for row in sample], [
        row.toxic for row in sample
    ]


def _build_feature_index(features) -> np.ndarray:
    """Map each hash bucket to its index in `features`, or to -1 if it is not a feature."""
    feature_index = np.full(_BUCKETS, -1, np.int32)
    feature_index[np.array(features, np.intp)] = np.arange(len(features))
    return feature_index


def _extract_hashed_ngrams(
    texts: pa.Array, lengths: tuple[int, ...], feature_mask: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct (row, hashed n-gram) pairs of the texts, in slices of whole texts.

    Texts are lowercased and padded with a space at each end. ASCII punctuation becomes spaces.
    """
    for batch_slice in slice_by_size(
        texts, _SLICE_BYTES, max_rows=1 << (32 - _HASH_BITS)
    ):
        padded = [
            f" {(text or '').lower()} " for text in texts[batch_slice].to_pylist()
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        row_bits = np.arange(len(padded), dtype=np.uint32) << _HASH_BITS
        row_bits = np.repeat(row_bits, [len(text) for text in padded])
        # Very long texts are hashed in overlapping windows.
        pairs = np.zeros(0, np.uint32)
        stride = 8 * _SLICE_BYTES
        for start in range(0, len(code_points), stride):
            window = slice(start, start + stride + max(lengths))
            window_pairs = _hash_ngram_window(
                code_points[window], row_bits[window], lengths, feature_mask
            )
            pairs = np.sort(np.concatenate([pairs, *window_pairs]))
            pairs = pairs[np.diff(pairs, prepend=~pairs[:1]) != 0]
        pairs = pairs.astype(np.intp)
        yield batch_slice.start + (pairs >> _HASH_BITS), pairs & (_BUCKETS - 1)


def _hash_ngram_window(
    code_points: np.ndarray,
    owners: np.ndarray,
    lengths: tuple[int, ...],
    feature_mask: np.ndarray | None,
) -> Iterator[np.ndarray]:
    """For each length, yield the n-grams that lie within a single text, packed as row and hash.

    `owners` holds the row index of each code point, shifted above the hash bits.
    """
    code_points = np.where(
        code_points < 128, _ASCII_FOLD.take(code_points & 127), code_points
    )
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for length in range(1, max(lengths) + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        if length in lengths:
            ngrams = hashes >> (32 - _HASH_BITS)
            row_bits = owners[: len(hashes)]
            keep = row_bits == owners[length - 1 :]
            if feature_mask is not None:
                keep &= feature_mask.take(ngrams)
            yield (row_bits | ngrams)[keep]
