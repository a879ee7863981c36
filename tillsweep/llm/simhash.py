"""Near-duplicate detection with SimHash (Charikar 2002) and multi-index hashing (Norouzi 2012).

Texts are read once, and later stages shuffle only their 64-bit fingerprints. The search runs on
distinct fingerprints, so a group of exact duplicates costs no more than a single document.
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    posexplode_outer,
    when,
    xxhash64,
)

from tillsweep.llm.corpus import broadcast_if_small, first_document_by_text, packed
from tillsweep.llm.expressions import (
    ascii_lower,
    array_literal,
    coalesce_empty,
    split_words,
)
from tillsweep.operators.components import find_connected_components
from tillsweep.operators.joins import lookup_join
from tillsweep.sources.scratch import materialize

FINGERPRINT_BITS = 64
_BUCKET_KEY = ("segment", "key")


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size in words, maximum Hamming distance for a match, and number of index segments.

    A segment should be about log2(number of documents) bits wide, so two segments are suitable
    for up to tens of billions of documents.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 2

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or not 1 <= self.segments <= FINGERPRINT_BITS
        ):
            raise ValueError(f"no such search: {self}")


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return (doc_id, fingerprint, n_rows), setting the bits set in over half the shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    `shingle_words` forms a single shingle; a null text or one without words has fingerprint zero.
    The `n_rows` rows that share a doc_id (including null) pool their shingles as one document.
    """
    word_fields = [f"word_{i}" for i in range(shingle_words)]
    num_shingles = greatest(F.size("words") - shingle_words + 1, lit(1))
    shifted_words = (
        F.slice("words", i + 1, num_shingles).alias(field)
        for i, field in enumerate(word_fields)
    )
    shingle = concat_ws(" ", *(f"shingle.{field}" for field in word_fields))
    hashes = (
        documents.select(
            "doc_id", split_words(ascii_lower(coalesce_empty("text"))).alias("words")
        )
        .select(
            "doc_id",
            posexplode_outer(arrays_zip(*shifted_words)).alias("position", "shingle"),
        )
        .withColumn("hash", when(col("position") >= 0, xxhash64(shingle)).otherwise(0))
    )
    # Each 64-bit sum packs the counters for two bit positions, one in each 32-bit half.
    bit_sums = (
        expr(f"sum(hash >> {i} & {1 << 32 | 1}) AS ones_{i}") for i in range(32)
    )
    majority_sql = " | ".join(
        f"IF(2 * (ones_{bit % 32} >> {bit // 32 * 32} & {2**32 - 1}) > n, 1L << {bit}, 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    row_count = expr("count_if(coalesce(position, 0) = 0) AS n_rows")
    bit_counts = hashes.groupBy("doc_id").agg(
        count("*").alias("n"), row_count, *bit_sums
    )
    return bit_counts.select(
        "doc_id", expr(majority_sql).alias("fingerprint"), "n_rows"
    )


def find_hamming_pairs(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return all pairs (a, b) of distinct fingerprints within `max_distance`; pairs may repeat.

    Matching fingerprints are close in at least one segment, so each fingerprint probes a small
    Hamming ball around each of its segments and checks the full distance to the candidates. If a
    bucket is larger than the Hamming ball over the remaining bits, the points of that ball are
    looked up instead. This bounds the work per fingerprint however skewed the buckets are.
    `fingerprints` must have one row per `fingerprint` value and is read several times.
    """
    segment_radii = _segment_radii(config)
    segment_masks = array_literal(
        (_signed_bitmask(bits) for bits in segment_radii), "bigint"
    )
    flip_masks = array_literal(
        (
            {"segment": _signed_bitmask(bits), "flip": flip}
            for bits, radius in segment_radii.items()
            for flip in _hamming_ball_masks(bits, radius)
        ),
        "struct<segment: bigint, flip: bigint>",
    )
    index = fingerprints.select(
        col("fingerprint").alias("b"), explode(segment_masks).alias("segment")
    )
    index = index.withColumn("key", expr("b & segment"))
    # Matches are symmetric, so only one direction is probed.
    probes = (
        fingerprints.select(col("fingerprint").alias("a"), inline(flip_masks))
        .where("a ^ flip <= a")
        .withColumn("key", expr("(a ^ flip) & segment"))
    )
    num_remaining_bits = FINGERPRINT_BITS - FINGERPRINT_BITS // config.segments
    ball_size = sum(
        comb(num_remaining_bits, distance)
        for distance in range(config.max_distance + 1)
    )
    bucket_sizes = index.groupBy(*_BUCKET_KEY).count()
    skewed_buckets = materialize(
        bucket_sizes.where(col("count") > ball_size).drop("count")
    )

    match_condition = (
        f"bit_count(a ^ b) <= {config.max_distance} AND (flip != 0 OR b < a)"
    )
    unskewed_index = lookup_join(index, skewed_buckets, _BUCKET_KEY, "left_anti")
    pairs = (
        lookup_join(probes, unskewed_index, _BUCKET_KEY[::-1])
        .where(match_condition)
        .select("a", "b")
    )
    if skewed_buckets.isEmpty():
        return pairs
    skewed_probes = materialize(
        lookup_join(probes, skewed_buckets, _BUCKET_KEY, "left_semi").hint("rebalance")
    )
    existing = fingerprints.select(col("fingerprint").alias("b"))
    for bits, radius in segment_radii.items():
        remaining_bits = [bit for bit in range(FINGERPRINT_BITS) if bit not in bits]
        for num_flips in range(radius + 1):
            ball_masks = array_literal(
                _hamming_ball_masks(remaining_bits, config.max_distance - num_flips),
                "bigint",
            )
            candidates = (
                skewed_probes.where(
                    (col("segment") == _signed_bitmask(bits))
                    & (bit_count("flip") == num_flips)
                )
                .withColumn("rest", explode(ball_masks))
                .withColumn("b", expr("a ^ flip ^ rest"))
                .where(match_condition)
            )
            pairs = pairs.union(
                lookup_join(candidates.select("a", "b"), existing, "b", "left_semi")
            )
    return pairs


def group_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `compute_fingerprints` rows with `component_id`, the smallest connected doc_id.

    Only doc_id and text are read. Texts without words form one group; empty input gives no rows.
    """
    doc_fingerprints = materialize(
        compute_fingerprints(documents, config.shingle_words)
    )
    fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = find_connected_components(
        find_hamming_pairs(fingerprints, config)
    ).toDF("fingerprint", "leader")
    matched = materialize(fingerprints.join(components, "fingerprint"))
    group_ids = matched.groupBy("leader").agg(F.min("first_id").alias("group_id"))
    matched_groups = lookup_join(matched, group_ids, "leader").select(
        "fingerprint", "group_id"
    )
    groups = fingerprints.join(matched_groups, "fingerprint", "left").select(
        "fingerprint", coalesce("group_id", "first_id").alias("component_id")
    )
    return lookup_join(doc_fingerprints, groups, "fingerprint")


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate group, with all its columns.

    Ties between rows with that doc_id are broken by text, then by the row's JSON representation.
    Rows with a null doc_id cannot be identified as duplicates and are always kept.
    """
    groups = group_near_duplicates(documents.where(col("doc_id").isNotNull()), config)
    flagged_ids = groups.select(
        "doc_id", "n_rows", expr("doc_id = component_id AS is_first")
    )
    flagged_ids = broadcast_if_small(
        flagged_ids.where("NOT is_first OR n_rows > 1").drop("n_rows")
    )
    packed_docs = packed(documents)
    deduplicated = lookup_join(packed_docs, flagged_ids, "doc_id", "left_anti")
    if not (repeated_ids := flagged_ids.where("is_first")).isEmpty():
        repeated_docs = lookup_join(packed_docs, repeated_ids, "doc_id", "left_semi")
        deduplicated = deduplicated.union(
            repeated_docs.groupBy("doc_id").agg(first_document_by_text())
        )
    return deduplicated.select("document.*")


def _segment_radii(config: SimHashConfig) -> dict[range, int]:
    """Map the bit range of each segment that must be searched to its search radius.

    A pair that exceeds the radius in every segment differs in at least `max_distance` + 1 bits.
    """
    radius, remainder = divmod(config.max_distance, config.segments)
    bounds = [
        FINGERPRINT_BITS * i // config.segments for i in range(config.segments + 1)
    ]
    radii = {
        range(bounds[i], bounds[i + 1]): radius - (i > remainder)
        for i in range(config.segments)
    }
    return {bits: radius for bits, radius in radii.items() if radius >= 0}


def _hamming_ball_masks(bits, radius: int) -> list[int]:
    return [
        _signed_bitmask(subset)
        for size in range(radius + 1)
        for subset in combinations(bits, size)
    ]


def _signed_bitmask(bits) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
