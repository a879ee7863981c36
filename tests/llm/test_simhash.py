"""Test SimHash fingerprints, near-duplicate pairs and groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.helpers import make_df, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillsweep.llm import queries
from tillsweep.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_hamming_pairs,
    group_near_duplicates,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_duplicate_groups(
    texts: dict[int, str | None],
) -> list[tuple[int, int, int]]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return sorted(
        (doc_id, fingerprints[doc_id], min(components[doc_id])) for doc_id in texts
    )


def assert_links_all_close_pairs(spark, values: set[int], config: SimHashConfig):
    signed_rows = [((value + 2**63) % 2**64 - 2**63,) for value in values]
    edges = find_hamming_pairs(
        make_df(spark, {"fingerprint": "bigint"}, signed_rows), config
    ).toArrow()
    actual = {
        frozenset((a % 2**64, b % 2**64)) for a, b in zip(*edges.to_pydict().values())
    }
    pairs = combinations(values, 2)
    max_distance = config.max_distance
    assert actual == {
        frozenset((a, b)) for a, b in pairs if (a ^ b).bit_count() <= max_distance
    }


def flip_random_bits(
    rng: random.Random, value: int, bits: range, max_flips: int
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips)))


def test_query_matches_brute_force(spark, sample_data):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(sample_data / "sf0.01", "documents")
    }
    expected = [
        (doc_id, f"{bits:016x}", min_id)
        for doc_id, bits, min_id in reference_duplicate_groups(texts)
    ]
    assert (
        collect_rows(queries.near_duplicates(spark, str(sample_data / "sf0.01")))
        == expected
    )


def test_groups_edge_case_texts_and_transitive_near_duplicates(spark):
    rng = random.Random(1)
    words = random_text(rng, 1500).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two  words",
        "É a b",
        "é a b",
        random_text(rng, 100_000),
    ]
    for _ in range(60):
        words[rng.randrange(len(words))] = random_text(rng, 1)
        texts.append(" ".join(words))
    actual = group_near_duplicates(
        with_conflicting_columns(documents(spark, texts))
    ).collect()
    expected = reference_duplicate_groups(dict(enumerate(texts)))
    assert (
        sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual)
        == expected
    )
    assert any(
        (bits ^ expected[min_id][1]).bit_count() > 2 for _, bits, min_id in expected
    )


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 2), (2, 2), (3, 2), (2, 5), (5, 3)]
)
def test_hamming_pairs_match_brute_force(spark, distance, segments):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    values = {
        flip_random_bits(rng, centre, range(64), 4)
        for centre in centres
        for _ in range(50)
    }
    assert_links_all_close_pairs(spark, values, SimHashConfig(3, distance, segments))


def test_finds_all_pairs_in_skewed_buckets(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(64) | 1 << 63
    bit_ranges = range(32), range(32, 64), range(64)
    values = {
        flip_random_bits(rng, centre, bits, 4)
        for bits in bit_ranges
        for _ in range(1200)
    }
    assert sum((value ^ centre) >> 32 == 0 for value in values) > 529
    assert_links_all_close_pairs(spark, values, SimHashConfig())


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a b c d", "A b  c d", None, "", "x y z"])
    )
    null_id_df = docs.where("doc_id = 4").selectExpr(
        "NULL AS doc_id", "* EXCEPT (doc_id)"
    )
    deduplicated_df = drop_near_duplicates(
        docs.union(docs.where("doc_id < 2")).union(null_id_df)
    )
    assert collect_rows(deduplicated_df) == collect_rows(
        docs.where("doc_id IN (0, 2, 4)").union(null_id_df)
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
