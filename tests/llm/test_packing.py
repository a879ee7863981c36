"""Test sequence packing against the reference tokenizer, exhaustive search and naive best fit."""

import os
import random
import string
import struct
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, groupby
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, nullif
from tokenizers import Tokenizer

from tests.helpers import make_df, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillsweep.llm import queries, tokens
from tillsweep.llm.__main__ import main
from tillsweep.llm.bins import (
    best_fit_decreasing,
    find_dominant_set,
    bin_count_lower_bound,
    fix_dominant_bins,
)
from tillsweep.llm.packing import (
    assemble_sequences,
    audit_packing,
    chunk_documents,
    pack,
)
from tillsweep.llm.tokens import DEFAULT_TOKENIZER_FILE, Encoder

CAPACITY = 20


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")


def encode_to_bytes(text: str | None, name: str = DEFAULT_TOKENIZER_FILE) -> bytes:
    ids = tokenizer(name).encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


def length_histogram(items: list[int]) -> np.ndarray:
    return np.bincount(np.array(items, int), minlength=CAPACITY + 1)


def expand_bins(bins) -> list[list[int]]:
    return [
        [n for n, k in runs for _ in range(k)]
        for runs, count in bins
        for _ in range(count)
    ]


@cache
def fewest_bins(items: tuple[int, ...], loads: tuple[int, ...] = ()) -> int:
    if not items:
        return len(loads)
    choices = {
        tuple(sorted([*loads[:i], load + items[0], *loads[i + 1 :]]))
        for i, load in enumerate([*loads, 0])
        if load + items[0] <= CAPACITY
    }
    return min(fewest_bins(items[1:], choice) for choice in choices)


def assert_contiguous(packed_df, capacity: int) -> int:
    rows = collect_rows(packed_df, "sequence_id", "offset", "length")
    index = -1
    for index, (sequence_id, chunks) in enumerate(groupby(rows, lambda row: row[0])):
        _, offsets, lengths = zip(*chunks)
        assert sequence_id == index and sum(lengths) <= capacity
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
    return index + 1


def test_query_packs_all_tokens_with_little_padding(spark, sample_data):
    packed_df = queries.packed_pieces(spark, str(sample_data / "sf0.01"))
    expected = []
    for row in read_parquet_rows(sample_data / "sf0.01", "documents"):
        ids = encode_to_bytes(row["text"]) + bytes(4)
        for chunk_index, start in enumerate(range(0, len(ids), 4 * 2048)):
            chunk = ids[start : start + 4 * 2048]
            expected.append(
                (
                    row["doc_id"],
                    chunk_index,
                    start // 4,
                    len(chunk) // 4,
                    zlib.crc32(chunk),
                )
            )
    assert collect_rows(packed_df, *packed_df.columns[:5]) == sorted(expected)
    assert [dtype for _, dtype in packed_df.dtypes[:7]] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    assert (
        assert_contiguous(packed_df, 2048)
        <= 1.005 * sum(row[3] for row in expected) / 2048 + 1
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_on_random_texts(spark, name):
    rng = random.Random(1)
    fragments = [
        *"aBsΣßİé\u0301\u212a1.,!'( \t\n\x1c\x85\xa0😀",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=30)) for _ in range(2000)
    ]
    encoder = Encoder.load(f"{os.environ['TOKENIZER_DIR']}/{name}")
    actual = collect_rows(
        documents(spark, texts).coalesce(1), "doc_id", encoder.ids(col("text"))
    )
    assert actual == [(i, encode_to_bytes(text, name)) for i, text in enumerate(texts)]


def test_accented_and_punctuated_words_are_tokenized_once_and_skip_normalization():
    tokenizer_spy = Mock(wraps=tokenizer(DEFAULT_TOKENIZER_FILE))
    word_cache = tokens._WordTokenCache(tokenizer_spy)
    stems = ["café", "straße", "слово", "plain"]
    suffixes = [",", "$$$", ")."]
    text = (
        " ".join(stem + suffix for stem in stems for suffix in ["", *suffixes])
        + " Café, PLAIN$$$"
    )
    for _ in range(2):
        assert word_cache.encode_words(pa.array([text])).to_pylist() == [
            encode_to_bytes(text)
        ]
    encoded_texts = [call.args[0] for call in tokenizer_spy.encode.call_args_list]
    assert sorted(filter(None, encoded_texts)) == sorted(suffixes)
    assert tokenizer_spy.model.tokenize.call_count == len(stems)


def test_unicode_letters_and_marks_match_reference_tokenizer():
    rng = random.Random(3)
    characters = [*map(chr, range(0x3100))]
    texts = [
        f"{c} a{c} {c}S{c}{c} {c}{rng.choice(string.punctuation)}" for c in characters
    ]
    texts += [
        "".join(rng.choices(characters[start : start + 128], k=4))
        for start in range(0x3000)
    ]
    texts += [f"é{a}{b}" for a in string.punctuation for b in string.punctuation]
    texts += [
        "\u1100\u1161\u11a8",
        "ΟΔΟΣ.",
        "<|ENDOFTEXT|>",
        "é<|endoftext|>",
        "a=\u0338",
    ]
    actual = tokens._WordTokenCache(tokenizer(DEFAULT_TOKENIZER_FILE)).encode_words(
        pa.array(texts)
    )
    assert actual.to_pylist() == [encode_to_bytes(text) for text in texts]


def test_word_cache_persists_across_tasks_with_bounded_size(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 2000)
    rng = random.Random(4)
    encode = tokens._get_encode_fn(Encoder.load().definition)
    for text in (random_text(rng, 50) for _ in range(100)):
        assert encode(pa.array([text])).to_pylist() == [encode_to_bytes(text)]
    word_cache = tokens._get_encode_fn(Encoder.load().definition).__self__
    assert word_cache is encode.__self__
    assert 1000 < word_cache.words.nbytes + word_cache.ids.nbytes < 4000


def test_added_token_is_not_split_at_punctuation():
    extended_tokenizer = Tokenizer.from_str(Encoder.load().definition)
    extended_tokenizer.add_tokens(["c++"])
    actual = tokens._get_encode_fn(extended_tokenizer.to_str())(pa.array(["c++"]))
    assert actual.to_pylist() == [
        struct.pack("<I", extended_tokenizer.token_to_id("c++"))
    ]


def test_packing_round_trips_edge_case_long_and_duplicate_documents(spark, slicing):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 20_000),
        *(random_text(rng, n % 23) for n in range(150)),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    docs = docs.union(docs).withColumn("doc_id", nullif("doc_id", lit(3))).coalesce(2)
    chunks_df = chunk_documents(docs, Encoder.load(), 64, end_id=7)
    assert get_executed_plan(chunks_df).count("ArrowEvalPython") == 1
    packed_df = pack(
        chunks_df.withColumns(dict.fromkeys(["offset", "rank", "size"], lit("mine"))),
        64,
    )
    assert_contiguous(packed_df, 64)

    sequences = dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    actual = Counter(
        (
            row.doc_id,
            row.start,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in packed_df.where("rank = 'mine' AND size = 'mine'").collect()
    )
    assert actual == {
        (None if i == 3 else i, start // 4, ids[start : start + 256]): 2
        for i, ids in enumerate(encode_to_bytes(text) + b"\7\0\0\0" for text in texts)
        for start in range(0, len(ids), 256)
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        assemble_sequences(
            pack(chunk_documents(documents(spark, []), Encoder.load()))
        ).collect()
        == []
    )


def test_raises_on_invalid_chunk_length(spark):
    schema = {"doc_id": "bigint", "piece": "int", "length": "bigint"}
    with pytest.raises(ValueError, match="3 pieces"):
        pack(make_df(spark, schema, [(1, 0, length) for length in (None, 0, 8, 9)]), 8)


@pytest.mark.parametrize(
    ("items", "dominant"),
    [
        ([15, 6], [15]),
        ([12, 8, 1, 1, 1], [12, 8]),
        ([10, 9, 4, 4], [10, 9]),
        ([9, 7, 4, 4, 5], [9, 7, 4]),
        ([10, 8, 5, 5], []),
        ([10, 9, 3, 3, 4], []),
    ],
)
def test_dominant_set_matches_known_cases(items, dominant):
    assert find_dominant_set(length_histogram(items), items[0]) == dominant


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(4, 11), max_size=10))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_bins, remaining_counts = fix_dominant_bins(length_histogram(items))
    remaining_items = np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    assert sorted(sum(expand_bins(fixed_bins), remaining_items)) == sorted(items)
    assert all(sum(bin_items) <= CAPACITY for bin_items in expand_bins(fixed_bins))
    assert len(expand_bins(fixed_bins)) + fewest_bins(
        tuple(remaining_items)
    ) == fewest_bins(tuple(sorted(items)))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=200))
def test_batched_best_fit_matches_naive_best_fit(items):
    loads = [0] * len(items)
    for item in sorted(items, reverse=True):
        loads[
            loads.index(max(load for load in loads if load + item <= CAPACITY))
        ] += item
    bins = expand_bins(best_fit_decreasing(length_histogram(items)))
    assert sorted(map(sum, bins)) == sorted(filter(None, loads))
    assert sorted(sum(bins, [])) == sorted(items)


def test_trillion_chunks_pack_into_few_bin_patterns():
    counts = (10**9 * np.exp(-np.arange(2049) / 900)).astype(np.int64) * (
        np.arange(2049) > 0
    )
    fixed_bins, remaining_counts = fix_dominant_bins(counts)
    bins = fixed_bins + best_fit_decreasing(remaining_counts)
    assert len(bins) < 4 * 2048
    assert sum(count for _, count in bins) < 1.001 * (counts @ np.arange(2049)) / 2048


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(4, 11), max_size=10))
def test_lower_bound_is_between_volume_bound_and_optimum(items):
    bound = bin_count_lower_bound(length_histogram(items))
    assert sum(items) / CAPACITY <= bound <= fewest_bins(tuple(sorted(items)))


def test_lower_bound_accounts_for_unusable_capacity():
    # A 7 cannot share a bin with a 14, although 152 tokens would fit in eight bins by volume.
    assert bin_count_lower_bound(length_histogram([14] * 8 + [7] * 5 + [1] * 5)) == 10


def test_audit_counts_gaps_overlaps_overflows_and_duplicates(spark, slicing):
    schema = dict.fromkeys(["sequence_id", "offset", "length", "count"], "bigint")
    valid = [(0, 0, 5), (0, 5, 3)]
    gap = [(1, 0, 2), (1, 3, 2)]
    overlap = [(2, 0, 4), (2, 3, 4)]
    overflow = [(3, 0, 6), (3, 6, 3)]
    duplicates = [(4, 0, 1)] * 2
    null_positions = [(None, 0, 1), (5, None, 4)]
    packed_df = make_df(
        spark, schema, valid + gap + overlap + overflow + duplicates + null_positions
    )
    assert collect_rows(audit_packing(packed_df, 8)) == [(12, 6, 36, 6, 5, 0.75)]
    assert collect_rows(audit_packing(make_df(spark, schema, []), 8)) == [
        (0, 0, 0, 0, 0, None)
    ]


def test_audit_runs_on_stored_packing_without_source_texts(
    spark, sample_data, tmp_path
):
    packed_path = str(tmp_path / "packed")
    report_path = str(tmp_path / "report")
    main(
        [
            "packed_pieces",
            "--input",
            str(sample_data / "sf0.01"),
            "--output",
            packed_path,
        ],
        spark,
    )
    main(["packing_audit", "--input", packed_path, "--output", report_path], spark)
    (report,) = spark.read.parquet(report_path).collect()
    assert report.n_misplaced == 0
    assert 0 <= report.n_sequences - report.fewest_possible <= 1
