"""Test phrase counting and ranking against a brute-force reference. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_matches_sql, make_df, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tillsweep.llm import phrase_counts, queries
from tillsweep.llm.collocations import mine_collocations, rank_phrases
from tillsweep.llm.phrase_counts import Counting, count_frequent_phrases
from tillsweep.sources.scratch import materialize

PHRASES_SCHEMA = {"lang": "string", "phrase": "string", "count": "bigint"}


def make_documents_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, {"lang": "string", "text": "string"}, rows)
    )


def reference_phrase_counts(rows, config: Counting) -> dict:
    counts = Counter()
    for lang, text in rows:
        lang, lowered = "und" if lang is None else lang, (
            text or ""
        ).encode().lower().decode()
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ""] += len(words)
            for n in range(1, config.longest + 1):
                counts.update(
                    (lang, " ".join(words[i : i + n]))
                    for i in range(len(words) - n + 1)
                )
    return {key: count for key, count in counts.items() if count >= config.min_count}


def reference_phrase_ranking(counts: dict, top: int) -> list[tuple]:
    ranked = []
    for lang in {lang for lang, _ in counts}:
        freq, scored = {
            phrase: n for (code, phrase), n in counts.items() if code == lang
        }, []
        for phrase, count in freq.items():
            superphrase_counts = (
                n for p, n in freq.items() if p != phrase and f" {phrase} " in f" {p} "
            )
            splits = [
                (phrase[:i], phrase[i + 1 :]) for i, c in enumerate(phrase) if c == " "
            ]
            if splits and 100 * max(superphrase_counts, default=0) < 80 * count:
                candidates = [
                    (2_000_000 * count // (freq[x] + freq[y]), freq[x], freq[y])
                    for x, y in splits
                ]
                score, left, right = min(candidates, key=lambda candidate: candidate[0])
                scored.append((phrase, count, left, right, freq[""], score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return sorted(ranked)


def random_documents() -> list[tuple]:
    rng = random.Random(1)
    terms = [
        *"a A b c d É é 😀 \ufffd x\xa0y \0".split(" "),
        "New York",
        "of the people",
    ]
    separators = [*" " * 30, "\t", "  ", *".,;:!?\n\v\f\r"]
    texts = [
        "".join(rng.choice(terms) + rng.choice(separators) for _ in range(n))
        for n in range(90)
    ]
    rows = [
        (rng.choice(["en", "en", "de", "und", None, ""]), text)
        for text in texts + EDGE_CASE_TEXTS
    ]
    return (
        rows + rows[40:45] * 3 + [("fr", "no no no no no no no no"), ("es", "uno dos")]
    )


def test_query_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    assert_matches_sql(
        queries.collocations(spark, str(data_dir)), data_dir, "collocations"
    )


@pytest.mark.parametrize(
    ("counting", "page_bits"),
    [
        (Counting(4, n_shards=2, block_bytes=500), 17),
        (Counting(3, 5, 1, bitmap_pages=3), 8),
    ],
    ids=["roomy", "crowded"],
)
def test_edge_cases_and_duplicates_match_reference_at_any_bitmap_load(
    spark, monkeypatch, counting, page_bits
):
    monkeypatch.setattr(phrase_counts, "_PAGE_BITS", page_bits)
    monkeypatch.setattr(phrase_counts, "_PAGE", 1 << page_bits)
    actual = count_frequent_phrases(
        make_documents_df(spark, random_documents()), counting
    )
    expected = reference_phrase_counts(random_documents(), counting)
    assert {
        (lang, phrase): count for lang, phrase, count in collect_rows(actual)
    } == expected
    assert collect_rows(rank_phrases(actual, top=25)) == reference_phrase_ranking(
        expected, top=25
    )


def test_handles_long_text_and_min_count_above_counter_limit(spark):
    rows = [
        ("en", f"{random_text(random.Random(2), 150_000)} {'ha ' * 70_000}"),
        ("en", "a b." * 299),
    ]
    config = Counting(300, n_shards=1, block_bytes=1000)
    actual = collect_rows(
        count_frequent_phrases(make_documents_df(spark, rows), config)
    )
    assert {
        (lang, phrase): count for lang, phrase, count in actual
    } == reference_phrase_counts(rows, config)


def test_interleaves_phrase_lengths_and_counts_each_phrase_for_one_cycle(
    spark, monkeypatch
):
    scan_totals = []
    count_in_cycles = phrase_counts._count_in_cycles

    class TableSpy:
        def __init__(self, table):
            self.table = table

        def __getattr__(self, name):
            return getattr(self.table, name)

        def add(self, counters, tallies):
            tallies = materialize(tallies)
            packed = b"".join(row.tallies for row in tallies.collect())
            scan_totals.append(int((np.frombuffer(packed, "<u4") & 255).sum()))
            return self.table.add(counters, tallies)

    monkeypatch.setattr(
        phrase_counts,
        "_count_in_cycles",
        lambda b, t, n: count_in_cycles(b, TableSpy(t), n),
    )
    rows = [("en", f"one two three four rare{n}") for n in range(60)]
    actual = count_frequent_phrases(
        make_documents_df(spark, rows), Counting(5, n_shards=3)
    )
    assert actual.count() == 1 + 4 + 3 + 2 + 1
    # Four passes, one per length, would take 12 scans. Phrases containing a rare word are pruned.
    assert len(scan_totals) == 7 and scan_totals[-1] == 0
    assert sum(scan_totals) == 60 * (5 + 3 + 2 + 1)


def test_scores_are_exact_beyond_64_bits_and_use_first_lowest_scoring_split(spark):
    large_count = 2**62 + 1
    counts = {"": 2**63 - 1, "a": large_count + 2, "b": large_count, "a b": large_count}
    counts |= {
        "x": 9_000_001,
        "y": 100,
        "z": 9_000_002,
        "x y": 50,
        "y z": 51,
        "x y z": 40,
    }
    actual = rank_phrases(
        make_df(spark, PHRASES_SCHEMA, [("en", *item) for item in counts.items()])
    )
    assert collect_rows(actual, "rank", "phrase", "l", "r", "score") == [
        (1, "a b", large_count + 2, large_count, 999_999),
        (2, "y z", 100, 9_000_002, 11),
        (3, "x y z", 9_000_001, 51, 8),
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " . ")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert (
        mine_collocations(
            make_documents_df(spark, rows), Counting(n_shards=1)
        ).collect()
        == []
    )
