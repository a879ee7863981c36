"""Test quality metrics against a Python reference, and policies and ablations on hand-written rule results."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.helpers import assert_matches_sql, make_df, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    get_executed_plan,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillsweep.llm import queries
from tillsweep.llm.quality import (
    RULES,
    QualityPolicy,
    QualityRule,
    ablate_rules,
    apply_policy,
    evaluate_quality_rules,
)

METRIC_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def reference_metrics(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_query_matches_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    assert_matches_sql(
        queries.quality_verdicts(spark, str(data_dir)), data_dir, "quality_verdicts"
    )


def test_verdicts_agree_with_quality_labels(spark, sample_data):
    verdicts = collect_by_key(
        queries.quality_verdicts(spark, str(sample_data / "sf0.01"))
    )
    labels = read_parquet_rows(sample_data / "sf0.01", "labels")
    high_quality = [verdicts[row["doc_id"]] for row in labels if row["quality"]]
    low_quality = [verdicts[row["doc_id"]] for row in labels if not row["quality"]]
    assert sum(row.kept or row.base_failed for row in high_quality) >= 0.99 * len(
        high_quality
    )
    assert sum(row.kept for row in low_quality) <= 0.1 * len(low_quality)


def test_metrics_match_reference_on_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "😀#\n", "a\r\n", "\n", "<é>\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 5,
        "x " * 6,
        "x " * 200_000,
        random_text(rng, 50_000) * 2,
    ]
    texts += ["".join(rng.choices(parts, [5, 5, 1, 1, 1, 1], k=n)) for n in range(60)]
    docs = with_conflicting_columns(documents(spark, texts))
    expected = [(i, *reference_metrics(text or "")) for i, text in enumerate(texts)]
    assert collect_rows(
        evaluate_quality_rules(docs.union(docs)), "doc_id", *METRIC_COLUMNS
    ) == sorted(expected * 2)


def test_ngram_hash_collisions_do_not_affect_metrics(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda word: length(word).cast("bigint"))
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abc", k=n)) for n in range(60)]
    expected = [(i, *reference_metrics(text)) for i, text in enumerate(texts)]
    assert (
        collect_rows(
            evaluate_quality_rules(documents(spark, texts)), "doc_id", *METRIC_COLUMNS
        )
        == expected
    )


def test_letterless_word_count_splits_on_any_ascii_whitespace(spark):
    texts = ["1 2\t3\v4\f5\r\n6", "1a a1 é 中 𝐀", "😀 1\xa02  --", None]
    quality_df = evaluate_quality_rules(documents(spark, texts))
    assert collect_rows(quality_df, "doc_id", "n_letterless_words") == [
        (0, 6),
        (1, 0),
        (2, 3),
        (3, 0),
    ]


def test_each_rule_sets_its_own_bit(spark):
    # Synthetic low-quality texts, one per rule.
    words = [f"word{letter}" for letter in "abcdefghijklmnopqrst"]
    clean = " ".join(words)
    texts = {
        "too_short": None,
        "repeated_passages": f"{clean} {clean}",
        "symbols": f"{clean}###",
        "repeated_lines": f"menu\nmenu\n{clean}\nmenu\nmenu",
        "word_length": " ".join(word * 4 for word in words),
        "few_letters": " ".join(map(str, range(100, 120))),
        "shouting": clean.upper(),
        "bullets": "\n".join(f"- {word} x{word}" for word in words),
        "ellipses": "...\n".join(words),
        "filler": f"Lorem ipsum {clean}",
    }
    quality_df = evaluate_quality_rules(
        documents(spark, [*(texts[rule.name] for rule in RULES), clean])
    )
    assert [
        bitmask for _, bitmask in collect_rows(quality_df, "doc_id", "failures")
    ] == [
        *(1 << rule.bit for rule in RULES),
        0,
    ]


def test_policies_and_ablations_require_only_rule_results(spark):
    a, b, c = (
        QualityRule(bit, name, "") for bit, name in [(0, "a"), (1, "b"), (40, "c")]
    )
    rows = [(0, 1), (1, 10), (1, 20), (3, 300), (2**40, 4000), (2**40 + 1, 50000)]
    quality_df = make_df(spark, {"failures": "bigint", "n_words": "bigint"}, rows)
    lenient = QualityPolicy(1, (a, b))
    strict = QualityPolicy(2, (a, b, c))
    assert collect_rows(apply_policy(quality_df, lenient).where("kept"), "n_words") == [
        (1,),
        (4000,),
    ]
    assert collect_rows(
        apply_policy(quality_df, strict).where("kept"), "policy_version"
    ) == [(2,)]
    assert collect_rows(ablate_rules(quality_df, [lenient, strict])) == [
        (1, "a", 4, 3, 50030, 0),
        (1, "b", 1, 0, 0, 1),
        (2, "a", 4, 2, 30, 0),
        (2, "b", 1, 0, 0, 1),
        (2, "c", 2, 1, 4000, 0),
    ]


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        evaluate_quality_rules(
            documents(spark, []),
            [QualityRule(3, "a", "true"), QualityRule(3, "b", "true")],
        )


def test_rule_evaluation_uses_no_shuffle_or_python_udf(spark):
    assert not re.search(
        "Exchange|Python",
        get_executed_plan(evaluate_quality_rules(documents(spark, ["a"]))),
    )


def test_empty_input(spark):
    quality_df = evaluate_quality_rules(documents(spark, []))
    assert (
        apply_policy(quality_df).collect() == ablate_rules(quality_df).collect() == []
    )
