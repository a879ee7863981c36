"""Test secret scanning against a Python full-scan reference, and the soundness of trigram queries."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import make_df, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillsweep.llm import corpus, queries
from tillsweep.llm.secret_scan import BASE_RULES, RULES, SecretRule, find_secrets
from tillsweep.llm.trigrams import (
    MATCH_ALL,
    build_index,
    regex_to_trigram_query,
    search_index,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_base_spans(text: str | None) -> list[tuple[int, int, str]]:
    text = text or ""
    spans = [
        (*m.span(), "assign")
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) > 7
    ]
    spans += [
        (*m.span(), "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) > 15
    ]
    spans += [
        (*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) > 31
    ]
    return sorted(spans, key=lambda span: span[0])


def matches_query(text: str, query) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, term) for term in query.terms
    )


def test_query_matches_python_reference(spark, sample_data):
    expected = []
    for row in read_parquet_rows(sample_data / "sf0.01", "documents"):
        spans = reference_base_spans(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = (serialized_spans.count(kind) for kind in ("assign", "access", "hex"))
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, serialized_spans))
    assert collect_rows(
        queries.leaked_secrets(spark, str(sample_data / "sf0.01"))
    ) == sorted(expected)


@pytest.mark.parametrize("way", ["own index", "stored index", "no broadcast"])
def test_spans_match_reference_on_edge_case_fuzzed_and_long_texts(
    spark, monkeypatch, way
):
    # Fake credentials, both complete and partial.
    parts = "token ToKeN api_key APIKEY paſſwd toKen secret = : ' \" 😀 AKIA ABCDEF 0123abcd".split()
    parts += [" ", "\n", "deadbeef" * 2]
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "f" * 500_000, "é passwd: abcdefgh;" * 20_000]
    texts += ["".join(rng.choices(parts, k=30)) for _ in range(400)]
    docs = with_conflicting_columns(documents(spark, texts))
    if way == "no broadcast":
        monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    index = build_index(docs) if way == "stored index" else None
    actual = collect_rows(find_secrets(docs, BASE_RULES, index), "doc_id", "spans")
    assert actual == [(i, reference_base_spans(text)) for i, text in enumerate(texts)]


def test_known_formats_are_detected_and_redacted(spark):
    # Fake credentials in each format.
    secrets = {
        "pem": "-----BEGIN EC PRIVATE KEY-----\nTWFkZSB1cA==\n-----END EC PRIVATE KEY-----",
        "jwt": ".".join(["eyJ" + "x" * 12] * 3),
        "bearer": "Authorization: Bearer " + "x" * 20,
        "login": "://nobody:madeup@",
        "github": "ghp_" + "x" * 36,
        "google": "AIza" + "x" * 35,
        "slack": "xoxb-" + "x" * 12,
        "stripe": "sk_live_" + "x" * 20,
    }
    result_df = find_secrets(
        documents(spark, [f"😀 {secret} ok" for secret in secrets.values()])
    )
    assert collect_rows(result_df) == [
        (i, [(2, 2 + len(secret), kind)], f"😀 [{kind.upper()}] ok")
        for i, (kind, secret) in enumerate(secrets.items())
    ]


def test_handles_null_negative_and_duplicate_ids(spark):
    # The password is fake.
    ids = [None, -1, -64, 63, 63, 2**63 - 1, -(2**63)]
    rows = [(doc_id, "password=madeup123") for doc_id in ids] + [
        (63, "clean"),
        (5, None),
    ]
    result_df = find_secrets(
        make_df(spark, {"doc_id": "bigint", "text": "string"}, rows)
    )
    assert collect_rows(result_df, "redacted") == [
        (None,),
        *[("[ASSIGN]",)] * len(ids),
        ("clean",),
    ]


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if regex_to_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert regex_to_trigram_query(r"AKIA\w+").trigrams() == {"aki", "kia"}
    assert regex_to_trigram_query("ab(c|d)e").trigrams() == {"abc", "bce", "abd", "bde"}
    assert (
        regex_to_trigram_query("(abc)*|xyz")
        == regex_to_trigram_query(r"abc\p{L}")
        == MATCH_ALL
    )


def test_postings_are_intersected(spark):
    index = build_index(
        documents(spark, ["token", "toke", "oken", "TOKEN", "secret", None])
    )
    result_df = search_index(
        index, [regex_to_trigram_query("token"), regex_to_trigram_query("token|secret")]
    )
    assert collect_by_key(result_df, "block")[0].bitmaps == [0b01001, 0b11001]


REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "bca", "[ab]", "[a-c]", "[^a]", ".", r"\b", "(?=a)", "é"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{4,5}"])
        ),
    ),
    max_leaves=7,
)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    REGEX_STRATEGY,
    st.lists(st.sampled_from(["a", "B", "c", "abc", "bca", "é", " "]), max_size=8),
)
def test_trigram_query_has_no_false_negatives(pattern, parts):
    for match in re.finditer(pattern, "".join(parts)):
        assert matches_query(match[0], regex_to_trigram_query(pattern))


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def test_java_specific_regex_syntax_has_no_false_negatives(spark):
    # Fake credentials.
    examples = {
        r"[a-c[x]]_key": "x_key",
        r"id[a-z&&[^b]]=9": "idc=9",
        r"pin\v42": "pin\n42",
        r"\0101KEY": "AKEY",
        r"(pw)\101": "pwpw01",
        r"otp\b{g}7": "otp7",
    }
    rules = [SecretRule(f"rule{i}", pattern) for i, pattern in enumerate(examples)]
    texts = list(examples.values())
    actual = collect_rows(
        find_secrets(documents(spark, texts), rules), "doc_id", "spans"
    )
    assert actual == [(i, [(0, len(text), f"rule{i}")]) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    "pattern", [r"key[a][b]", r"key[\[\]]", r"\[key[ab]", r"key\\v"]
)
def test_escapes_and_adjacent_character_classes_still_use_index(pattern):
    assert "key" in regex_to_trigram_query(pattern).trigrams()
