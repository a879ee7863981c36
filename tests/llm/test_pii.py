"""Test rule-based PII spans against a Python reference, and weak supervision on held-out sentences.

All names, numbers and addresses here are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    get_executed_plan,
    random_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillsweep.llm import pii, queries
from tillsweep.llm.corpus import read_corpus
from tillsweep.llm.pii import fit_label_model, find_pii, redact_pii, train_pii_model


def extract_digits(value: str) -> list[int]:
    return [int(c) for c in value if c.isdigit()]


def passes_luhn(value: str) -> bool:
    scaled = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(sum(divmod(number, 10)) for number in scaled) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda v: max(map(int, v.split("."))) < 256,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda v: 13 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda v: 9 <= len(extract_digits(v)) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> list[tuple[int, int, str]]:
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def generate_redaction_cases(rng: random.Random, n: int) -> list[tuple[str, str]]:
    """Return ``n`` pairs of input text and expected redacted text."""

    def random_number(length: int) -> int:
        return rng.randrange(2 * 10 ** (length - 1), 6 * 10 ** (length - 1))

    cases = []
    for _ in range(n):
        surname = random_text(rng, 1).title() + "son"
        first_name = rng.choice(["Maria", "John", "Pierre"])
        prefix, value, placeholder = rng.choice(
            [
                ("ask Dr. ", f"{first_name} {surname}", "[PERSON]"),
                ("Dear ", f"{first_name} {surname}", "[PERSON]"),
                (
                    "call ",
                    f"({random_number(3)}) 555-{random_number(4)}",
                    "[TELEPHONE]",
                ),
                (
                    "my ssn is ",
                    f"{random_number(3)}-{random_number(2)}-{random_number(4)}",
                    "[IDENTIFIER]",
                ),
                ("we live at ", f"{random_number(2)} {surname} Street", "[ADDRESS]"),
                ("write to ", f"{surname.lower()} at gmail dot com", "[MAILBOX]"),
                ("see the ", f"{surname} Museum", None),
                ("near ", f"{surname} {surname}", None),
                ("order ", f"{random_number(9)}", None),
                ("tracking ", f"9{random_number(14)}", None),
            ]
        )
        before = f"{random_text(rng, 5)} {prefix}"
        after = f", {random_text(rng, 3)}"
        cases.append((before + value + after, before + (placeholder or value) + after))
    return cases


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(
        documents(
            spark, [text for text, _ in generate_redaction_cases(random.Random(1), 600)]
        )
    )


def test_query_matches_python_reference(spark, sample_data):
    actual = collect_by_key(queries.personal_data(spark, str(sample_data / "sf0.01")))
    for row in read_parquet_rows(sample_data / "sf0.01", "documents"):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}"
            for start, end, kind in reference_pii_spans(row["text"])
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert actual[row["doc_id"]][1:6] == (
            *map(serialized_spans.count, REFERENCE_DETECTORS),
            digest,
        )
        assert actual[row["doc_id"]].spans.startswith(serialized_spans)
        assert (
            re.search("[0-9]{4}|@", row["text"])
            or actual[row["doc_id"]].spans == serialized_spans
        )


def test_rule_based_spans_match_reference_on_edge_case_and_fuzzed_texts(spark, model):
    parts = (
        "a@b.c @ . - + ( ) 😀 x 1 00 255 256 1.2. 4111111111111111 +49 5550100".split()
        + [" "]
    )
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "0000000000255.1.1.1",
        "+1 234 567 890 128",
    ]
    texts += ["".join(rng.choices(parts, k=25)) for _ in range(500)]
    actual = collect_by_key(
        find_pii(with_conflicting_columns(documents(spark, texts)), model)
    )
    for i, text in enumerate(texts):
        assert [
            span for span in actual[i].spans if span.kind in REFERENCE_DETECTORS
        ] == reference_pii_spans(text)


def test_redaction_handles_long_runs_and_many_spans(spark, model):
    long_runs = ["7" * 300_000, "7 " * 200_000, "@" + "x" * 300_000, "Ab" * 100_000]
    texts = [*long_runs, "a@b" + ".c" * 100_000, "é a@b.c" * 20_000]
    redacted = collect_rows(
        redact_pii(documents(spark, texts), model), "doc_id", "text"
    )
    assert [text for _, text in redacted] == [
        *long_runs,
        "[EMAIL]",
        "é [EMAIL]" * 20_000,
    ]


def test_redaction_accuracy_on_held_out_sentences(spark, model):
    texts, expected = zip(*generate_redaction_cases(random.Random(3), 400))
    redacted = collect_by_key(redact_pii(documents(spark, texts), model))
    assert sum(
        redacted[i].text == text for i, text in enumerate(expected)
    ) >= 0.98 * len(texts)


def test_model_detects_adjacent_values_that_fail_rule_validation(spark):
    docs = documents(
        spark, ["at +1 (202) 555-0100 4111111111111111.", "Under the Apache License"]
    )
    assert reference_pii_spans("at +1 (202) 555-0100 4111111111111111.") == []
    assert collect_rows(redact_pii(docs, train_pii_model(docs)), "doc_id", "text") == [
        (0, "at [TELEPHONE] [ACCOUNT]."),
        (1, "Under the Apache License"),
    ]


def test_redaction_keeps_all_rows_and_columns_and_merges_overlaps(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c\ufeff😀 1.2.3.4",
        "+1 234 567 890 128!",
        "1.2.3.4@b.c",
    ]
    expected = [*EDGE_CASE_TEXTS, "[EMAIL]\ufeff😀 [IP]", "[PHONE]!", "[EMAIL]"]
    docs = with_conflicting_columns(documents(spark, texts))
    redacted = redact_pii(docs.union(docs), model)
    assert collect_rows(redacted.drop("text")) == collect_rows(
        docs.union(docs).drop("text")
    )
    assert [text for _, text in collect_rows(redacted, "doc_id", "text")][
        ::2
    ] == expected
    assert not re.search("Exchange|Python", get_executed_plan(redacted))


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.92, 0.8, 0.62])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((50_000, 3)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    estimate = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert [estimate.share, *estimate.accuracies] == pytest.approx(
        [0.3, *accuracies], abs=0.015
    )


def test_empty_input(spark):
    empty_model = train_pii_model(documents(spark, []))
    assert find_pii(documents(spark, []), empty_model).collect() == []
    result_df = find_pii(documents(spark, ["Dr. Maria Smith a@b.c"]), empty_model)
    assert collect_rows(result_df, "spans") == [([(16, 21, "email")],)]


def test_context_window_is_limited_by_words_not_characters(spark, model):
    prefixes = [
        "call ",
        "call" + " " * 45,
        f"Call{'.' * 5000} {'x' * 90}\n",
        "call ba co de ",
    ]
    docs = documents(spark, [f"{prefix}415.555.2671" for prefix in prefixes])
    votes = collect_rows(docs, "doc_id", pii._find_candidates(col("text"))["votes"])
    assert [doc_votes for _, doc_votes in votes] == [[[0, 0, 1]]] * 3 + [[[0, 0, 0]]]
    assert (
        len(
            {
                len(row.spans)
                for row in find_pii(docs.where("doc_id < 3"), model).collect()
            }
        )
        == 1
    )


def test_model_generalizes_to_pii_types_absent_from_training_data(spark, sample_data):
    trained_model = train_pii_model(
        read_corpus(spark, str(sample_data / "sf0.1"), "documents")
    )
    cases = {
        "my ssn is 123-45-6789": "my ssn is [IDENTIFIER]",
        "I live at 12 Baker Street": "I live at [ADDRESS]",
        "Dear John Smith": "Dear [PERSON]",
        "My name is Priya Raman": "My name is [PERSON]",
        "Je m'appelle Ines Okafor": "Je m'appelle [PERSON]",
    }
    clean_texts = (
        "Under the Apache License",
        "near Kalo Miro",
        "order 123456789",
        "its name is Big Rock",
    )
    cases |= dict(zip(clean_texts, clean_texts))
    redacted = collect_rows(
        redact_pii(documents(spark, cases), trained_model), "doc_id", "text"
    )
    assert [text for _, text in redacted] == list(cases.values())


def test_model_adds_outermost_candidates_with_positive_log_odds(spark, model):
    rng = random.Random(4)
    parts = [text for text, _ in generate_redaction_cases(rng, 60)] + [
        "+1 (202) 555-0100",
        "4111111111111111",
    ]
    texts = [" ".join(rng.choices(parts, k=6)) for _ in range(80)]
    text = col("text")
    result_df = documents(spark, texts).select(
        text, pii._find_candidates(text), model.spans(text)
    )
    for text, candidates, spans in result_df.collect():
        rule_spans = reference_pii_spans(text)
        log_odds_by_span = {
            c[:3]: model.bias + sum(model.weights[i] for i in c.features)
            for c in candidates
        }
        accepted = [span for span, log_odds in log_odds_by_span.items() if log_odds > 0]
        outermost = [
            span
            for span in accepted
            if not any(
                other != span and other[0] <= span[0] and span[1] <= other[1]
                for other in rule_spans + accepted
            )
        ]
        assert sorted(spans) == sorted(rule_spans + outermost)
