"""Document quality rules, evaluated into per-document metrics and a bitmask of failed rules.

Scanning the text is the only expensive step, and `evaluate_quality_rules` does it once, without a
shuffle. Policies and ablations read only its results, so trying another policy is cheap.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillsweep.llm.expressions import (
    WORD_PATTERN,
    evaluate_once,
    coalesce_empty,
    make_struct,
    split_words,
)

WINDOW_WORDS = 5
_LETTERLESS_WORD = r"\s[^\p{L}\s]++(?!\S)"


@dataclass(frozen=True)
class QualityRule:
    """A rule whose `fails_when` is a SQL predicate over the quality metrics.

    Stored results depend on `bit`, so it must not change.
    """

    bit: int
    name: str
    fails_when: str


@dataclass(frozen=True)
class QualityPolicy:
    """The set of rules used to reject documents. Bump `version` whenever the policy changes."""

    version: int
    rules: tuple[QualityRule, ...]

    @property
    def mask(self) -> int:
        return sum({1 << rule.bit for rule in self.rules})

    def violations(self) -> Column:
        return col("failures").bitwiseAND(lit(self.mask))


# The thresholds follow the Gopher (Rae et al. 2021) and C4 (Raffel et al. 2020) filters, relaxed
# for short texts and for languages with long words.
RULES = (
    QualityRule(0, "too_short", "n_words < 10"),
    QualityRule(1, "repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    QualityRule(2, "symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(
        3, "repeated_lines", "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines"
    ),
    QualityRule(
        4, "word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"
    ),
    QualityRule(5, "few_letters", "100 * n_letterless_words > 40 * n_words"),
    QualityRule(6, "shouting", "100 * n_capitals > 50 * word_chars"),
    QualityRule(7, "bullets", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule(8, "ellipses", "100 * n_ellipsis_lines > 30 * n_lines"),
    QualityRule(9, "filler", "has_filler"),
)
BASE_POLICY = QualityPolicy(1, RULES[:2])
CURRENT_POLICY = QualityPolicy(2, RULES)


def measure(documents: DataFrame) -> DataFrame:
    """Return doc_id and quality metrics for each row's full text. Null text is treated as empty."""
    text = col("text")
    words = col("words")
    lines = col("lines")

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_letterless_words": regexp_count(
            concat(lit(" "), text), lit(_LETTERLESS_WORD)
        ),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•]\s"),
        "n_ellipsis_lines": regexp_count(text, lit(r"(?md)[.…](?<=\.{3}|…)[ \t\r]*+$")),
    }
    tokenized_df = documents.select(
        "doc_id", coalesce_empty("text").alias("text")
    ).withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    return tokenized_df.select(
        "doc_id",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        text.rlike("[Ll]orem [Ii]psum").alias("has_filler"),
    )


def evaluate_quality_rules(
    documents: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the output of `measure` with a `failures` bitmask of the failed rules.

    Produces one row per input row, including duplicates, and reads only doc_id and text. Null or
    empty text fails only `too_short`.
    """
    bits = {rule.bit for rule in rules}
    if len(bits) < len(rules) or not bits <= set(range(63)):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    flags = (f"IF({rule.fails_when}, {1 << rule.bit}L, 0L)" for rule in rules)
    return measure(documents).withColumn("failures", expr(" | ".join(["0L", *flags])))


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add a `kept` flag and the `policy_version` that determined it to the rule results."""
    return rule_results.withColumns(
        {"kept": policy.violations() == 0, "policy_version": lit(policy.version)}
    )


def ablate_rules(
    rule_results: DataFrame, policies: Iterable[QualityPolicy] = (CURRENT_POLICY,)
) -> DataFrame:
    """Report how much data each rule in each policy rejects. Empty input produces no rows.

    `n_failed` counts the documents that fail the rule. `n_regained` and `words_regained` count the
    documents and words that fail no other rule in the policy and would be kept if it were removed.
    `always_with` is a bitmask of the other rules that all `n_failed` documents also fail, any of
    which makes this rule redundant.
    """
    rule_structs = [
        make_struct(
            policy_version=lit(policy.version),
            rule=lit(rule.name),
            bit=lit(1 << rule.bit).cast("bigint"),
            violations=policy.violations(),
        )
        for policy in policies
        for rule in policy.rules
    ]
    failure_counts = rule_results.groupBy("failures").agg(
        F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )
    return (
        failure_counts.select("n_documents", "n_words", inline(array(*rule_structs)))
        .groupBy("policy_version", "rule")
        .agg(
            expr("sum(IF(violations & bit != 0, n_documents, 0)) AS n_failed"),
            expr("sum(IF(violations = bit, n_documents, 0)) AS n_regained"),
            expr("sum(IF(violations = bit, n_words, 0)) AS words_regained"),
            expr(
                "bit_and(IF(violations & bit != 0, violations ^ bit, NULL)) AS always_with"
            ),
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of `WINDOW_WORDS` words that occurs more than once.

    Only n-grams with a duplicate hash are compared as strings, so hash collisions cost time but do
    not affect the result. Each repeated n-gram contributes its words up to the start of the next,
    so overlaps are counted once.
    """

    def build_ngram_entry(start: Column) -> Column:
        window = (words[start + offset] for offset in range(WINDOW_WORDS))
        return make_struct(key=concat_ws(" ", *window), start=start)

    def count_covered_words(starts: Column) -> Column:
        strides = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(strides, lit(0), lambda acc, stride: acc + stride)

    def count_from_hashes(hashes: Column) -> Column:
        candidate_starts = _duplicate_key_starts(
            transform(hashes, lambda key, i: make_struct(key=key, start=i))
        )
        starts = sort_array(
            _duplicate_key_starts(transform(candidate_starts, build_ngram_entry))
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            evaluate_once(starts, count_covered_words)
        )

    return when(
        size(words) > WINDOW_WORDS,
        evaluate_once(_window_hashes(words), count_from_hashes),
    ).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of `WINDOW_WORDS` words.

    Each word is hashed once, and each pass combines the hashes of two narrower windows.
    """

    def combine_hashes(hashes: Column, width: int) -> Column:
        offset_hashes = F.slice(
            hashes, 1 + min(width, WINDOW_WORDS - width), size(hashes)
        )
        return zip_with(
            hashes, offset_hashes, lambda a, b: shiftleft(a, width).bitwiseXOR(b)
        )

    hashes, width = transform(words, lambda word: xxhash64(word)), 1
    while width < WINDOW_WORDS:
        hashes, width = (
            evaluate_once(hashes, partial(combine_hashes, width=width)),
            2 * width,
        )
    return F.slice(hashes, 1, size(words) - WINDOW_WORDS + 1)


def _duplicate_key_starts(entries: Column) -> Column:
    """Return the `start` of each entry with a duplicate `key`. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["key"].isin(
                get(sorted_entries, i - 1)["key"], get(sorted_entries, i + 1)["key"]
            )

        return F.filter(sorted_entries, is_duplicate)["start"]

    return evaluate_once(sort_array(entries), find_duplicate_starts)
