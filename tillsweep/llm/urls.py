"""Classify URLs by site rules, falling back to a model of the words in their host and path.

Host names concatenate words, so a unigram model segments them (Norvig 2009) before multinomial
naive Bayes scores the words. Both models are DataFrames that are joined and never collected, so
neither has a size limit. Each distinct host is segmented and scored once, regardless of page count.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    contains,
    count_if,
    explode,
    left,
    lit,
    log,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    some,
    struct,
    unhex,
    when,
)

from tillsweep.llm.expressions import ascii_lower, array_literal, evaluate_once
from tillsweep.operators.joins import lookup_join
from tillsweep.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Words up to this length are joined on the full word, and longer ones on a prefix of this length.
_STEM_LENGTH = 24
# Costs are summed as fixed-point integers, so that equally likely segmentations tie exactly.
_COST_SCALE = 10**6
_LETTER_COST = round(math.log(10) * _COST_SCALE)

# Words that indicate gambling, adult, drug-selling, piracy and advertising sites.
UNWANTED_WORDS = """
    adult ads adserver adware bets betting bingo blackjack bookmaker casino casinos cialis
    escort escorts gambling hentai jackpot keygen lottery malware nude nudes payday phishing pills
    poker popunder porn porno roulette slots spam sportsbook spyware viagra warez xxx
""".split()


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for `host` and its subdomains, matching the path prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{self.host}")
        return host_matches & col("path").startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """A trained host segmentation model and naive Bayes URL classifier.

    `unigrams` is (word, cost) and `weights` is (word, log_ratio) of blocked to allowed URLs.
    `hosts` holds the hosts segmented during training, so that classification can reuse them.
    """

    hosts: DataFrame
    unigrams: DataFrame
    unknown_cost: float
    weights: DataFrame
    log_prior: float


def parse_urls(pages: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return (page_id, host, path, ...). Host and path are empty if url is null or lacks `://`."""

    def extract_group(group: int) -> Column:
        return coalesce(regexp_extract("url", "://([^/?#]*)([^?#]*)", group), lit(""))

    host = ascii_lower(extract_group(1)).alias("host")
    path = extract_group(2).alias("path")
    return pages.select("page_id", host, path, *extra_cols)


def strip_html_tags(html: Column) -> Column:
    return regexp_replace(html, "<[^<>]*+>", " ")


def is_unwanted_text(
    text: Column,
    unwanted_words: Sequence[str] = UNWANTED_WORDS,
    min_distinct: int = 3,
    min_fraction: float = 0.02,
) -> Column:
    """Return whether a text meets both thresholds for unwanted words, or null for a null text.

    It must contain at least `min_distinct` distinct unwanted words, and their occurrences must
    make up at least `min_fraction` of all its words.
    """
    blocklist = array_literal(unwanted_words, "string")

    def meets_thresholds(words: Column) -> Column:
        match_count = size(
            F.filter(words, lambda word: array_contains(blocklist, word))
        )
        has_min_distinct = size(array_intersect(words, blocklist)) >= min_distinct
        return has_min_distinct & (match_count >= min_fraction * size(words))

    return evaluate_once(_extract_words(text), meets_thresholds)


def compute_unigram_costs(
    texts: DataFrame, lexicon: Sequence[str] = ()
) -> tuple[DataFrame, float]:
    """Return (word, cost) for all words in the `text` column, and the out-of-vocabulary cost.

    A cost is a negative log-probability. Words in `lexicon` are added with a pseudo-count that
    makes them fairly common.
    """
    words = texts.select(explode(_extract_words(col("text"))).alias("word"))
    counts = materialize(words.groupBy("word").count())
    total = (counts.agg(F.sum("count")).first()[0] or 0) + len(lexicon) + 1
    lexicon_counts = texts.sparkSession.range(1).select(
        explode(array_literal(lexicon, "string")), lit(1 + total // 100_000)
    )
    costs = counts.union(lexicon_counts).select(
        "word", (-log(col("count") / total)).alias("cost")
    )
    return costs, math.log(total)


def segment_hosts(
    hosts: DataFrame, unigrams: DataFrame, unknown_cost: float
) -> DataFrame:
    """Return (host, host_words) with the most likely word segmentation of each distinct host.

    Words consist only of letters and can be any length. Each additional letter makes an unknown
    word ten times less likely. Ties go to the longest last word, then the word before, and so on.
    """

    @arrow_udf("array<string>")
    def segment_names(names: pa.Array, candidates: pa.Array) -> pa.Array:
        scaled_unknown_cost = round(unknown_cost * _COST_SCALE)
        lattices = zip(names.to_pylist(), candidates.to_pylist())
        segmentations = [
            _segment_name(name, entries or [], scaled_unknown_cost)
            for name, entries in lattices
        ]
        return pa.array(segmentations, pa.list_(pa.string()))

    name = array_join(_extract_words(col("host")), " ")
    normalized_hosts = hosts.select("host").distinct().withColumn("name", name)
    names = materialize(normalized_hosts.select("*", _hash_url_part("name")))
    all_stems = regexp_extract_all("name", lit(rf"(?=(\S{{1,{_STEM_LENGTH}}}))"), 1)
    stems = names.select("digest", explode(array_distinct(all_stems)).alias("stem"))
    lengths = explode(sequence(lit(1), F.length("stem")))
    substrings = stems.withColumn("n", lengths).select(
        "digest", left("stem", "n").alias("word")
    )
    long_words = unigrams.where(F.length("word") > _STEM_LENGTH)
    long_word_stems = long_words.withColumn("stem", left("word", lit(_STEM_LENGTH)))
    long_matches = lookup_join(
        lookup_join(stems, long_word_stems, "stem"), names, "digest"
    ).where(contains("name", "word"))
    short_matches = lookup_join(substrings, unigrams, "word")

    entry = struct(
        "word", F.round(col("cost") * _COST_SCALE).cast("bigint").alias("cost")
    )
    matches = short_matches.union(long_matches.select(*short_matches.columns))
    candidates = matches.groupBy("digest").agg(collect_set(entry).alias("known"))
    lattices = lookup_join(names, candidates, "digest", "left")
    return lattices.select("host", segment_names("name", "known").alias("host_words"))


def train_url_model(
    pages: DataFrame,
    texts: DataFrame,
    labels: DataFrame | None = None,
    unwanted_words: Sequence[str] = UNWANTED_WORDS,
    smoothing: float = 2.0,
    flagged: Column | None = None,
) -> UrlModel:
    """Fit the unigram model on all `texts` and naive Bayes on all distinct URLs of `pages`.

    `labels` is (page_id, blocked). Without it, a URL is weakly labelled as blocked if its page is
    `flagged`, e.g. by `is_unwanted_text`, or its host contains an unwanted word. The model learns
    which other words co-occur with those signals, so it generalises to pages that have neither. A
    model trained on one class always predicts that class, and one trained on none predicts `allow`.
    """
    unigrams, unknown_cost = compute_unigram_costs(texts, unwanted_words)
    urls = parse_urls(pages, lit(flagged).eqNullSafe(True).alias("blocked"))
    hosts = materialize(segment_hosts(urls, unigrams, unknown_cost))
    blocked = col("blocked")
    if labels is None:
        blocked |= arrays_overlap("host_words", array_literal(unwanted_words, "string"))
    else:
        urls = lookup_join(
            urls.drop("blocked"),
            labels.select("page_id", "blocked").dropna(),
            "page_id",
        )
    distinct_urls = urls.groupBy("host", "path").agg(some("blocked").alias("blocked"))
    examples = lookup_join(distinct_urls, hosts, "host").withColumn("blocked", blocked)
    # Add one empty-string sentinel per example, so the same aggregation yields the class counts.
    words = concat(array(lit("")), "host_words", _extract_words(col("path")))
    counts = materialize(
        examples.select("blocked", explode(words).alias("word"))
        .groupBy("word")
        .agg(count_if("blocked").alias("bad"), count_if(~col("blocked")).alias("good"))
    )
    total_rows = (
        counts.groupBy(col("word") == "").agg(F.sum("bad"), F.sum("good")).collect()
    )
    totals = {True: (0, 0), False: (0, 0)} | {row[0]: row[1:] for row in total_rows}
    (n_blocked_urls, n_allowed_urls), (n_blocked_words, n_allowed_words) = (
        totals[True],
        totals[False],
    )

    # Smooth in proportion to class size, so that rare words do not favour the minority class.
    def log_likelihood(count_col: str, total: int) -> Column:
        return log(
            col(count_col) / total + smoothing / (n_blocked_words + n_allowed_words)
        )

    has_both_classes = n_blocked_words and n_allowed_words
    log_ratio = (
        log_likelihood("bad", n_blocked_words) - log_likelihood("good", n_allowed_words)
        if has_both_classes
        else lit(0.0)
    )
    weights = counts.where("word != ''").select("word", log_ratio.alias("log_ratio"))
    log_prior = math.log((n_blocked_urls + 1) / (n_allowed_urls + 1))
    return UrlModel(hosts, unigrams, unknown_cost, weights, log_prior)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, log_odds, host_words) per row, duplicates included.

    The longest matching rule applies, with ties going to the first. If none matches, a URL is
    blocked when its `log_odds` is positive. Out-of-vocabulary words are ignored, so a null or
    malformed URL gets the class prior. Only page_id and url are read.
    """
    urls = parse_urls(pages)
    hosts = model.hosts
    unseen_hosts = materialize(
        urls.select("host").distinct().join(hosts, "host", "left_anti")
    )
    if not unseen_hosts.isEmpty():
        hosts = hosts.union(
            materialize(segment_hosts(unseen_hosts, model.unigrams, model.unknown_cost))
        )
    paths = urls.select("path").distinct()
    scored = lookup_join(
        urls, _add_log_ratio_sum(hosts, hosts, "host", col("host_words"), model), "host"
    )
    scored = _add_log_ratio_sum(
        scored, paths, "path", _extract_words(col("path")), model
    )
    evidence = (coalesce(f"{key}_evidence", lit(0.0)) for key in ("host", "path"))
    log_odds = sum(evidence, lit(model.log_prior))

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_name = coalesce(
        *(when(r.fits(), r.name) for r in sorted_rules), lit(None).cast("string")
    )
    prediction = when(log_odds > 0, BLOCK).otherwise(ALLOW)
    verdict = coalesce(*(when(r.fits(), r.verdict) for r in sorted_rules), prediction)
    result_cols = {"rule": rule_name, "verdict": verdict, "log_odds": log_odds}
    return scored.withColumns(result_cols).select(
        *urls.columns, *result_cols, "host_words"
    )


def _add_log_ratio_sum(
    df: DataFrame, distinct_keys: DataFrame, key: str, words: Column, model: UrlModel
) -> DataFrame:
    """Add the summed log-ratios of each key's words, using decimals for an order-independent sum."""
    word_arrays = distinct_keys.select(_hash_url_part(key), words.alias("words"))
    exploded = word_arrays.select("digest", explode("words").alias("word"))
    weighted = lookup_join(exploded, model.weights, "word")
    total = F.sum(col("log_ratio").cast("decimal(8, 5)")).cast("double")
    sums = weighted.groupBy("digest").agg(total.alias(f"{key}_evidence"))
    return lookup_join(
        df.select("*", _hash_url_part(key)), sums, "digest", "left"
    ).drop("digest")


def _hash_url_part(col_name: str) -> Column:
    """Hash a host or path to a compact join key, as junk values are too long to repeat per word."""
    return unhex(md5(col_name)).alias("digest")


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _segment_name(name: str, entries: list[dict], unknown_cost: int) -> list[str]:
    by_cost_desc = sorted(entries, key=lambda entry: -entry["cost"])
    costs = {entry["word"]: entry["cost"] for entry in by_cost_desc}
    return [
        word for text in name.split() for word in _viterbi(text, costs, unknown_cost)
    ]


def _viterbi(text: str, costs: dict[str, int], unknown_cost: int) -> list[str]:
    lengths = set(map(len, costs))
    # An unknown word's cost is linear in its length, so a running minimum covers all start offsets.
    best, best_unknown = [(0, 0)], (unknown_cost, 0)
    for end in range(1, len(text) + 1):
        candidates = [(best_unknown[0] + end * _LETTER_COST, best_unknown[1])]
        for start in (end - length for length in lengths if length <= end):
            if (cost := costs.get(text[start:end])) is not None:
                candidates.append((best[start][0] + cost, start))
        best.append(min(candidates))
        best_unknown = min(
            best_unknown, (best[end][0] + unknown_cost - end * _LETTER_COST, end)
        )
    words, end = [], len(text)
    while end:
        words.append(text[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
