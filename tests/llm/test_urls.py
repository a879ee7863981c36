"""Test URL rules on hand-written cases and the URL classifier on held-out hosts. All URLs are synthetic."""

import math
import random
import re
from itertools import compress, pairwise, product

import pytest

from tests.helpers import make_df, collect_rows
from tests.llm.corpora import (
    collect_by_key,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillsweep.llm import queries
from tillsweep.llm.__main__ import main
from tillsweep.llm.corpus import SCHEMAS
from tillsweep.llm.queries import SITE_RULES
from tillsweep.llm.urls import (
    classify_urls,
    segment_hosts,
    train_url_model,
    compute_unigram_costs,
)

BENIGN_WORDS = (
    "garden river school music history travel kitchen science roads library".split()
)
SPAM_WORDS = "lucky bonus spin winner cash".split()


def make_pages_df(spark, urls):
    return make_df(spark, {"page_id": "bigint", "url": "string"}, list(enumerate(urls)))


def make_texts_df(spark, *texts):
    return make_df(spark, {"text": "string"}, [(text,) for text in texts])


def random_url(rng: random.Random, words: list[str], host_suffix: str = "") -> str:
    return f"https://{''.join(rng.sample(words, 2))}{host_suffix}.test/{rng.choice(words)}/{rng.random()}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    urls = [random_url(rng, BENIGN_WORDS) for _ in range(300)]
    urls += [
        random_url(rng, SPAM_WORDS, rng.choice(["casino", "poker"])) for _ in range(40)
    ]
    return train_url_model(
        make_pages_df(spark, urls),
        make_texts_df(spark, " ".join(BENIGN_WORDS + SPAM_WORDS), None),
    )


def test_query_applies_site_rules_and_otherwise_blocks_only_spam_hosts(
    spark, sample_data
):
    actual = collect_by_key(
        queries.url_verdicts(spark, str(sample_data / "sf0.1")), "page_id"
    )
    for page in read_parquet_rows(sample_data / "sf0.1", "pages"):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            rule
            for rule in SITE_RULES
            if f".{host.lower()}".endswith(f".{rule.host}")
            and path.startswith(rule.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        spam_match = re.search("casino|bets|pills|adult|spam|ads", host)
        verdict = (
            (rule.name, rule.verdict)
            if rule
            else (None, "block" if spam_match else "allow")
        )
        assert actual[page["page_id"]][1:5] == (host.lower(), path, *verdict)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    cases = {
        "http://Example.NET/en/x?a=/b#c": (
            "example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://a.b.example.net/EN/": ("a.b.example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://magnet/": ("magnet", "/", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "://luckycasino.org/fr/": ("luckycasino.org", "/fr/", "org/fr/", "allow"),
        "x://É.com/a\nb://c.net/": ("É.com", "/a\nb://c.net/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"://{'river' * 4000}{'/a' * 50_000}": (
            "river" * 4000,
            "/a" * 50_000,
            None,
            "allow",
        ),
    }
    pages = with_conflicting_columns(make_pages_df(spark, cases))
    actual = collect_rows(classify_urls(pages.union(pages), SITE_RULES, model))
    assert [row[1:5] for row in actual] == [
        case for case in cases.values() for _ in range(2)
    ]


def test_segmentation_prefers_likeliest_words_over_greedy_longest_match(spark):
    texts = make_texts_df(spark, "choose spain " * 5 + "chooses pain roads ro ads")
    hosts = ["choosespain.com", "roads24-ads", "xqzzychoose", "", "1.2.3.4"]
    hosts_df = make_df(spark, {"host": "string"}, [(host,) for host in hosts * 2])
    assert dict(
        collect_rows(segment_hosts(hosts_df, *compute_unigram_costs(texts)))
    ) == {
        "choosespain.com": ["choose", "spain", "com"],
        "roads24-ads": ["roads", "ads"],
        "xqzzychoose": ["xqzzy", "choose"],
        "": [],
        "1.2.3.4": [],
    }


def test_classifies_held_out_hosts_without_blocklist_words(spark, model):
    rng = random.Random(2)
    urls = [random_url(rng, SPAM_WORDS if i % 2 else BENIGN_WORDS) for i in range(200)]
    verdicts = collect_rows(
        classify_urls(make_pages_df(spark, urls), [], model), "page_id", "verdict"
    )
    assert verdicts == [(i, "block" if i % 2 else "allow") for i in range(200)]


def test_explicit_labels_override_blocklist_words(spark):
    urls = [f"http://{name}.test/{i}" for i in range(9) for name in ("a", "poker")]
    pages = make_pages_df(spark, urls)
    label_rows = [(i, i % 2 == 0) for i in range(16)] + [(16, None)]
    labels = make_df(spark, {"page_id": "bigint", "blocked": "boolean"}, label_rows)
    verdicts_df = classify_urls(
        pages, [], train_url_model(pages, make_texts_df(spark), labels)
    )
    assert set(collect_rows(verdicts_df, "host", "verdict")) == {
        ("a.test", "block"),
        ("poker.test", "allow"),
    }


def test_empty_input(spark):
    empty_model = train_url_model(make_pages_df(spark, []), make_texts_df(spark))
    assert (
        classify_urls(make_pages_df(spark, []), SITE_RULES, empty_model).collect() == []
    )
    assert (
        classify_urls(make_pages_df(spark, ["http://a.b/"]), [], empty_model)
        .first()
        .verdict
        == "allow"
    )


def test_segmentation_is_optimal_and_breaks_ties_by_longest_last_word(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abc", k=rng.randint(1, 3))) for _ in range(14)}
    costs = {word: float(rng.randint(1, 3)) for word in sorted(words)}
    hosts = {"".join(rng.choices("aabbccx", k=rng.randint(1, 9))) for _ in range(300)}

    def score_all_splits(host: str):
        for boundary_mask in product([0, 1], repeat=len(host) - 1):
            boundaries = [0, *compress(range(1, len(host)), boundary_mask), len(host)]
            split = [host[start:end] for start, end in pairwise(boundaries)]
            cost = sum(costs.get(word, 4 + len(word) * math.log(10)) for word in split)
            yield round(cost, 4), boundaries[::-1], split

    ranked = {host: sorted(score_all_splits(host)) for host in hosts}
    assert (
        sum(
            len(splits) > 1 and splits[0][0] == splits[1][0]
            for splits in ranked.values()
        )
        > 10
    )
    hosts_df = make_df(spark, {"host": "string"}, [(host,) for host in hosts])
    unigrams = spark.createDataFrame(list(costs.items()), "word string, cost double")
    actual = dict(collect_rows(segment_hosts(hosts_df, unigrams, unknown_cost=4)))
    assert actual == {host: splits[0][2] for host, splits in ranked.items()}


def test_long_vocabulary_words_are_not_split(spark):
    long_word = "donaudampfschifffahrtsgesellschaft"
    longer_word = "ab" * 300
    texts = make_texts_df(spark, f"{long_word} {long_word}en {longer_word} die " * 50)
    hosts = {
        f"die{long_word}.at": ["die", long_word, "at"],
        f"{longer_word}die": [longer_word, "die"],
    }
    hosts |= {long_word[:-1]: [long_word[:-1]], "xy" * 40: ["xy" * 40]}
    hosts_df = make_df(spark, {"host": "string"}, [(host,) for host in hosts])
    assert (
        dict(collect_rows(segment_hosts(hosts_df, *compute_unigram_costs(texts))))
        == hosts
    )


def test_log_odds_match_manual_calculation(spark):
    urls = ["://pokerwin/win", "://pokerwin/win", "://river/win", "://river/map/map"]
    trained_model = train_url_model(
        make_pages_df(spark, urls), make_texts_df(spark, "win river"), smoothing=2
    )

    def log_ratio(n_blocked: int, n_allowed: int) -> float:
        """Return a word's smoothed log ratio; distinct URLs total three blocked and five allowed words."""
        return math.log((n_blocked / 3 + 2 / 8) / (n_allowed / 5 + 2 / 8))

    (actual,) = classify_urls(
        make_pages_df(spark, ["://winriver/Win/unseen"]), [], trained_model
    ).collect()
    expected = math.log(2 / 3) + 2 * log_ratio(2, 1) + log_ratio(0, 2)
    assert actual.log_odds == pytest.approx(expected, abs=1e-4)


def test_page_text_or_explicit_labels_block_hosts_without_blocklist_words(
    spark, tmp_path
):
    filler = " ".join(BENIGN_WORDS + SPAM_WORDS) + " "
    bodies = {
        "luckyspin": f"<b>Poker</b> jackpot, slots! {filler}",
        "gardenriver": filler,
    }
    bodies |= {"history": f"{filler * 20} poker casino roulette", "music": None}
    pages = [
        (f"http://{host}.test/{n}", body)
        for host, body in bodies.items()
        for n in range(9)
    ]
    pages.append(("http://spinlucky.test/", filler))
    rows = [(i, *page) for i, page in enumerate(pages)]
    make_df(spark, SCHEMAS["pages"], rows).write.parquet(f"{tmp_path}/pages.parquet")

    def get_blocked_hosts(verdicts) -> set[str]:
        return {
            host
            for (host,) in collect_rows(verdicts.where("verdict = 'block'"), "host")
        }

    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert get_blocked_hosts(verdicts_df) == {"luckyspin.test", "spinlucky.test"}
    label_rows = [(i, "music" in url) for i, url, _ in rows]
    make_df(spark, SCHEMAS["page_labels"], label_rows).write.parquet(
        f"{tmp_path}/marks"
    )
    options = ["--labels-path", f"{tmp_path}/marks", "--output", f"{tmp_path}/out"]
    main(["url_verdicts", "--input", str(tmp_path), *options], spark)
    assert get_blocked_hosts(spark.read.parquet(f"{tmp_path}/out")) == {"music.test"}
