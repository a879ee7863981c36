"""Finding personal data by weak supervision (Ratner et al. 2016).

E-mail addresses, IP addresses, card and phone numbers are proved by a check. For the other kinds
a regex, a gazetteer and a context labeler vote on each candidate. Expectation-maximisation
estimates from their agreement over the whole corpus how reliable each labeler is, and its soft
labels train a classifier that also sees a candidate's words, shape and surroundings.

Texts meet only built-in expressions and are never shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_sort,
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    inline_outer,
    lit,
    pmod,
    regexp_replace,
    transform,
    when,
)

from tillsweep.llm.expressions import (
    array_literal,
    evaluate_once,
    coalesce_empty,
    make_struct,
    hash_to_uniform,
)
from tillsweep.llm.logistic import fit_logistic, sigmoid
from tillsweep.llm.pii_labelers import (
    RULE_BASED_KINDS,
    WEAKLY_SUPERVISED_KINDS,
    WeaklySupervisedKind,
    preceding_words,
    tokenize,
)
from tillsweep.llm.spans import to_spans, matches, redact, with_max_preceding_end
from tillsweep.sources.scratch import materialize, scratch_scope

PII_KINDS = tuple(kind.name for kind in RULE_BASED_KINDS + WEAKLY_SUPERVISED_KINDS)
# The first features stand for the patterns of votes, the next for the kinds; the rest are hashed.
_N_FEATURES = 1 << 14
_VOTE_PATTERNS = tuple(product((-1, 0, 1), repeat=3))
_HASHED_FEATURE_OFFSET = len(_VOTE_PATTERNS) + len(WEAKLY_SUPERVISED_KINDS)
# What is believed before any vote is seen, and for how many candidates the belief counts.
_PRIOR_SHARE = 0.15
_PRIOR_ACCURACY = 0.8
_PRIOR_WEIGHT = 20


@dataclass(frozen=True)
class LabelModel:
    """The share of a kind's candidates that are personal, and how often each labeler is right."""

    share: float
    accuracies: tuple[float, ...]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        odds = np.array([self.share, *self.accuracies])
        log_odds = np.log(odds / (1 - odds))
        return sigmoid(log_odds[0] + votes @ log_odds[1:])


@dataclass(frozen=True)
class PiiModel:
    """The label model of each kind that had candidates, and the classifier that they taught."""

    label_models: Mapping[str, LabelModel]
    weights: tuple[float, ...]
    bias: float

    def accepts(self, candidate: Column) -> Column:
        weights = array_literal(self.weights, "double")
        return (
            aggregate(
                candidate["features"], lit(self.bias), lambda t, i: t + weights[i]
            )
            > 0
        )

    def spans(self, text: Column) -> Column:
        """All proven spans, and the accepted candidates that lie inside no other span."""
        accepted = transform(
            F.filter(_find_candidates(text), lambda candidate: self.accepts(candidate)),
            lambda c: make_struct(start=c["start"], end=c["end"], kind=c["kind"]),
        )
        proven = [kind.name for kind in RULE_BASED_KINDS]
        kept = F.filter(
            with_max_preceding_end(concat(_find_rule_based_spans(text), accepted)),
            lambda span: span["kind"].isin(proven) | (span["end"] > span["reach"]),
        )

        def rank(span: Column) -> Column:
            return array_position(
                array_literal(PII_KINDS, "string"), span["kind"]
            ).cast("int")

        spans = transform(kept, lambda span: span.dropFields("reach"))
        return array_sort(spans, lambda a, b: rank(a) - rank(b))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, passes: int = 100
) -> LabelModel:
    """Expectation-maximisation on the distinct rows of votes and how often each occurs.

    No labeler is taken to be worse than chance or nearly perfect, and most candidates are taken
    to be harmless. Otherwise a clean corpus would still be divided into two classes.
    """
    model = LabelModel(_PRIOR_SHARE, (_PRIOR_ACCURACY,) * votes.shape[1])
    for _ in range(passes):
        personal = counts * model.posterior(votes)
        right = personal @ (votes > 0) + (counts - personal) @ (votes < 0)
        cast = counts @ (votes != 0)
        accuracies = (right + _PRIOR_WEIGHT * _PRIOR_ACCURACY) / (cast + _PRIOR_WEIGHT)
        share = (personal.sum() + _PRIOR_WEIGHT * _PRIOR_SHARE) / (
            counts.sum() + _PRIOR_WEIGHT
        )
        model = LabelModel(
            float(share.clip(0.04, 0.4)), tuple(accuracies.clip(0.5, 0.95).tolist())
        )
    return model


def train_pii_model(documents: DataFrame, fit_rows: int = 20_000) -> PiiModel:
    """Learn from the `text` of all documents, without labels.

    Votes are counted over every candidate, which gives 27 counts to a kind at most. The classifier
    is fitted on at most `fit_rows` distinct candidates, drawn evenly from the patterns of votes so
    that a rare kind is learned too. The patterns that a kind never showed are taught as well, so
    the model carries over to texts with other personal data. Without candidates it accepts nothing.
    """
    with scratch_scope():
        found = documents.select(inline_outer(_find_candidates(coalesce_empty("text"))))
        examples = materialize(found.groupBy("kind", "votes", "features").count())
        examples = examples.where(col("kind").isNotNull())
        patterns = examples.groupBy("kind", "votes").agg(
            F.sum("count").alias("n_candidates"), count("*").alias("n_distinct")
        )
        tallies = sorted(patterns.collect())
        draw = hash_to_uniform("features") * col("n_distinct") * len(tallies)
        drawn = examples.join(broadcast(patterns), ["kind", "votes"]).where(
            draw < fit_rows
        )
        sample = (
            drawn.orderBy(draw, "features")
            .select("kind", "votes", "features")
            .take(fit_rows)
        )

    label_models = {}
    for kind in sorted({row.kind for row in tallies}):
        votes, counts = zip(
            *((row.votes, row.n_candidates) for row in tallies if row.kind == kind)
        )
        label_models[kind] = fit_label_model(np.array(votes), np.array(counts))
    soft_labels = [
        label_models[row.kind].posterior(np.array(row.votes)) for row in sample
    ]
    unseen = dict(_unseen_pattern_examples(tallies, label_models)) if tallies else {}
    # A candidate about which nothing is known is always a harmless example.
    weights, bias = fit_logistic(
        [*(row.features for row in sample), *unseen, []],
        np.array([*soft_labels, *unseen.values(), 0]),
        scales=np.ones(_N_FEATURES),
        l2=0.05,
    )
    return PiiModel(label_models, tuple(weights.round(6).tolist()), bias)


def find_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """(doc_id, spans) for each row, repeats included, ordered by `KINDS` and then by start.

    A null or empty text has no spans. Other columns are ignored.
    """
    return documents.select(
        "doc_id", model.spans(coalesce_empty("text")).alias("spans")
    )


def redact_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Every row and column, with marks such as `[EMAIL]` in `text`. A null text stays null."""
    return documents.withColumn(
        "text", redact(col("text"), model.spans(coalesce_empty("text")))
    )


def _unseen_pattern_examples(
    tallies: Sequence[Row], label_models: Mapping[str, LabelModel]
) -> Iterator[tuple[tuple[int, int], float]]:
    """The features and soft label of a bare candidate for each pattern that its kind lacks.

    A corpus without any personal data of a kind says nothing of how its labelers treat some, so
    for that kind the prior belief stands.
    """
    for number, kind in enumerate(WEAKLY_SUPERVISED_KINDS):
        seen = [tuple(row.votes) for row in tallies if row.kind == kind.name]
        model = LabelModel(_PRIOR_SHARE, (_PRIOR_ACCURACY,) * 3)
        if seen and label_models[kind.name].posterior(np.array(seen)).max() > 0.5:
            model = label_models[kind.name]
        for place, votes in enumerate(_VOTE_PATTERNS):
            if votes not in seen:
                yield (place, len(_VOTE_PATTERNS) + number), model.posterior(
                    np.array(votes)
                )


def _extract_matches(text: Column, kinds: Sequence, describe) -> Column:
    """What `describe` makes of each kind's matches. Kinds with the same hint share its test."""
    parts = []
    for hint in dict.fromkeys(kind.hint for kind in kinds):
        found = (
            describe(kind, matches(text, kind.pattern))
            for kind in kinds
            if kind.hint == hint
        )
        parts.append(when(text.rlike(hint), concat(*found)).otherwise(array()))
    return concat(*parts)


def _find_rule_based_spans(text: Column) -> Column:
    return _extract_matches(
        text,
        RULE_BASED_KINDS,
        lambda k, found: to_spans(F.filter(found, k.check), k.name),
    )


def _find_candidates(text: Column) -> Column:
    def candidate(kind: WeaklySupervisedKind, match: Column) -> Column:
        return evaluate_once(
            kind.votes(match),
            lambda votes: make_struct(
                start=match["start"],
                end=match["end"],
                kind=lit(kind.name),
                votes=votes,
                features=_build_features(kind, match, votes),
            ),
        )

    def describe(kind: WeaklySupervisedKind, found: Column) -> Column:
        led = transform(
            found,
            lambda match: match.withField("lead", preceding_words(match["before"])),
        )
        return transform(led, lambda match: candidate(kind, match))

    return _extract_matches(text, WEAKLY_SUPERVISED_KINDS, describe)


def _build_features(kind: WeaklySupervisedKind, match: Column, votes: Column) -> Column:
    """The pattern of votes and the shape, which all kinds share, and the kind's own features.

    Those are each vote, each word and the two words before.
    """
    shape = regexp_replace(regexp_replace(match["value"], "[0-9]", "9"), r"\p{L}+", "a")
    groups = {
        "shape": array(shape),
        f"{kind.name} vote": transform(votes, lambda vote, i: concat_ws("=", i, vote)),
        f"{kind.name} word": tokenize(match["value"]),
        f"{kind.name} before": F.slice(match["lead"], 1, 2),
    }

    def hashed(group: str) -> Column:
        room = _N_FEATURES - _HASHED_FEATURE_OFFSET
        salt = lit(group)
        return transform(
            groups[group],
            lambda x: _HASHED_FEATURE_OFFSET + pmod(F.hash(salt, x), room),
        )

    pattern = aggregate(votes, lit(0), lambda so_far, vote: 3 * so_far + vote + 1)
    fixed = array(
        pattern, lit(len(_VOTE_PATTERNS) + WEAKLY_SUPERVISED_KINDS.index(kind))
    )
    return array_distinct(concat(fixed, *map(hashed, groups)))
