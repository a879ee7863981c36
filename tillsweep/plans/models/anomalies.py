"""Unsupervised anomaly scores for each transaction, relative to its card and terminal.

Stolen cards and fraudulent terminals leave balances consistent, so balance break detection misses
them. Each transaction gets five signals, all expressed as surprisal in nats so they can be summed:
its amount and time of day, each compared with the card and terminal profiles, and the time since
the card was used at another terminal.

A profile holds only a few sums, so its size is independent of the key's volume. Statistics are
leave-one-out, so a transaction cannot bias its own profiles. Sparse profiles shrink toward a
broader prior: card to global, terminal to merchant, and merchant to global.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    hour,
    lit,
    ln,
    log1p,
    nullifzero,
    sqrt,
    when,
)

from tillsweep.functions.money import integer_divide
from tillsweep.functions.nulls import all_not_null, total
from tillsweep.functions.rules import is_purchase
from tillsweep.functions.times import seconds_between
from tillsweep.operators.joins import lookup_join, with_merchant_id
from tillsweep.operators.ordered import (
    OrderedGroups,
    lead_struct,
    group_sum,
    lag_struct,
)
from tillsweep.plans.fraud.breaks import CARD_ORDER
from tillsweep.sources.scratch import materialize

SIGNALS = "card_amount", "terminal_amount", "card_hour", "terminal_hour", "card_pace"

# Weight of the prior, as an equivalent number of transactions.
PRIOR_WEIGHT = 5
# Variance floor for log amounts, so deviating from a fixed fare does not give an infinite score.
MIN_VARIANCE = 0.05
# Degrees of freedom of the Student's t distribution used to model log amounts.
TAIL_DEGREES_OF_FREEDOM = 8
# A card used at two different terminals within this interval is anomalous.
TRAVEL_SECONDS = 300

_TRANSACTION_COLUMNS = "txn_id", "card_id", "terminal_id", "merchant_id", "amount_cents"
_DAY_PARTS = 6
_PROFILE_SUM_COLUMNS = (
    "sized",
    "size_sum",
    "size_squares",
    "timed",
    *(f"part_{n}" for n in range(_DAY_PARTS)),
)


def compute_anomaly_scores(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Return each transaction's signals, their sum (`anomaly_score`) and the top signal's name.

    Signals with missing inputs default to 0, so the score is never null.
    """
    scored = with_signals(transactions, owners).withColumn(
        "strongest", greatest(*SIGNALS)
    )
    max_signal = col("strongest")
    max_signal_name = coalesce(
        *(when(col(signal) == max_signal, signal) for signal in SIGNALS)
    )
    return scored.select(
        *_TRANSACTION_COLUMNS,
        *SIGNALS,
        sum(map(col, SIGNALS)).alias("anomaly_score"),
        when(max_signal > 0, max_signal_name).alias("main_signal"),
    )


def with_signals(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Add the anomaly signals and the card's `prev` and `next` transaction to each transaction.

    `card_deviation` and `terminal_deviation` are z-scores of the log amount.
    """
    features = transactions.withColumns(
        {
            "size": when(is_purchase(), ln("amount_cents")),
            "part": integer_divide(hour("txn_ts"), 24 // _DAY_PARTS),
        }
    )
    terminal_profiles, global_profile = _build_terminal_profiles(features, owners)
    terminal_signals = (
        lookup_join(features, terminal_profiles, "terminal_id", "left")
        .withColumns(_global_prior(global_profile))
        .withColumns(_blend_with_profile("merchant"))
        .withColumns(_blend_with_profile("terminal"))
        .withColumns(_deviation_signals("terminal"))
        .select(
            *_TRANSACTION_COLUMNS,
            "txn_ts",
            "size",
            "part",
            *_deviation_signals("terminal"),
        )
    )
    card_profile = {
        name: group_sum(value) for name, value in _profile_contributions("card").items()
    }
    neighbour_cols = "txn_ts", "terminal_id", "terminal_deviation"
    return (
        OrderedGroups.of(
            terminal_signals, ["card_id"], CARD_ORDER, spread_like=transactions
        )
        .measure(
            prev=lag_struct(*neighbour_cols),
            next=lead_struct(*neighbour_cols),
            **card_profile,
        )
        .rows.withColumns(_global_prior(global_profile))
        .withColumns(_blend_with_profile("card"))
        .withColumns({**_deviation_signals("card"), "card_pace": _pace_signal()})
    )


def _profile_contributions(entity: str) -> dict[str, Column]:
    """Return a row's contribution to each profile sum. `size` is the log purchase amount."""
    log_amount = coalesce("size", lit(0.0))
    bucket_flags = (col("part").eqNullSafe(n) for n in range(_DAY_PARTS))
    values = (
        all_not_null("size"),
        log_amount,
        log_amount * log_amount,
        all_not_null("part"),
        *bucket_flags,
    )
    return {
        f"{entity}_{name}": value.cast("double")
        for name, value in zip(_PROFILE_SUM_COLUMNS, values)
    }


def _build_terminal_profiles(
    features: DataFrame, owners: DataFrame
) -> tuple[DataFrame, Row]:
    """Return the terminal profiles joined to their merchant profiles, and the global profile."""
    agg_exprs = (
        total(value).alias(name)
        for name, value in _profile_contributions("terminal").items()
    )
    by_terminal = features.groupBy("terminal_id").agg(*agg_exprs)
    terminals = materialize(with_merchant_id(by_terminal, owners, "left"))

    def sum_terminal_profiles(prefix: str) -> list[Column]:
        return [
            total(f"terminal_{name}").alias(prefix + name)
            for name in _PROFILE_SUM_COLUMNS
        ]

    merchants = terminals.groupBy("merchant_id").agg(
        *sum_terminal_profiles("merchant_")
    )
    terminal_profiles = materialize(
        lookup_join(terminals, merchants, "merchant_id", "left")
    )
    return terminal_profiles, terminals.agg(*sum_terminal_profiles("")).first()


def _global_prior(sums: Row) -> dict[str, Column]:
    """Return the global log amount `mean` and `variance`, and the row's time bucket `share`."""
    count = max(sums.sized, 1)
    mean = sums.size_sum / count
    shares = [sums[f"part_{n}"] / max(sums.timed, 1) for n in range(_DAY_PARTS)]
    return {
        "mean": lit(mean),
        "variance": lit(sums.size_squares / count - mean**2),
        "share": get(lit(shares), col("part").cast("int")),
    }


def _blend_with_profile(entity: str) -> dict[str, Column]:
    """Blend the current prior with the entity's leave-one-out statistics."""
    amount_count, log_sum, log_sum_squares, timestamp_count, *bucket_counts = (
        col(f"{entity}_{name}") for name in _PROFILE_SUM_COLUMNS
    )

    def shrink_to_prior(name: str, sample_sum: Column, sample_count: Column) -> Column:
        return coalesce(
            (sample_sum + PRIOR_WEIGHT * col(name)) / (sample_count + PRIOR_WEIGHT),
            name,
        )

    log_amount = col("size")
    squared_deviations = (
        log_sum_squares
        - log_amount * log_amount
        - (log_sum - log_amount) ** 2 / nullifzero(amount_count - 1)
    )
    same_bucket_count = get(array(*bucket_counts), col("part").cast("int"))
    return {
        "mean": shrink_to_prior("mean", log_sum - log_amount, amount_count - 1),
        "variance": shrink_to_prior("variance", squared_deviations, amount_count - 1),
        "share": shrink_to_prior("share", same_bucket_count - 1, timestamp_count - 1),
    }


def _deviation_signals(entity: str) -> dict[str, Column]:
    """Score how far a row's amount and hour deviate from its card or terminal baseline."""
    has_id = all_not_null(f"{entity}_id")
    z_score = (col("size") - col("mean")) / sqrt(col("variance") + MIN_VARIANCE)
    surprisals = {
        "amount": (TAIL_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p(z_score**2 / TAIL_DEGREES_OF_FREEDOM),
        # Only time buckets that are rarer than under a uniform distribution contribute.
        "hour": -ln(col("share") * _DAY_PARTS),
    }
    return {f"{entity}_deviation": when(has_id, z_score)} | {
        f"{entity}_{name}": greatest(when(has_id, surprisal), lit(0.0))
        for name, surprisal in surprisals.items()
    }


def _pace_signal() -> Column:
    gap = seconds_between(col("prev.txn_ts"), col("txn_ts"))
    terminal_changed = all_not_null("card_id") & (
        col("terminal_id") != col("prev.terminal_id")
    )
    return when(
        terminal_changed & (gap < TRAVEL_SECONDS), ln(TRAVEL_SECONDS / (gap + 1))
    ).otherwise(0.0)
