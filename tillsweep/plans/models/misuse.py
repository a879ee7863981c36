"""Transaction misuse classifier trained on labels from disputes and spot checks.

Anomaly scores alone are not enough, since legitimate cardholders also make unusual purchases.
Stolen cards are drained within minutes at terminals new to the card, inflated charges are large
for their terminal, and fabricated charges occur during a terminal's off-peak hours. The model
learns the weight of each signal from the labels.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, ln, log1p, when

from tillsweep.functions.nulls import all_not_null
from tillsweep.functions.times import truncate_to_date, seconds_between
from tillsweep.operators.joins import lookup_join
from tillsweep.plans.models.anomalies import SIGNALS, with_signals
from tillsweep.plans.models.supervised import ReviewClassifier
from tillsweep.sources.store import Store, Table

# Transactions further apart than this are treated as unrelated.
BURST_WINDOW_SECONDS = 3600

MODEL_QUALITY = Table(
    "misuse_model_quality",
    {
        "model": "string",
        "test_txns": "bigint",
        "test_misuses": "bigint",
        "test_auc": "double",
    },
)
MISUSE_MODEL = ReviewClassifier("misuse", "txn_id", MODEL_QUALITY)


def build_misuse_features(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Build one feature row per transaction. Features with missing inputs default to 0.

    The features also use the card's later transactions, so they are for retrospective review.
    """
    day = truncate_to_date("txn_ts").alias("day")
    visit_counts = transactions.groupBy("card_id", "terminal_id").agg(
        count("*").alias("visits")
    )
    daily_counts = transactions.groupBy("card_id", day).agg(
        count("*").alias("day_uses")
    )
    df = with_signals(transactions, owners).select("*", day)
    df = lookup_join(df, visit_counts, ["card_id", "terminal_id"], "left")
    df = lookup_join(df, daily_counts, ["card_id", "day"], "left")
    features = {
        "card_excess": _log_excess("card_deviation"),
        "terminal_excess": _log_excess("terminal_deviation"),
        "haste_before": _time_proximity("prev"),
        "haste_after": _time_proximity("next"),
        "spree_excess": greatest(
            *(
                _time_proximity(side) * _log_excess(f"{side}.terminal_deviation")
                for side in ("prev", "next")
            )
        ),
        "unfamiliarity": 1 / col("visits"),
        "day_uses": ln("day_uses"),
    }
    feature_cols = (
        coalesce(value, lit(0.0)).alias(name) for name, value in features.items()
    )
    return df.select("txn_id", *SIGNALS, *feature_cols)


def train_and_score(
    store: Store,
    transactions: DataFrame,
    owners: DataFrame,
    reviews: DataFrame,
    holdout_start: date,
) -> DataFrame:
    """Train on reviews before `holdout_start` and return (txn_id, review_set, misuse_score).

    Misuse is heavily overrepresented in reviews, so scores rank well but overstate the probability.
    """
    features = build_misuse_features(transactions, owners)
    return MISUSE_MODEL.train_and_score(store, features, reviews, holdout_start)


def _log_excess(deviation_col: str) -> Column:
    """Return the positive deviation, log-transformed so a mis-keyed amount does not dominate."""
    return log1p(greatest(col(deviation_col), lit(0.0)))


def _time_proximity(neighbour: str) -> Column:
    """Score proximity to the card's adjacent transaction; 0 at `BURST_WINDOW_SECONDS` or more."""
    gap = F.abs(seconds_between(col(f"{neighbour}.txn_ts"), col("txn_ts")))
    return greatest(
        when(all_not_null("card_id"), ln(BURST_WINDOW_SECONDS / (gap + 1))), lit(0.0)
    )
