"""Card tampering classifier trained on investigators' review labels.

Many balance breaks are benign. An unreported reload raises the balance by a round amount, and
out-of-order rows cause discrepancies that cancel out. Restoring an earlier balance does neither.
The features capture these patterns as inputs to a logistic regression.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, lit, log1p

from tillsweep.functions.nulls import total
from tillsweep.functions.rules import is_refund
from tillsweep.functions.times import seconds_interval
from tillsweep.plans.fraud.breaks import (
    build_card_sequence,
    is_balance_raised,
    balance_discrepancy,
)
from tillsweep.plans.models.supervised import ReviewClassifier
from tillsweep.sources.store import Store, Table

RELOAD_STEP_CENTS = 500
QUICK_USE_SECONDS = 600

MODEL_QUALITY = Table(
    "fraud_model_quality",
    {
        "model": "string",
        "test_cards": "bigint",
        "test_frauds": "bigint",
        "test_auc": "double",
    },
)
FRAUD_MODEL = ReviewClassifier("fraud", "card_id", MODEL_QUALITY)


def build_card_features(transactions: DataFrame) -> DataFrame:
    """Build per-card features, log-transformed so a mass-cloned card does not dominate the fit."""
    is_balance_restored = is_balance_raised() & col("old_cents").eqNullSafe(
        col("prev.old_cents")
    )
    is_likely_reload = (
        is_balance_raised()
        & ~is_balance_restored
        & (balance_discrepancy() % RELOAD_STEP_CENTS == 0)
    )
    unexplained_cents = total(balance_discrepancy(), ~is_likely_reload)
    agg_exprs = {
        "transactions": count("*"),
        "reloads": count_if(is_refund()),
        "quick_uses": count_if(
            col("txn_ts") - col("prev.txn_ts") <= seconds_interval(QUICK_USE_SECONDS)
        ),
        "restored_balances": count_if(is_balance_restored),
        "likely_reloads": count_if(is_likely_reload),
        "other_raises": count_if(
            is_balance_raised() & ~is_balance_restored & ~is_likely_reload
        ),
        "drops": count_if(balance_discrepancy() < 0),
        "net_gain": greatest(unexplained_cents, lit(0)),
    }
    return (
        build_card_sequence(transactions, "old_cents", "txn_ts")
        .rows.groupBy("card_id")
        .agg(*(log1p(expr).alias(name) for name, expr in agg_exprs.items()))
    )


def train_and_score(
    store: Store, transactions: DataFrame, reviews: DataFrame, holdout_start: date
) -> DataFrame:
    """Train on reviews before `holdout_start` and return (card_id, review_set, fraud_score)."""
    return FRAUD_MODEL.train_and_score(
        store, build_card_features(transactions), reviews, holdout_start
    )
