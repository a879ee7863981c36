"""Merchant segmentation by purchase amount and trading hours, for limits and fraud review."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    ln,
    stddev_pop,
    weekday,
)

from tillsweep.functions.nulls import all_not_null
from tillsweep.functions.rules import is_purchase
from tillsweep.functions.times import truncate_to_date
from tillsweep.operators.joins import sum_by_merchant
from tillsweep.sources.scratch import materialize

NUM_SEGMENTS = 6
MIN_PURCHASES = 20
MORNING_BEFORE_HOUR = 11
EVENING_FROM_HOUR = 17
FEATURES = "mean_log_cents", "weekend_share", "morning_share", "evening_share"

_SATURDAY = 5
# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9


def build_merchant_features(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Build features for each merchant with at least `MIN_PURCHASES` purchases."""
    hour = F.hour("txn_ts")
    merchant_totals = sum_by_merchant(
        transactions.where(is_purchase() & all_not_null("txn_ts")),
        owners,
        purchases=count("*"),
        mean_log_cents=F.sum(ln("amount_cents")),
        weekend_share=count_if(weekday(truncate_to_date("txn_ts")) >= _SATURDAY),
        morning_share=count_if(hour < MORNING_BEFORE_HOUR),
        evening_share=count_if(hour >= EVENING_FROM_HOUR),
    )
    return merchant_totals.where(col("purchases") >= MIN_PURCHASES).select(
        "merchant_id",
        *((col(name) / col("purchases")).alias(name) for name in FEATURES)
    )


def segment_merchants(
    transactions: DataFrame, owners: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster merchants with k-means after standardizing each feature to mean 0 and variance 1."""
    features = materialize(build_merchant_features(transactions, owners))
    feature_stats = features.agg(
        *(array(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled_cols = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
        if stddev and stddev > _MIN_STDDEV
    ]
    if not scaled_cols:
        return features.withColumn("segment", lit(0))
    feature_vectors = features.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    model = KMeans(
        k=num_segments, predictionCol="segment", maxIter=50, tol=0.01, seed=0
    ).fit(feature_vectors)
    return model.transform(feature_vectors).drop("features")
