"""Single-pass, bounded-error estimates of distinct cards, purchase quantiles and heavy hitters."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    stack,
    when,
    xxhash64,
)

from tillsweep.functions.nulls import all_not_null
from tillsweep.functions.rules import is_purchase
from tillsweep.functions.times import truncate_to_date, month_of
from tillsweep.operators.calendar import Period
from tillsweep.operators.joins import with_merchant_id
from tillsweep.sources.store import Store, Table

# 2^14 HyperLogLog registers give a 0.8% standard error in 8 KiB. Small sets use far less memory.
HLL_PRECISION = 14
ROLLING_DAYS = (1, 7, 30)

QUANTILE_PERCENTS = (50, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Tracking this many keys bounds each count's error to 0.1% of the total rows. A 0.75% threshold
# therefore reports every key with at least 1% of the rows, and none with under 0.5%.
TRACKED_KEYS = 3_000
HEAVY_HITTER_SHARE = 0.0075
_MERGE_GROUPS = 256

CARD_SKETCHES = Table(
    "card_sketches",
    {
        "merchant_id": "bigint",
        "month_start": "date",
        "txn_count": "bigint",
        "cards": "binary",
    },
    key=("merchant_id", "month_start"),
)


def store_card_sketches(
    store: Store, transactions: DataFrame, owners: DataFrame
) -> DataFrame:
    """Upsert an HLL sketch of card IDs per merchant and month, and return all stored sketches.

    Pass complete months, since each overwrites its existing sketch. Other months are unchanged.
    """
    by_terminal = (
        transactions.where(all_not_null("card_id", "txn_ts"))
        .groupBy("terminal_id", month_of("txn_ts").alias("month_start"))
        .agg(count("*").alias("txn_count"), _card_sketch())
    )
    sketches = (
        by_terminal.join(owners, "terminal_id")
        .groupBy("merchant_id", "month_start")
        .agg(
            F.sum("txn_count").alias("txn_count"), hll_union_agg("cards").alias("cards")
        )
    )
    store.upsert(CARD_SKETCHES, sketches)
    store.commit()
    return store.read(CARD_SKETCHES)


def estimate_cards_per_merchant(sketches: DataFrame) -> DataFrame:
    """Estimate each merchant's distinct cards per month and over `all` months from the sketches."""
    periods = array(date_format("month_start", "yyyy-MM"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("merchant_id", "period")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            _estimate_distinct(col("cards")).alias("approx_cards"),
        )
    )


def estimate_rolling_active_cards(
    feed: DataFrame, period: Period, window_days: tuple[int, ...] = ROLLING_DAYS
) -> DataFrame:
    """Estimate distinct cards over trailing windows of `window_days` for each day of the period.

    Rows are aggregated once into daily sketches; only the sketches are exploded across windows.
    """
    lookback_days = max(window_days) - 1
    estimates = (
        _estimate_distinct(when(col("age") < days, col("cards"))).alias(
            f"cards_{days}d"
        )
        for days in window_days
    )
    in_range = Period(period.first - timedelta(lookback_days), period.last).covers(
        "txn_ts"
    )
    rolling_counts = (
        feed.where(all_not_null("card_id") & in_range)
        .groupBy(truncate_to_date("txn_ts").alias("day"))
        .agg(_card_sketch())
        .withColumn("age", explode(sequence(lit(0), lit(lookback_days))))
        .groupBy(date_add("day", "age").alias("business_date"))
        .agg(*estimates)
    )
    return (
        period.calendar(feed.sparkSession)
        .join(rolling_counts, "business_date", "left")
        .fillna(0)
    )


def estimate_amount_quantiles(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Return min, max and approximate purchase quantiles per merchant, to set terminal limits."""
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]
    return (
        with_merchant_id(transactions.where(is_purchase()), owners)
        .groupBy("merchant_id")
        .agg(
            count("*").alias("txn_count"),
            F.min("amount_cents").alias("min_cents"),
            F.max("amount_cents").alias("max_cents"),
            percentile_approx("amount_cents", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {
                f"p{p}_cents": col("quantiles")[i]
                for i, p in enumerate(QUANTILE_PERCENTS)
            }
        )
        .drop("quantiles")
    )


def find_heavy_hitters(feed: DataFrame) -> DataFrame:
    """Find the cards and terminals that account for about 1% or more of the feed's rows.

    Each task builds a frequent-items sketch per key kind. These are merged in two stages so that
    no single task has to merge every sketch in the cluster.
    """
    keys = stack(lit(2), lit("card"), "card_id", lit("terminal"), "terminal_id")
    sketch = expr(f"approx_top_k_accumulate(key_value, {TRACKED_KEYS})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {TRACKED_KEYS})")
    top_k = expr(f"approx_top_k_estimate(sketch, {TRACKED_KEYS})")
    return (
        feed.select(
            pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group"),
            keys.alias("key_kind", "key_value"),
        )
        .where(all_not_null("key_value"))
        .groupBy("key_kind", "merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("key_kind")
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(
            "key_kind", inline(top_k).alias("key_value", "approx_rows"), "total_rows"
        )
        .where(col("approx_rows") >= col("total_rows") * HEAVY_HITTER_SHARE)
    )


def _card_sketch() -> Column:
    """Build an HLL sketch of card IDs, hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(xxhash64("card_id"), HLL_PRECISION).alias("cards")


def _estimate_distinct(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))
