"""Tests that models are accurate on holdout data and that it does not leak into training."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.helpers import (
    assert_same_rows,
    parse_ts,
    connect_duckdb,
    make_df,
    collect_rows,
)
from tests.schemes import make_txn
from tillsweep.plans.models import (
    anomalies,
    classifier,
    forecast,
    late_arrivals,
    misuse,
    queries,
    segments,
)
from tillsweep.plans.models.supervised import DEFAULT_SCORE
from tillsweep.sources.schemas import FEED, TERMINALS, TRANSACTIONS, TXN_REVIEWS
from tillsweep.sources.store import Store
from tillsweep.sources.tables import Tables
from tillsweep.sql_checks import render_check_sql

PURCHASES_FROM_CLAUSE = f"FROM ({render_check_sql('merchant_transactions')}) WHERE amount_cents > 0 AND txn_ts NOTNULL"
HOLDOUT_START = date(2024, 2, 20)


@pytest.fixture(scope="module")
def tables(spark, sample_data):
    return Tables(spark, str(sample_data / "sf0.1"))


def test_classifier_ranks_holdout_cards_without_label_leakage(spark, tables, store_dir):
    store = Store(spark, store_dir)
    scores_df = classifier.train_and_score(
        store, tables.transactions, tables.card_reviews, HOLDOUT_START
    )
    cards_pdf = scores_df.join(tables.card_reviews, "card_id", "left").toPandas()
    assert (
        len(cards_pdf)
        == tables.transactions.select("card_id").dropna().distinct().count()
    )
    assert cards_pdf.fraud_score.between(0, 1).all()
    test_pdf = cards_pdf[cards_pdf.review_set == "test"]
    fraud_scores, cleared_scores = (
        test_pdf.fraud_score[test_pdf.confirmed_fraud == v].to_numpy() for v in (1, 0)
    )
    auc = (np.sign(fraud_scores[:, None] - cleared_scores).mean() + 1) / 2
    assert auc >= 0.85
    assert collect_rows(store.read(classifier.MODEL_QUALITY).drop("model")) == [
        (len(test_pdf), len(fraud_scores), pytest.approx(auc, abs=0.005))
    ]

    label = col("confirmed_fraud")
    flipped_df = tables.card_reviews.withColumn(
        "confirmed_fraud",
        when(col("reviewed_ts") >= HOLDOUT_START, 1 - label).otherwise(label),
    )
    rescored_df = classifier.train_and_score(
        store, tables.transactions, flipped_df, HOLDOUT_START
    )
    assert_same_rows(rescored_df.collect(), scores_df.collect())


def test_classifier_returns_default_score_without_fraud_labels(
    spark, awkward_data, store_dir
):
    edge_case_tables = Tables(spark, str(awkward_data))
    cleared_df = edge_case_tables.card_reviews.where("confirmed_fraud = 0")
    store = Store(spark, store_dir)
    scores_df = classifier.train_and_score(
        store, edge_case_tables.transactions, cleared_df, HOLDOUT_START
    )
    assert set(collect_rows(scores_df, "fraud_score")) == {(DEFAULT_SCORE,)}


def test_forecast_beats_previous_week_baseline_without_leakage(spark, tables):
    result = collect_rows(queries.merchant_takings_forecast(spark, tables.folder))
    daily_sql = f"SELECT merchant_id, txn_ts::DATE, sum(amount_cents) {PURCHASES_FROM_CLAUSE} GROUP BY ALL"
    revenue = {
        (m, day): cents
        for m, day, cents in connect_duckdb(tables.folder).sql(daily_sql).fetchall()
    }
    first_day = date(2024, 2, 10)
    assert [row[:4] for row in result] == [
        (
            merchant,
            day,
            *(revenue.get((merchant, day - timedelta(lag)), 0) for lag in (0, 7)),
        )
        for merchant in sorted(
            {merchant for merchant, day in revenue if day < first_day}
        )
        for day in (first_day + timedelta(offset) for offset in range(7))
    ]
    actual, baseline, predicted = np.array([row[2:] for row in result]).T
    assert predicted.min() >= 0
    assert np.abs(predicted - actual).sum() <= 0.95 * np.abs(baseline - actual).sum()

    history_df = tables.transactions.where(col("txn_ts") < first_day)
    history_only_result = collect_rows(
        forecast.forecast_week(history_df, tables.owners, first_day)
    )
    assert [row[-1] for row in history_only_result] == list(predicted)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_late_arrival_estimate_uses_only_rows_delivered_before_cutoff(
    spark, sample_data, scale
):
    tables = Tables(spark, str(sample_data / scale))
    result = collect_rows(queries.late_arrival_estimate(spark, tables.folder))
    counts = connect_duckdb(tables.folder).sql("""
        SELECT txn_ts::DATE AS day, count(*) FILTER (download_ts < '2024-01-20'), count(download_ts)
        FROM card_txns WHERE amount_cents > 0 AND day BETWEEN '2024-01-13' AND '2024-01-19'
        GROUP BY ALL ORDER BY ALL
    """)
    assert [row[:3] for row in result] == counts.fetchall()
    observed, final, estimated = np.array([row[1:] for row in result]).T
    assert (estimated >= observed).all()
    assert np.abs(estimated - final).sum() <= 0.5 * np.abs(observed - final).sum()

    cutoff = date(2024, 1, 20)
    delivered_df = tables.transactions.where(col("download_ts") < cutoff)
    delivered_only_result = collect_rows(
        late_arrivals.estimate_late_arrivals(delivered_df, cutoff)
    )
    assert [row[-1] for row in delivered_only_result] == list(estimated)


@pytest.mark.parametrize(
    ("delay", "history"), [(40, range(1, 60)), (100, range(101, 110))]
)
def test_long_delays_are_learned_from_history_despite_bad_timestamps(
    spark, delay, history
):
    cutoff = parse_ts("2024-06-01")
    rows = [
        {
            "txn_ts": cutoff - timedelta(age),
            "download_ts": cutoff + timedelta(lag - age),
        }
        for age in {*range(1, 8), *history}
        for lag in [0, delay] * 20
    ]
    rows += [
        {"txn_ts": parse_ts("1970-01-01"), "download_ts": cutoff - timedelta(n)}
        for n in (1, 2, 3)
    ]
    purchases_df = make_df(
        spark, TRANSACTIONS, [{**row, "amount_cents": 1} for row in rows]
    )
    estimate_df = late_arrivals.estimate_late_arrivals(purchases_df, cutoff.date())
    assert collect_rows(estimate_df.drop("txn_date")) == [(20, 40, 40.0)] * 7


def test_forecast_uses_full_history(spark):
    def predict(old_cents: int) -> float:
        purchases = [("2023-02-10", old_cents)] + [("2024-02-03", 100)] * 50
        df = make_df(
            spark,
            TRANSACTIONS,
            [make_txn(1, 1, day, "T1", 0, cents) for day, cents in purchases],
        )
        forecast_df = forecast.forecast_week(
            df, make_df(spark, TERMINALS, [("T1", 1)]), date(2024, 2, 10)
        )
        return collect_rows(forecast_df)[0][-1]

    assert predict(300) == pytest.approx(2 * predict(100)) and predict(100) > 0


def test_segments_are_compact_and_assign_merchants_to_nearest_centroid(spark, tables):
    result = queries.merchant_segments(spark, tables.folder).collect()
    profiles = connect_duckdb(tables.folder).sql(f"""
        SELECT merchant_id, avg(ln(amount_cents)), avg((isodow(txn_ts) > 5)::INT),
            avg((hour(txn_ts) < 11)::INT), avg((hour(txn_ts) >= 17)::INT)
        {PURCHASES_FROM_CLAUSE} GROUP BY ALL HAVING count(*) >= 20
    """)
    assert_same_rows([row[:-1] for row in result], profiles.fetchall())
    points, labels = np.array([row[1:-1] for row in result]), np.array(
        [row[-1] for row in result]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(6)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


@pytest.mark.parametrize(
    ("amounts", "distinct"), [([500], 1), ([500, 500], 1), ([5, 5, 900], 2)]
)
def test_segmentation_handles_fewer_distinct_profiles_than_segments(
    spark, amounts, distinct
):
    rows = [
        make_txn(n, 1, "2024-01-01", f"T{n}", 0, amount)
        for n, amount in enumerate(amounts)
    ] * 20
    owners_df = make_df(spark, TERMINALS, [(f"T{n}", n) for n in range(3)])
    result = collect_rows(
        segments.segment_merchants(make_df(spark, TRANSACTIONS, rows), owners_df),
        "segment",
    )
    assert (len(result), len(set(result))) == (len(amounts), distinct)


def test_anomaly_scores_rank_reviewed_misuse_above_cleared_transactions(spark, tables):
    partner_df = tables.partner_transactions
    reviews_df = tables.transaction_reviews
    scored_pdf = (
        anomalies.compute_anomaly_scores(partner_df, tables.owners)
        .join(reviews_df, "txn_id")
        .toPandas()
    )
    misuse_scores, cleared_scores = (
        scored_pdf.anomaly_score[scored_pdf.confirmed_misuse == v].values
        for v in (1, 0)
    )
    assert (misuse_scores[:, None] > cleared_scores).mean() > 0.7


def test_injected_misuse_gets_highest_anomaly_scores(spark, slicing):
    rng = random.Random(0)
    start = parse_ts("2024-01-01 09:00")
    normal_txns = [
        make_txn(
            n,
            n % 20,
            str(start + timedelta(n // 20)),
            f"T{n % 4}",
            0,
            rng.randrange(400, 600),
        )
        for n in range(600)
    ]
    anomalous_txns = [
        make_txn(1001, 1, "2024-01-05 10:00", "T1", 0, 40_000),
        make_txn(1002, 2, "2024-01-06 03:00", "T2", 0, 500),
        make_txn(1003, 3, "2024-01-07 09:00:02", "T0", 0, 500),
    ]
    incomplete_txns = [
        {"txn_id": 2001},
        make_txn(2002, 99, "2024-01-08 09:00", "unknown", 0, -500),
    ]
    transactions_df = make_df(
        spark, TRANSACTIONS, normal_txns + anomalous_txns + incomplete_txns
    )
    owners_df = make_df(spark, TERMINALS, [(f"T{n}", n // 2) for n in range(4)])
    scored_df = anomalies.compute_anomaly_scores(transactions_df, owners_df)
    ranked = collect_rows(scored_df, "anomaly_score", "txn_id", "main_signal")

    assert len(ranked) == 605
    assert all(0 <= score < float("inf") for score, _, _ in ranked)
    assert {txn_id: signal.partition("_")[2] for _, txn_id, signal in ranked[-3:]} == {
        1001: "amount",
        1002: "hour",
        1003: "pace",
    }


def test_mistyped_amounts_in_sample_data_score_as_anomalies(spark, tables):
    scores_df = queries.transaction_anomaly_scores(spark, tables.folder)
    scored_pdf = scores_df.select("amount_cents", "anomaly_score").toArrow().to_pandas()
    assert scored_pdf.anomaly_score.count() == tables.transactions.count()
    outliers_pdf = scored_pdf[scored_pdf.amount_cents >= 500_000]
    assert outliers_pdf.anomaly_score.min() > scored_pdf.anomaly_score.quantile(0.99)


def test_misuse_scores_rank_holdout_disputes_without_label_leakage(
    spark, tables, store_dir
):
    store = Store(spark, store_dir)
    reviews_df = tables.transaction_reviews
    label = col("confirmed_misuse")
    flipped_df = reviews_df.withColumn(
        "confirmed_misuse",
        when(col("reviewed_ts") >= HOLDOUT_START, 1 - label).otherwise(label),
    )
    partner_df = tables.partner_transactions
    scores_df = misuse.train_and_score(
        store, partner_df, tables.owners, flipped_df, HOLDOUT_START
    )
    scored_pdf = scores_df.join(reviews_df, "txn_id", "left").toArrow().to_pandas()
    assert scored_pdf.txn_id.nunique() == len(scored_pdf) == partner_df.count()
    assert scored_pdf.misuse_score.between(0, 1).all()

    test_pdf = scored_pdf[scored_pdf.review_set == "test"]
    assert (
        test_pdf.reviewed_ts.min()
        > scored_pdf[scored_pdf.review_set == "train"].reviewed_ts.max()
    )
    misuse_scores, cleared_scores = (
        test_pdf.misuse_score[test_pdf.confirmed_misuse == v].values for v in (1, 0)
    )
    auc = (misuse_scores[:, None] > cleared_scores).mean()
    assert auc >= 0.9
    assert collect_rows(store.read(misuse.MODEL_QUALITY).drop("model")) == [
        (len(test_pdf), len(cleared_scores), pytest.approx(1 - auc, abs=0.005))
    ]


def test_misuse_features_capture_bursts_and_are_zero_for_null_card_ids(spark, slicing):
    rows = [
        make_txn(1, 1, "2024-01-01 09:00:00", "T1", 0, 500),
        make_txn(2, 1, "2024-01-02 09:00:00", "T1", 0, 500),
        make_txn(3, 1, "2024-01-02 09:00:59", "T2", 0, 9000),
        {"txn_id": 4, "txn_ts": parse_ts("2024-01-02 09:00:00"), "terminal_id": "T1"},
        {"txn_id": 5, "txn_ts": parse_ts("2024-01-02 09:00:01"), "terminal_id": "T2"},
        {"txn_id": 6},
    ]
    owners_df = make_df(spark, TERMINALS, [("T1", 1), ("T2", 1)])
    features_df = misuse.build_misuse_features(make_df(spark, FEED, rows), owners_df)
    log_60 = pytest.approx(math.log(60))
    log_2 = pytest.approx(math.log(2))
    columns = "txn_id", "haste_before", "haste_after", "unfamiliarity", "day_uses"
    assert collect_rows(features_df, *columns) == [
        (1, 0, 0, 0.5, 0),
        (2, 0, log_60, 0.5, log_2),
        (3, log_60, 0, 1, log_2),
        (4, 0, 0, 0, 0),
        (5, 0, 0, 0, 0),
        (6, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("ids", [[], [1]])
def test_misuse_model_returns_default_score_without_labels(spark, store_dir, ids):
    transactions_df = make_df(spark, FEED, [{"txn_id": txn_id} for txn_id in ids])
    owners_df = make_df(spark, TERMINALS, [])
    reviews_df = make_df(spark, TXN_REVIEWS, [])
    store = Store(spark, store_dir)
    scores_df = misuse.train_and_score(
        store, transactions_df, owners_df, reviews_df, HOLDOUT_START
    )
    assert collect_rows(scores_df) == [
        (txn_id, "none", DEFAULT_SCORE) for txn_id in ids
    ]
