"""Test holdout forecast accuracy against baselines, absence of data leakage, regime clustering and anomaly detection."""

import math
import os
import random
from datetime import date, datetime
from unittest.mock import ANY

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeline.functions.times import timestamp_literal
from tapeline.plans.models import queries
from tapeline.plans.models.anomalies import unusual_minutes
from tapeline.plans.models.expected_sql import (
    LOAD_BASELINE,
    PRICE_BASELINE,
    TRADED_HOURS,
)
from tapeline.plans.models.load_forecast import forecast_hourly_load
from tapeline.plans.models.price_forecast import forecast_next_close
from tapeline.plans.models.regimes import hourly_regimes, refine_centroids
from tapeline.sources import layouts, snapshot
from tests.build import BTC, ETH, XRP, at, rows, make_trades
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples

HOLDOUT_START = datetime(2025, 1, 2)


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def market_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_price_forecast_is_as_good_as_baseline(spark, market_dir):
    def compute_log_mae(table):
        return np.abs(
            np.log(np.divide(table["predicted_close"], table["next_close"]))
        ).mean()

    forecast = forecast_next_close(
        snapshot.read(spark, market_dir, "crypto_trades"), HOLDOUT_START
    )
    predictions = forecast.predictions.toArrow()
    baseline = run_sql(PRICE_BASELINE, market_dir)
    assert_same_rows(
        predictions.drop_columns("predicted_close"),
        baseline.drop_columns("predicted_close"),
    )
    assert compute_log_mae(predictions) <= 1.01 * compute_log_mae(baseline)
    assert (forecast.error, forecast.baseline_error) == pytest.approx(
        (compute_log_mae(predictions), compute_log_mae(baseline))
    )


def test_load_forecast_is_as_good_as_baseline(spark, market_dir):
    def compute_mae(table):
        return np.abs(
            np.subtract(table["predicted_count"], table["actual_count"])
        ).mean()

    forecast = forecast_hourly_load(
        snapshot.read(spark, market_dir, "crypto_trades"), HOLDOUT_START.date()
    )
    predictions = forecast.predictions.toArrow()
    baseline = run_sql(LOAD_BASELINE, market_dir)
    assert_same_rows(
        predictions.drop_columns("predicted_count"),
        baseline.drop_columns("predicted_count"),
    )
    assert np.min(predictions["predicted_count"]) >= 0
    assert compute_mae(predictions) <= 1.05 * compute_mae(baseline)
    assert (forecast.error, forecast.baseline_error) == pytest.approx(
        (compute_mae(predictions), compute_mae(baseline))
    )


@pytest.mark.parametrize(
    ("minutes_per_jump", "start"),
    [(1, 100), (4, 1000)],
    ids=["bad prints", "lasting jumps"],
)
def test_price_forecast_learns_whether_outlier_close_persists(
    spark, minutes_per_jump, start
):
    trades = [
        (ETH, 1000 if 10 <= minute % 20 < 10 + minutes_per_jump else 100, at(minute))
        for minute in range(200)
    ]
    predictions_df = forecast_next_close(
        make_trades(spark, trades), at(180)
    ).predictions
    assert dict(collect_sorted_tuples(predictions_df, "minute", "predicted_close"))[
        at(190)
    ] == pytest.approx(start)


def test_price_forecast_has_no_lookahead_bias(spark, awkward_dir):
    def predict_before_cutoff(df):
        predictions_df = forecast_next_close(df, HOLDOUT_START).predictions
        return (
            predictions_df.filter(F.col("minute") < cutoff).drop("next_close").toArrow()
        )

    cutoff = timestamp_literal(datetime(2025, 1, 2, 0, 20))
    trades_df = snapshot.read(spark, awkward_dir, "crypto_trades")
    perturbed_df = trades_df.withColumn(
        "price",
        F.col("price") * F.when(F.col("trade_time") >= cutoff, 1.02).otherwise(1),
    )
    expected = predict_before_cutoff(trades_df)
    assert expected.num_rows and np.isfinite(np.log(expected["predicted_close"])).all()
    assert_same_rows(predict_before_cutoff(perturbed_df), expected)


def test_holdout_data_does_not_leak_into_load_forecast(spark, awkward_dir):
    trades_df = snapshot.read(spark, awkward_dir, "crypto_trades")
    with_holdout_df, without_holdout_df = (
        forecast_hourly_load(df, HOLDOUT_START.date()).predictions.drop("actual_count")
        for df in (
            trades_df,
            trades_df.filter(F.col("trade_time") < timestamp_literal(HOLDOUT_START)),
        )
    )
    assert_same_rows(with_holdout_df, without_holdout_df)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_regimes_are_clusters_ordered_by_price_range(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = queries.trading_regime_clusters(spark, data_dir).toArrow()
    assert_same_rows(actual.drop_columns("regime"), run_sql(TRADED_HOURS, data_dir))

    features = np.column_stack(
        [
            np.log(actual["activity"]),
            np.log1p(10_000 * np.subtract(actual["range_ratio"], 1)),
        ]
    )
    features /= features.std(axis=0)
    regimes = actual["regime"].to_numpy()
    assert set(regimes) == {0, 1, 2, 3}
    centroids = np.array(
        [features[regimes == regime].mean(axis=0) for regime in range(4)]
    )
    nearest_centroid_ids = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    assert np.mean(nearest_centroid_ids == regimes) >= 0.98


def test_distinct_hours_get_separate_regimes_when_fewer_than_clusters(spark):
    highs = [1, 1, 3, 2]
    trades = [
        (BTC, price, at(60 * hour))
        for hour, high in enumerate(highs)
        for price in (1, high)
    ]
    regime_rows = collect_sorted_tuples(
        hourly_regimes(make_trades(spark, trades)), "hour_start", "regime"
    )
    assert [regime for _, regime in regime_rows] == [0, 0, 2, 1]


def test_empty_cluster_centroids_are_replaced(spark):
    corners = [(0.0, 0.0), (9.0, 1.0), (0.0, 8.0), (9.0, 9.0)]
    points = [(x + shift, y, 1) for x, y in corners for shift in (-0.1, 0.1)]
    centroids = refine_centroids(
        rows(spark, "x double, y double, count bigint", points),
        [(4.0, 4.0), (99.0, 99.0)],
        4,
    )
    assignments = [
        min(range(4), key=lambda cluster_id: math.dist(centroids[cluster_id], (x, y)))
        for x, y, _ in points
    ]
    assert assignments == [0, 0, 1, 1, 2, 2, 3, 3]


def test_injected_anomalies_rank_highest(spark):
    rng = random.Random(3)
    trades, log_return = [], 0.0
    for minute in range(400):
        log_return += rng.gauss(0, 0.004)
        for symbol in (BTC, ETH, XRP):
            drift = 0.008 if symbol == XRP and minute >= 300 else 0
            price = 100 * math.exp(log_return + drift + rng.gauss(0, 0.0002))
            trades.append((symbol, price, rng.uniform(1, 2), at(minute, 30)))
    trades += [
        (ETH, 250.0, 0.01, at(100)),
        (BTC, trades[3 * 200][1], 900.0, at(200)),
        ("NEWUSDT", 1.0, 1e9, at(5)),
    ]
    top_anomalies = (
        unusual_minutes(rows(spark, layouts.TRADES.fields, trades))
        .orderBy("place")
        .take(3)
    )
    assert {(row.symbol, row.minute, row.reason) for row in top_anomalies} == {
        (ETH, at(100), "price"),
        (BTC, at(200), "volume"),
        (XRP, at(300), "spread"),
    }
    assert [(row.trade_date, row.place) for row in top_anomalies] == [
        (date(2025, 1, 2), rank) for rank in (1, 2, 3)
    ]
    assert top_anomalies[0].score >= top_anomalies[1].score >= top_anomalies[2].score


def test_returns_all_daily_anomalies_and_flags_new_symbol(spark):
    injected = {
        (ETH, minute): "volume" if minute % 40 else "price"
        for minute in range(20, 1420, 20)
    }
    injected |= {(XRP, minute): "volume" for minute in range(20, 1220, 40)} | {
        ("NEWUSDT", 8): "price"
    }
    symbol_minutes = [
        (symbol, minute) for symbol in (BTC, ETH, XRP) for minute in range(1440)
    ]
    trades = [
        (
            symbol,
            100.0 * (1 + (anomaly_type == "price")),
            1000.0 if anomaly_type == "volume" else 1.0,
            at(minute - 600),
        )
        for symbol, minute in [
            *symbol_minutes,
            *(("NEWUSDT", minute) for minute in range(10)),
        ]
        for anomaly_type in [injected.get((symbol, minute))]
    ]
    anomalies_df = unusual_minutes(rows(spark, layouts.TRADES.fields, trades))
    assert collect_sorted_tuples(anomalies_df, "place") == list(zip(range(1, 102)))
    assert collect_sorted_tuples(
        anomalies_df, "symbol", "minute", "reason", "thin_history"
    ) == sorted(
        (
            symbol,
            at(minute - 600),
            ANY if anomaly_type == "price" else anomaly_type,
            symbol == "NEWUSDT",
        )
        for (symbol, minute), anomaly_type in injected.items()
    )


def test_btc_outlier_does_not_trigger_spread_anomalies_for_other_symbols(spark):
    trades = [
        (symbol, 100, at(minute)) for symbol in (BTC, ETH, XRP) for minute in range(60)
    ]
    anomalies_df = unusual_minutes(
        make_trades(spark, [*trades, (BTC, 1000, at(30, 59))])
    )
    assert collect_sorted_tuples(anomalies_df, "symbol", "minute") == [(BTC, at(30))]


@pytest.mark.parametrize(
    "query",
    [
        queries.next_minute_price_forecast,
        queries.hourly_load_forecast,
        queries.trading_regime_clusters,
        queries.unusual_minute_detection,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
