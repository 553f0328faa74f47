"""One-day forecast of hourly trade counts per symbol, for ingestion capacity planning.

The forecast is a weighted average of two estimates: the symbol's mean count for that hour, and the
market's mean count times the symbol's mean share, which is more stable for low-volume symbols. Each
mean is trimmed of its highest and lowest training day, so one spike or outage doesn't skew the forecast.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import timestamp_literal, utc_date
from tapeline.operators.filters import filter_before, filter_since
from tapeline.plans.models.evaluation import Forecast, evaluate
from tapeline.scratch import materialize

TRAINING_DAYS = 9

# Trimmed mean hourly count at which the symbol-level and market-level estimates have equal weight.
EQUAL_WEIGHT_COUNT = 50


def forecast_hourly_load(
    trades: DataFrame, day: date, training_days: int = TRAINING_DAYS
) -> Forecast:
    """Forecast trade counts for the 24 hours of ``day`` for every symbol in the training period.

    Errors are in trades per hour. The baseline is the symbol's mean count for the same hour of day.
    """
    start = datetime.combine(day, time())
    in_range = filter_before(
        filter_since(trades, start - timedelta(training_days)), start + timedelta(1)
    )
    day_and_hour = utc_date("trade_time").alias("day"), F.hour("trade_time").alias(
        "hour"
    )
    counts = materialize(
        in_range.groupBy("symbol", *day_and_hour).count(), "hourly-counts"
    )
    actual = counts.filter(F.col("day") == day).select(
        "symbol", "hour", F.col("count").alias("actual_count")
    )
    scored = (
        _predict(counts.filter(F.col("day") < day), training_days)
        .join(actual, ["symbol", "hour"], "left")
        .fillna({"actual_count": 0})
        .withColumn(
            "hour_start",
            timestamp_literal(start) + F.make_dt_interval(hours=F.col("hour")),
        )
    )
    return evaluate(
        "Hourly load",
        materialize(scored, "load-forecast"),
        ["symbol", "hour_start", "actual_count", "predicted_count"],
        miss=F.col("predicted_count") - F.col("actual_count"),
        baseline_miss=F.col("mean_count") - F.col("actual_count"),
    )


def _predict(history: DataFrame, days: int) -> DataFrame:
    symbol_means = history.groupBy("symbol", "hour").agg(
        _trimmed_daily_mean(F.col("count"), days).alias("own_count"),
        (F.sum("count") / days).alias("mean_count"),
    )
    market_counts = history.groupBy("day", "hour").agg(F.sum("count").alias("count"))
    market_means = market_counts.groupBy("hour").agg(
        _trimmed_daily_mean(F.col("count"), days).alias("market_count")
    )
    shares = (
        history.groupBy("symbol", "day")
        .agg(F.sum("count").alias("count"))
        .join(history.groupBy("day").agg(F.sum("count").alias("day_total")), "day")
        .groupBy("symbol")
        .agg(
            _trimmed_daily_mean(F.col("count") / F.col("day_total"), days).alias(
                "share"
            )
        )
    )
    symbol_weight = F.col("own_count") / (F.col("own_count") + EQUAL_WEIGHT_COUNT)
    prediction = symbol_weight * F.col("own_count") + (1 - symbol_weight) * F.col(
        "share"
    ) * F.col("market_count")
    return (
        shares.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(market_means, "hour", "left")
        .join(symbol_means, ["symbol", "hour"], "left")
        .fillna(0.0)
        .select("symbol", "hour", "mean_count", prediction.alias("predicted_count"))
    )


def _trimmed_daily_mean(value: Column, days: int) -> Column:
    """Return the mean of a daily value, excluding the highest and lowest day. Missing days count as 0."""
    if days < 3:
        return F.sum(value) / days
    min_value = F.when(F.count(value) == days, F.min(value)).otherwise(0)
    return F.greatest(F.sum(value) - F.max(value) - min_value, F.lit(0)) / (days - 2)
