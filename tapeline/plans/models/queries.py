"""Model queries over a snapshot directory's serving table."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from tapeline.plans.models import (
    anomalies,
    fits,
    load_forecast,
    price_forecast,
    regimes,
)
from tapeline.sources import snapshot

# The snapshot's last full day. Forecasts are trained on the days before it and evaluated on it.
HELD_OUT_DAY = snapshot.AS_OF.date() - timedelta(days=1)


def hedge_ratio_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's hedge ratio against BTC from minute returns."""
    return fits.hedge_ratios(snapshot.read(spark, data_dir, "crypto_trades"))


def spread_mean_reversion_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean reversion speed of each USDT market's relative spread to BTC."""
    return fits.mean_reversion(snapshot.read(spark, data_dir, "crypto_trades"))


def next_minute_price_forecast(
    spark: SparkSession, data_dir: str, day: date = HELD_OUT_DAY
) -> DataFrame:
    """Return each symbol's predicted and actual next-minute close, from the held-out day onwards."""
    trades = snapshot.read(spark, data_dir, "crypto_trades")
    return price_forecast.forecast_next_close(
        trades, datetime.combine(day, time())
    ).predictions


def hourly_load_forecast(
    spark: SparkSession, data_dir: str, day: date = HELD_OUT_DAY
) -> DataFrame:
    """Return each symbol's predicted and actual hourly trade counts on the held-out day."""
    return load_forecast.forecast_hourly_load(
        snapshot.read(spark, data_dir, "crypto_trades"), day
    ).predictions


def trading_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster every symbol's trading hours into four regimes, from low to high volatility."""
    return regimes.hourly_regimes(snapshot.read(spark, data_dir, "crypto_trades"))


def unusual_minute_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's minutes that deviate most from their symbol's normal price, volume and spread."""
    return anomalies.unusual_minutes(snapshot.read(spark, data_dir, "crypto_trades"))
