"""Market analytics queries over a snapshot directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapeline.plans.analytics import correlation, orders, prices, risk, spreads
from tapeline.sources import snapshot
from tapeline.sources.snapshot import AS_OF


def ohlcv_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minute, hourly and daily OHLCV candles with VWAP for every symbol."""
    return prices.candles(snapshot.read(spark, data_dir, "crypto_trades"))


def filled_price_grid(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, period_hours: int = 24
) -> DataFrame:
    """Build a minute price series per symbol, forward-filling gaps with the last known price."""
    return prices.build_forward_filled_grid(
        snapshot.read(spark, data_dir, "crypto_trades"), as_of, period_hours
    )


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten symbols with the largest price moves per day in Moscow time."""
    return prices.top_movers(snapshot.read(spark, data_dir, "crypto_trades"))


def clipped_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean prices with outliers removed by sigma clipping."""
    return prices.clipped_hourly_means(snapshot.read(spark, data_dir, "crypto_trades"))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of trade size per symbol and day."""
    return prices.trade_size_quantiles(snapshot.read(spark, data_dir, "crypto_trades"))


def approx_distinct_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct prices per symbol, by day and over the full history."""
    return prices.distinct_price_levels(snapshot.read(spark, data_dir, "crypto_trades"))


def taker_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly buy and sell order flow, using market orders reconstructed from the feed's fills."""
    return orders.compute_hourly_order_flow(
        snapshot.read(spark, data_dir, "feed_frames")
    )


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value at risk and expected shortfall from the prior week, and count breaches, per symbol and day."""
    return risk.value_at_risk(snapshot.read(spark, data_dir, "crypto_trades"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realised volatility from its minute returns."""
    return risk.daily_volatility(snapshot.read(spark, data_dir, "crypto_trades"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown."""
    return risk.deepest_drawdowns(snapshot.read(spark, data_dir, "crypto_trades"))


def trade_level_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread to BTC as of each trade in the other USDT markets."""
    return spreads.spread_at_each_trade(snapshot.read(spark, data_dir, "crypto_trades"))


def pair_spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spread statistics for all pairs of USDT markets."""
    return spreads.daily_pair_spreads(snapshot.read(spark, data_dir, "crypto_trades"))


def cross_rate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each BTC- or ETH-quoted market with the cross rate implied by the matching USDT markets."""
    return spreads.cross_rates(snapshot.read(spark, data_dir, "crypto_trades"))


def spread_band_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minutes in which the BTC-ETH or BTC-XRP spread is outside its rolling band."""
    return spreads.band_alerts(snapshot.read(spark, data_dir, "crypto_trades"))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of minute returns for all symbol pairs."""
    return correlation.return_correlations(
        snapshot.read(spark, data_dir, "crypto_trades")
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols that are linked, directly or transitively, by strong return correlations."""
    return correlation.clusters(snapshot.read(spark, data_dir, "crypto_trades"))
