"""Queries that build the marts and dashboard datasets from a snapshot directory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tapeline.functions.times import MINUTE
from tapeline.operators.bars import mean_prices
from tapeline.plans.marts import series, templates, ten_second, views
from tapeline.plans.marts.requests import compute_request_period_stats
from tapeline.sources import snapshot
from tapeline.sources.snapshot import AS_OF


def mart_10s(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, period_hours: int = 24
) -> DataFrame:
    """Build the stand dashboard's mart: 10-second prices, 120-row moving averages, spreads and last-hour counts."""
    return ten_second.ten_second_mart(
        snapshot.read(spark, data_dir, "stand_trades"), as_of, period_hours
    )


def mart_10s_nan_filled(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, period_hours: int = 24
) -> DataFrame:
    """Build the legacy 10-second mart, where a missing price is NaN and propagates to the next 119 averages."""
    trades = snapshot.read(spark, data_dir, "stand_trades")
    return ten_second.ten_second_mart(trades, as_of, period_hours, nan_fill=True)


def stand_price_chart(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, period_hours: int = 24
) -> DataFrame:
    """Return the stand dashboard's price and moving-average series in Moscow time, with labels and axis range."""
    trades = snapshot.read(spark, data_dir, "stand_trades")
    return views.build_labelled_price_lines(
        ten_second.compute_coin_series(trades, as_of, period_hours)
    )


def spread_chart_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, period_hours: int = 24
) -> DataFrame:
    """Return the stand dashboard's BTC-ETH and BTC-XRP spread series, with labels and axis range."""
    trades = snapshot.read(spark, data_dir, "stand_trades")
    return views.spread_lines(
        ten_second.compute_mart_prices(trades, as_of, period_hours)
    )


def kpi_snapshot_10s(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, period_hours: int = 24
) -> DataFrame:
    """Return the stand dashboard's latest KPIs as numbers and dollar-formatted strings."""
    return views.stand_kpis(mart_10s(spark, data_dir, as_of, period_hours))


def record_count_histogram(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the last hour's records per coin for the stand dashboard."""
    return views.build_count_bars(snapshot.read(spark, data_dir, "stand_trades"), as_of)


def mart_debug(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, period_hours: int = 24
) -> DataFrame:
    """Return the first row and the last 100 rows of the 10-second mart, with its row count and time span."""
    return views.debug_rows(mart_10s(spark, data_dir, as_of, period_hours))


def mart_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, period_hours: int = 24
) -> DataFrame:
    """Return the row count and time range of the 10-second mart."""
    return views.profile(mart_10s(spark, data_dir, as_of, period_hours))


def dashboard_request_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dashboard request's time range and the number of trades in it."""
    tables = (
        snapshot.read(spark, data_dir, name)
        for name in ("dashboard_requests", "crypto_trades", "stand_trades")
    )
    return compute_request_period_stats(*tables)


def bucket_avg_price(
    spark: SparkSession, data_dir: str, width_seconds: int = MINUTE
) -> DataFrame:
    """Compute the mean price and trade count per symbol and time bucket."""
    return mean_prices(snapshot.read(spark, data_dir, "crypto_trades"), width_seconds)


def bucket_avg_price_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 10-second mean prices over all of ``stand_trades``, with one column for each of the three coins."""
    return ten_second.compute_bucket_prices(
        ten_second.aggregate_bucket_totals(
            snapshot.read(spark, data_dir, "stand_trades")
        )
    )


def moving_avg_60(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main mart's 60-row moving average for every symbol over the full history."""
    return series.traded_minute_averages(
        snapshot.read(spark, data_dir, "crypto_trades")
    )


def moving_avg_120(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, period_hours: int = 24
) -> DataFrame:
    """Compute the stand dashboard's 120-row moving average for every symbol on the shared time grid."""
    return series.compute_stand_moving_averages(
        snapshot.read(spark, data_dir, "stand_trades"), as_of, period_hours
    )


def format_trade_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trades with timestamps and prices formatted for the dashboards."""
    return views.format_trades_for_display(
        snapshot.read(spark, data_dir, "crypto_trades")
    )


def parameterised_query(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, period_hours: int = 168
) -> DataFrame:
    """Summarise each symbol's trades using an SQL template with the table and period as bind parameters."""
    with templates.as_view(
        snapshot.read(spark, data_dir, "crypto_trades")
    ) as view_name:
        return templates.run_template(
            spark, templates.PERIOD_SUMMARY, view_name, as_of, period_hours
        )
