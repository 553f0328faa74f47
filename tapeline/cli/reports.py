"""Read-only commands that print or export a result."""

import inspect
from datetime import timedelta
from pathlib import Path
from typing import Annotated

from pyspark.sql import DataFrame, SparkSession

from tapeline.cli.options import (
    AsOf,
    FeedSource,
    LakeDir,
    LegacyLayout,
    OnStand,
    PeriodHours,
    ServingDir,
    StandDir,
    TargetDir,
)
from tapeline.cli.streams import LIVE_TABLES
from tapeline.functions.times import DAY, as_utc, floor_to_bucket
from tapeline.plans.analytics import correlation, orders, prices, risk, spreads, trends
from tapeline.plans.analytics import queries as analytics_queries
from tapeline.plans.marts import minute, templates, ten_second, views
from tapeline.plans.marts import queries as mart_queries
from tapeline.plans.models import (
    anomalies,
    fits,
    load_forecast,
    price_forecast,
    regimes,
)
from tapeline.plans.models import queries as model_queries
from tapeline.plans.quality import queries as quality_queries
from tapeline.plans.quality import trades as trade_checks
from tapeline.plans.stores import queries as store_queries
from tapeline.plans.stores import serving
from tapeline.plans.stores.lake import MANIFEST, list_objects_for_month, replay_month
from tapeline.sources import layouts
from tapeline.sources.feeds import open_feed
from tapeline.sources.lake import read_lake, read_legacy_files
from tapeline.sources.tables import Table
from tapeline.streaming import queries as streaming_queries

DASHBOARD_VIEWS = {
    "mart": lambda mart: mart.orderBy("minute"),
    "price-lines": views.price_lines,
    "spread-lines": views.spread_lines,
    "kpis": views.main_kpis,
    "dollar-kpis": views.stand_kpis,
    "profile": views.profile,
    "debug": views.debug_rows,
}

ANALYSES = {
    "quality": trade_checks.daily_report,
    "outages": trade_checks.outages,
    "price-spikes": trade_checks.price_spikes,
    "candles": prices.candles,
    "top-movers": prices.top_movers,
    "clipped-means": prices.clipped_hourly_means,
    "trade-sizes": prices.trade_size_quantiles,
    "price-levels": prices.distinct_price_levels,
    "clock-hour-averages": trends.clock_hour_averages,
    "exponential-averages": trends.exponential_averages,
    "crossovers": trends.crossovers,
    "crossover-backtest": trends.backtest_crossovers,
    "value-at-risk": risk.value_at_risk,
    "volatility": risk.daily_volatility,
    "drawdowns": risk.deepest_drawdowns,
    "trade-spreads": spreads.spread_at_each_trade,
    "pair-spreads": spreads.daily_pair_spreads,
    "cross-rates": spreads.cross_rates,
    "band-alerts": spreads.band_alerts,
    "correlations": correlation.return_correlations,
    "clusters": correlation.clusters,
    "hedge-ratios": fits.hedge_ratios,
    "mean-reversion": fits.mean_reversion,
    "regimes": regimes.hourly_regimes,
    "unusual-minutes": anomalies.unusual_minutes,
}

SNAPSHOT_QUERIES = {
    name: function
    for module in (
        mart_queries,
        store_queries,
        quality_queries,
        analytics_queries,
        model_queries,
        streaming_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def minute_mart(
    spark: SparkSession,
    table: ServingDir,
    as_of: AsOf = None,
    period_hours: PeriodHours = 24,
    whole_minutes: Annotated[
        bool, "leave out the minute that the period's start cuts in two"
    ] = False,
    zero_fill: Annotated[
        bool, "show 0 for a coin that didn't trade instead of dropping the minute"
    ] = False,
) -> DataFrame:
    """Compute per-minute prices, moving averages and spreads for BTC, ETH and XRP."""
    trades = Table(spark, table, layouts.SERVING).read()
    return minute.minute_mart(
        trades, as_of, period_hours, whole_minutes=whole_minutes, zero_fill=zero_fill
    )


def ten_second_mart(
    spark: SparkSession,
    table: StandDir,
    as_of: AsOf = None,
    period_hours: PeriodHours = ten_second.PERIOD_HOURS,
    nan_fill: Annotated[bool, "show NaN instead of null for a missing price"] = False,
) -> DataFrame:
    """Compute 10-second prices, moving averages, spreads and counts from the stand table."""
    return ten_second.ten_second_mart(
        Table(spark, table, layouts.STAND).read(),
        as_of,
        period_hours,
        nan_fill=nan_fill,
    )


def dashboard(
    spark: SparkSession,
    view: Annotated[str, "the dataset", DASHBOARD_VIEWS],
    mart: Annotated[str, "the folder of a stored mart"],
    stand: OnStand = False,
) -> DataFrame:
    """Build the dataset for a dashboard page from a materialized mart."""
    return DASHBOARD_VIEWS[view](
        Table(spark, mart, ten_second.LAYOUT if stand else minute.LAYOUT).read()
    )


def analyse(
    spark: SparkSession,
    analysis: Annotated[str, "what to compute", ANALYSES],
    table: ServingDir,
) -> DataFrame:
    """Run a quality check, statistic or model over the serving table."""
    return ANALYSES[analysis](
        Table(spark, table, layouts.SERVING).read().select(layouts.TRADES.columns)
    )


def order_flow(spark: SparkSession, feed: FeedSource) -> DataFrame:
    """Compute hourly buy and sell pressure from the feed's fills."""
    return orders.compute_hourly_order_flow(open_feed(spark, feed).read())


def forecast(
    spark: SparkSession,
    subject: Annotated[
        str, "next-minute closes or hourly trade counts", ("price", "load")
    ],
    table: ServingDir,
    as_of: AsOf = None,
) -> DataFrame:
    """Train on earlier days, predict the last complete day, and log the forecast error."""
    trades = Table(spark, table, layouts.SERVING).read()
    day_start = floor_to_bucket(as_utc(as_of), DAY) - timedelta(days=1)
    if subject == "price":
        return price_forecast.forecast_next_close(trades, day_start).predictions
    return load_forecast.forecast_hourly_load(trades, day_start.date()).predictions


def replay(
    spark: SparkSession,
    lake: LakeDir,
    year: Annotated[int, "the year of the month to replay"],
    month: Annotated[int, "the month, 1 to 12"],
    legacy: LegacyLayout = False,
    manifest: Annotated[
        str, "the current manifest of a legacy lake, to open only the files that matter"
    ] = None,
) -> DataFrame:
    """Read one month of trades from the lake, regardless of which partitions they are stored in."""
    if legacy and manifest:
        object_names = list_objects_for_month(
            Table(spark, manifest, MANIFEST).read(), year, month
        )
        return replay_month(
            read_legacy_files(spark, [f"{lake}/{name}" for name in object_names]),
            year,
            month,
        )
    return replay_month(read_lake(spark, lake, legacy=legacy), year, month)


def reconcile(
    spark: SparkSession, lake: LakeDir, table: ServingDir, legacy: LegacyLayout = False
) -> DataFrame:
    """Compare the lake with the serving table by symbol and hour."""
    return serving.reconcile(
        read_lake(spark, lake, legacy=legacy),
        Table(spark, table, layouts.SERVING).read(),
    )


def read_live(
    spark: SparkSession,
    kind: Annotated[str, "the live table", LIVE_TABLES],
    target: TargetDir,
) -> DataFrame:
    """Read the current rows of a live table."""
    table_cls, _ = LIVE_TABLES[kind]
    return table_cls(spark, target).read()


def sql(
    spark: SparkSession,
    file: Annotated[
        str,
        "Spark SQL that may use IDENTIFIER(:table), :as_of, :period_start and :period_hours",
    ],
    table: Annotated[
        str, "the folder of the serving table, or with --stand of the text table"
    ],
    stand: OnStand = False,
    as_of: AsOf = None,
    period_hours: PeriodHours = 24,
) -> DataFrame:
    """Run a dashboard query from an SQL template."""
    with templates.as_view(
        Table(spark, table, layouts.STAND if stand else layouts.SERVING).read()
    ) as view:
        return templates.run_template(
            spark, Path(file).read_text(encoding="utf-8"), view, as_of, period_hours
        )


def query(
    spark: SparkSession,
    name: Annotated[str, "the query", SNAPSHOT_QUERIES],
    snapshot: Annotated[str, "a folder with a Parquet export of every store"],
) -> DataFrame:
    """Run a named query over a snapshot."""
    return SNAPSHOT_QUERIES[name](spark, snapshot)


COMMANDS = (
    minute_mart,
    ten_second_mart,
    dashboard,
    analyse,
    order_flow,
    forecast,
    replay,
    reconcile,
    read_live,
    sql,
    query,
)
