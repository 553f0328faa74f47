"""Datasets for the dashboards' charts, KPIs and tabs."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.display import (
    extract_hour_minute,
    grouped_amount,
    format_dollars,
    to_moscow_time,
    format_timestamp,
    strip_thousands_separators,
)
from tapeline.functions.times import seconds_between
from tapeline.markets import COINS, SPREAD_PAIRS
from tapeline.operators.filters import filter_dashboard_symbols, filter_recent_hours
from tapeline.operators.rows import with_summary
from tapeline.plans.marts import ten_second
from tapeline.plans.marts.columns import METRIC_COLUMNS, btc_spread
from tapeline.scratch import materialize

DEBUG_ROWS = 100


def price_lines(mart: DataFrame) -> DataFrame:
    """Unpivot a mart's prices and moving averages into six chart series with the same timestamps."""
    points = [
        F.struct(
            F.lit(symbol).alias("symbol"),
            F.lit(metric).alias("series"),
            F.col(f"{coin}_{metric}").alias("amount"),
        )
        for coin, symbol in COINS.items()
        for metric in ("price", "ma")
    ]
    return mart.select("minute", F.inline(F.array(*points)))


def build_labelled_price_lines(series: DataFrame) -> DataFrame:
    """Unpivot the stand dashboard's coin series into six chart lines with tick labels and a shared axis range."""
    symbol_window = Window.partitionBy("symbol")
    axis_range = {
        "axis_start": F.min("minute").over(symbol_window),
        "axis_end": F.max("minute").over(symbol_window),
    }
    lines = F.explode(
        F.create_map(F.lit("price"), "avg_price", F.lit("ma"), "ma")
    ).alias("series", "amount")
    tick_label = extract_hour_minute(format_timestamp(F.col("minute"))).alias(
        "tick_label"
    )
    return series.withColumns(axis_range).select(
        "minute", "symbol", lines, tick_label, *axis_range
    )


def spread_lines(prices: DataFrame) -> DataFrame:
    """Return both spreads in long format with tick labels and the axis range, given a mart or just its prices."""
    points = [
        F.struct(F.lit(pair).alias("pair"), btc_spread(coin).alias("spread"))
        for pair, coin in SPREAD_PAIRS.items()
    ]
    lines = prices.select("minute", F.inline(F.array(*points)))
    axis_range = lines.agg(
        F.min("minute").alias("axis_start"), F.max("minute").alias("axis_end")
    )
    return with_summary(
        lines.withColumn(
            "tick_label", extract_hour_minute(format_timestamp(F.col("minute")))
        ),
        axis_range,
    )


def get_latest_metrics(mart: DataFrame) -> DataFrame:
    """Unpivot a mart's latest row into eight rows, one per ``metric``. An empty mart returns no rows."""
    latest = mart.orderBy(F.desc("minute")).limit(1)
    return latest.unpivot("minute", METRIC_COLUMNS, "metric", "amount").select(
        "metric", "minute", "amount"
    )


def main_kpis(mart: DataFrame) -> DataFrame:
    """Return the latest metrics with display strings for the main dashboard, such as "MA: 1234.50"."""
    prefix = F.when(F.col("metric").endswith("_ma"), "MA: ").otherwise("")
    amount_text = strip_thousands_separators(grouped_amount(F.col("amount")))
    return get_latest_metrics(mart).withColumn("display", F.concat(prefix, amount_text))


def stand_kpis(mart: DataFrame) -> DataFrame:
    """Return the latest metrics with display strings for the stand dashboard, such as "$1,234.50"."""
    return get_latest_metrics(mart).withColumn(
        "display", format_dollars(grouped_amount(F.col("amount")))
    )


def build_count_bars(trades: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Count each coin's records in the last hour (0 if none) for the statistics tab's bar chart."""
    recent = filter_dashboard_symbols(
        filter_recent_hours(trades, as_of, ten_second.COUNT_WINDOW_HOURS)
    )
    counts = recent.agg(
        *(
            F.count_if(F.col("symbol") == symbol).alias(coin.upper())
            for coin, symbol in COINS.items()
        )
    )
    return counts.unpivot([], counts.columns, "cryptocurrency", "record_count")


def profile(mart: DataFrame) -> DataFrame:
    """Return a single row with a mart's row count, first and last bucket, and time span in seconds."""
    first_minute = F.min("minute")
    last_minute = F.max("minute")
    return mart.agg(
        F.count("*").alias("mart_rows"),
        first_minute.alias("first_minute"),
        last_minute.alias("last_minute"),
        seconds_between(first_minute, last_minute).cast("long").alias("span_seconds"),
    )


def debug_rows(mart: DataFrame, last_rows: int = DEBUG_ROWS) -> DataFrame:
    """Return a mart's first row and last ``last_rows`` rows, with global row numbers, row count and time span.

    Row numbers are derived from the total row count, so only the returned rows need to be ranked.
    """
    value_cols = [name for name in mart.columns if name != "minute"]
    materialized = materialize(mart, "mart")
    profiled = with_summary(materialized, profile(materialized))
    reverse_row_number = F.row_number().over(
        Window.partitionBy("mart_rows").orderBy(F.desc("minute"))
    )
    first_row = profiled.filter(F.col("minute") == F.col("first_minute")).withColumn(
        "row_no", F.lit(1)
    )
    tail_rows = (
        profiled.orderBy(F.desc("minute"))
        .limit(last_rows)
        .withColumn("row_no", F.col("mart_rows") + 1 - reverse_row_number)
        .filter(F.col("row_no") > 1)
    )
    return first_row.unionByName(tail_rows).select(
        "row_no",
        format_timestamp(F.col("minute")).alias("minute_text"),
        *value_cols,
        "mart_rows",
        "span_seconds",
    )


def format_trades_for_display(trades: DataFrame) -> DataFrame:
    """Return each trade's timestamp and price, both raw and formatted for the dashboards."""
    formatted = trades.withColumns(
        {
            "moscow_time": format_timestamp(to_moscow_time(F.col("trade_time"))),
            "grouped": grouped_amount(F.col("price")),
        }
    )
    return formatted.select(
        "symbol",
        "price",
        "trade_time",
        "moscow_time",
        extract_hour_minute(F.col("moscow_time")).alias("clock_label"),
        strip_thousands_separators(F.col("grouped")).alias("price_text"),
        format_dollars(F.col("grouped")).alias("dollar_text"),
    )
