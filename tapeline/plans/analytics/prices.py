"""Price and volume summaries of valid trades."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MINUTE,
    MOSCOW_OFFSET,
    as_utc,
    bucket_start,
    timestamp_literal,
    floor_to_bucket,
    utc_date,
)
from tapeline.operators.bars import (
    first_trade,
    last_trade,
    merge_candles,
    minute_candles,
)
from tapeline.operators.clipping import clipped_means
from tapeline.operators.filters import period_start, filter_valid_trades
from tapeline.operators.grids import forward_fill_closes
from tapeline.operators.quantiles import approx_quantiles

TOP_MOVERS = 10

# A theta sketch keeps the 2 ** 14 smallest hashes: exact up to that many distinct prices, about 0.8% error beyond.
SKETCH_SIZE_BITS = 14


def candles(
    trades: DataFrame, widths_seconds: Sequence[int] = (MINUTE, HOUR, DAY)
) -> DataFrame:
    """Build OHLCV candles of several widths in one scan by rolling up the minute candles."""
    if any(width <= 0 or width % MINUTE for width in widths_seconds):
        raise ValueError(f"Candle widths are whole minutes, got {widths_seconds}.")
    offset_seconds = F.pmod(
        (F.col("minute") - timestamp_literal(EPOCH)).cast("long"),
        F.col("width_seconds"),
    )
    base_candles = minute_candles(filter_valid_trades(trades))
    rollup_widths = F.lit(sorted(set(widths_seconds) - {MINUTE})).cast("array<int>")
    start = F.col("minute") - offset_seconds * F.lit(timedelta(seconds=1))
    bucketed = base_candles.withColumn(
        "width_seconds", F.explode(rollup_widths)
    ).withColumn("bucket_start", start)
    all_candles = merge_candles(bucketed, "bucket_start", "width_seconds", "symbol")
    if MINUTE in widths_seconds:
        candles_1m = base_candles.withColumn(
            "width_seconds", F.lit(MINUTE)
        ).withColumnRenamed("minute", "bucket_start")
        all_candles = all_candles.unionByName(candles_1m)
    return all_candles.select(
        "width_seconds",
        "symbol",
        "bucket_start",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        (F.col("turnover") / F.col("volume")).alias("vwap"),
        "trade_count",
    )


def build_forward_filled_grid(
    trades: DataFrame, as_of: datetime | None = None, period_hours: int = 24
) -> DataFrame:
    """Return a close price for every complete minute of the period before ``as_of``, forward-filling gaps."""
    end = floor_to_bucket(as_utc(as_of), MINUTE)
    return forward_fill_closes(
        filter_valid_trades(trades), period_start(end, period_hours), end
    )


def top_movers(trades: DataFrame, places: int = TOP_MOVERS) -> DataFrame:
    """Return the symbols with the largest open-to-close moves, in either direction, per day in Moscow time."""
    daily_prices = (
        filter_valid_trades(trades)
        .groupBy(
            "symbol",
            (F.col("trade_time") + MOSCOW_OFFSET).cast("date").alias("moscow_date"),
        )
        .agg(
            first_trade()["price"].alias("open_price"),
            last_trade()["price"].alias("close_price"),
            F.count("*").alias("trade_count"),
        )
    )
    move_ratio = F.greatest("open_price", "close_price") / F.least(
        "open_price", "close_price"
    )
    ranked = daily_prices.select(
        "moscow_date",
        F.row_number()
        .over(Window.partitionBy("moscow_date").orderBy(move_ratio.desc(), "symbol"))
        .alias("place"),
        "symbol",
        "open_price",
        "close_price",
        (F.col("close_price") / F.col("open_price")).alias("price_ratio"),
        "trade_count",
    )
    return ranked.filter(F.col("place") <= places)


def clipped_hourly_means(trades: DataFrame) -> DataFrame:
    """Compute each symbol's hourly mean price, before and after sigma-clipping outliers."""
    hourly = filter_valid_trades(trades).withColumn(
        "hour_start", bucket_start("trade_time", HOUR)
    )
    return clipped_means(hourly, ["symbol", "hour_start"])


def trade_size_quantiles(trades: DataFrame) -> DataFrame:
    """Compute the maximum and approximate p50, p90 and p99 trade sizes per symbol and day."""
    by_symbol_day = filter_valid_trades(trades).groupBy(
        "symbol", utc_date("trade_time").alias("trade_date")
    )
    return by_symbol_day.agg(
        F.count("*").alias("trade_count"),
        F.max("quantity").alias("max_quantity"),
        *approx_quantiles("quantity", p50=0.5, p90=0.9, p99=0.99),
    )


def distinct_price_levels(trades: DataFrame) -> DataFrame:
    """Estimate each symbol's number of distinct prices, per day and overall (period "all").

    The daily theta sketches are merged for "all", so trades are scanned once. A theta sketch depends
    only on the set of prices, so row order and duplicates do not affect it.
    """
    daily_sketches = (
        filter_valid_trades(trades)
        .groupBy("symbol", utc_date("trade_time").alias("day"))
        .agg(
            F.count("*").alias("trade_count"),
            F.theta_sketch_agg("price", SKETCH_SIZE_BITS).alias("sketch"),
        )
    )
    periods = daily_sketches.withColumn(
        "period_name", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    )
    return periods.groupBy("symbol", "period_name").agg(
        F.sum("trade_count").alias("trade_count"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_SIZE_BITS)).alias(
            "price_levels"
        ),
    )
