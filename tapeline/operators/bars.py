"""Aggregate trades into one row per symbol and time bucket.

Every aggregate here supports map-side partial aggregation, so high-volume symbols do not skew the shuffle.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tapeline.functions.numbers import log_ratio
from tapeline.functions.times import MINUTE, bucket_start
from tapeline.markets import BTC
from tapeline.operators.ordered import with_time_range_window


def group_by_bucket(
    trades: DataFrame, width_seconds: int = MINUTE, bucket_col: str = "minute"
) -> GroupedData:
    """Group by bucket and symbol. The bucket comes first because sort-based aggregates compare it faster."""
    return trades.withColumn(
        bucket_col, bucket_start("trade_time", width_seconds)
    ).groupBy(bucket_col, "symbol")


def mean_prices(trades: DataFrame, width_seconds: int = MINUTE) -> DataFrame:
    """Return the unweighted mean price and trade count per symbol and bucket. ``minute`` is the bucket start."""
    means = group_by_bucket(trades, width_seconds).agg(
        F.avg("price").alias("avg_price"), F.count("*").alias("trade_count")
    )
    return means.select("symbol", "minute", "avg_price", "trade_count")


def price_totals(
    trades: DataFrame, width_seconds: int = MINUTE, bucket_col: str = "minute"
) -> DataFrame:
    """Return ``price_sum`` and ``trade_count`` per symbol and bucket. Unlike means, these can be merged incrementally."""
    return group_by_bucket(trades, width_seconds, bucket_col).agg(
        F.sum("price").alias("price_sum"), F.count("*").alias("trade_count")
    )


def sum_by_key(totals: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns."""
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in totals.columns if name not in keys)
    )


def with_avg_price(totals: DataFrame) -> DataFrame:
    """Add ``avg_price`` to the output of :func:`price_totals`."""
    return totals.withColumn("avg_price", F.col("price_sum") / F.col("trade_count"))


def first_trade() -> Column:
    """Return the time and price of a group's earliest trade, breaking ties by lowest price."""
    return F.min(F.struct("trade_time", "price"))


def last_trade() -> Column:
    """Return the time and price of a group's latest trade, breaking ties by highest price."""
    return F.max(F.struct("trade_time", "price"))


def minute_candles(trades: DataFrame) -> DataFrame:
    """Build one-minute OHLCV candles, keeping open and close times so that :func:`merge_candles` can merge them."""
    return group_by_bucket(trades).agg(
        *_open_close_columns(first_trade(), last_trade()),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.sum("quantity").alias("volume"),
        F.sum(F.col("price") * F.col("quantity")).alias("turnover"),
        F.count("*").alias("trade_count"),
    )


def merge_candles(candles: DataFrame, *keys: str) -> DataFrame:
    """Merge candles into one per key, equivalent to aggregating the underlying trades directly."""
    return candles.groupBy(*keys).agg(
        *_open_close_columns(
            F.min(_candle_endpoint("open")), F.max(_candle_endpoint("close"))
        ),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        *(F.sum(name).alias(name) for name in ("volume", "turnover", "trade_count")),
    )


def minute_closes(trades: DataFrame) -> DataFrame:
    """Return each symbol's ``close_price`` for every minute in which it traded."""
    return group_by_bucket(trades).agg(last_trade()["price"].alias("close_price"))


def with_previous_minute(
    series: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add the symbol's ``value_col`` from exactly one minute earlier, or null if that minute has no row."""
    return with_time_range_window(
        series,
        ["symbol"],
        "minute",
        lambda window: {
            output_col: F.max(value_col).over(window.rangeBetween(-MINUTE, -MINUTE))
        },
        back_seconds=MINUTE,
    )


def minute_returns(closes: DataFrame) -> DataFrame:
    """Compute each symbol's ``log_return`` between the closes of consecutive minutes."""
    lagged = with_previous_minute(closes, "close_price", "previous_close")
    return lagged.select(
        "symbol",
        "minute",
        log_ratio("close_price", "previous_close").alias("log_return"),
    ).filter(F.isnotnull("log_return"))


def symbol_value_in_bucket(
    value: Column | str, bucket_col: str, symbol: str = BTC
) -> Column:
    """Return ``value`` for ``symbol`` in the current row's bucket. Assumes one row per symbol and bucket."""
    value = F.col(value) if isinstance(value, str) else value
    return F.max(F.when(F.col("symbol") == symbol, value)).over(
        Window.partitionBy(bucket_col)
    )


def _candle_endpoint(prefix: str) -> Column:
    return F.struct(
        F.col(f"{prefix}_time").alias("trade_time"),
        F.col(f"{prefix}_price").alias("price"),
    )


def _open_close_columns(open_trade: Column, close_trade: Column) -> list[Column]:
    return [
        open_trade["trade_time"].alias("open_time"),
        open_trade["price"].alias("open_price"),
        close_trade["trade_time"].alias("close_time"),
        close_trade["price"].alias("close_price"),
    ]
