"""Row filters that are pushed down to the Parquet scan."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.numbers import is_positive
from tapeline.functions.times import MIN_VALID_TIME, as_utc, timestamp_literal
from tapeline.markets import COINS


def period_start(as_of: datetime | None, period_hours: int) -> datetime:
    """Return the start of the period ending at ``as_of``, or at the current time if ``as_of`` is None."""
    if period_hours <= 0:
        raise ValueError(f"A period has at least one hour, got {period_hours}.")
    return as_utc(as_of) - timedelta(hours=period_hours)


def filter_since(trades: DataFrame, start: datetime) -> DataFrame:
    """Keep trades at or after ``start``, pruning earlier partitions if the table is partitioned by day or month.

    Files outside any partition directory have a null partition column and are filtered by timestamp only.
    """
    start = as_utc(start)
    partition_bounds = {
        "trade_date": timestamp_literal(start).cast("date"),
        "yyyymm": start.year * 100 + start.month,
    }
    for partition_col, lower_bound in partition_bounds.items():
        if partition_col in trades.columns:
            trades = trades.filter(
                F.isnull(partition_col) | (F.col(partition_col) >= lower_bound)
            )
    return trades.filter(F.col("trade_time") >= timestamp_literal(start))


def filter_before(trades: DataFrame, end: datetime) -> DataFrame:
    """Keep trades strictly before ``end``, pruning later partitions if the table is partitioned by day."""
    if "trade_date" in trades.columns:
        trades = trades.filter(
            F.isnull("trade_date")
            | (F.col("trade_date") <= timestamp_literal(end).cast("date"))
        )
    return trades.filter(F.col("trade_time") < timestamp_literal(end))


def filter_recent_hours(
    trades: DataFrame, as_of: datetime | None, period_hours: int
) -> DataFrame:
    """Keep trades from the last ``period_hours``. There is no upper bound, so clock skew cannot drop the latest trades."""
    return filter_since(trades, period_start(as_of, period_hours))


def filter_valid_timestamps(trades: DataFrame) -> DataFrame:
    """Keep trades with a valid timestamp, at or after ``MIN_VALID_TIME``."""
    return filter_since(trades, MIN_VALID_TIME)


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades whose price and quantity are finite and positive."""
    return trades.filter(is_positive(F.col("price")) & is_positive(F.col("quantity")))


def filter_dashboard_symbols(trades: DataFrame) -> DataFrame:
    """Keep trades that exactly match one of the three dashboard symbols."""
    return trades.filter(F.col("symbol").isin(*COINS.values()))
