"""Least-squares regressions relating each symbol to BTC. Fits use mergeable aggregates rather than a task per symbol."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.numbers import log_ratio
from tapeline.functions.symbols import is_usdt_market
from tapeline.markets import BTC
from tapeline.operators.bars import (
    minute_closes,
    minute_returns,
    symbol_value_in_bucket,
    with_previous_minute,
)
from tapeline.operators.filters import filter_valid_trades

MIN_SAMPLES = 20


def hedge_ratios(trades: DataFrame) -> DataFrame:
    """Regress each symbol's one-minute log returns on BTC's. The slope, ``beta``, is the hedge ratio."""
    returns = minute_returns(minute_closes(filter_valid_trades(trades)))
    samples = returns.withColumn(
        "btc_return", symbol_value_in_bucket("log_return", "minute")
    )
    y, x = "log_return", "btc_return"
    return _fit_each_symbol(
        samples,
        y,
        x,
        F.regr_slope(y, x).alias("beta"),
        F.regr_intercept(y, x).alias("alpha"),
        F.when(_has_variance(y), F.regr_r2(y, x)).alias("r_squared"),
    )


def mean_reversion(trades: DataFrame) -> DataFrame:
    """Estimate the one-minute AR(1) coefficient and half-life of each USDT market's log spread to BTC."""
    closes = minute_closes(
        filter_valid_trades(trades).filter(is_usdt_market(F.col("symbol")))
    )
    log_spread = log_ratio(
        "close_price", symbol_value_in_bucket("close_price", "minute")
    )
    samples = with_previous_minute(
        closes.select("symbol", "minute", log_spread.alias("gap")), "gap", "earlier_gap"
    )
    fits = _fit_each_symbol(
        samples,
        "gap",
        "earlier_gap",
        F.regr_slope("gap", "earlier_gap").alias("persistence"),
    )
    is_mean_reverting = (F.col("persistence") > 0) & (F.col("persistence") < 1)
    return fits.withColumn(
        "half_life_minutes",
        F.when(is_mean_reverting, math.log(0.5) / F.ln("persistence")),
    )


def _fit_each_symbol(
    samples: DataFrame, y: str, x: str, *agg_exprs: Column
) -> DataFrame:
    return (
        samples.filter((F.col("symbol") != BTC) & F.isnotnull(x) & F.isnotnull(y))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("sample_count"),
            *agg_exprs,
            _has_variance(x).alias("has_slope")
        )
        .filter(F.col("has_slope") & (F.col("sample_count") >= MIN_SAMPLES))
        .drop("has_slope")
    )


def _has_variance(col_name: str) -> Column:
    return F.min(col_name) < F.max(col_name)
