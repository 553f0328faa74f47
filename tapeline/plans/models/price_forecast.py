"""Forecast each symbol's next one-minute close.

A ridge regression shared by all symbols predicts the next log return from the symbol's own last
return, BTC's last return, and the share of BTC's return that falls after the symbol's last trade.
Some symbols lag BTC, so each also gets its own correction to the weight of BTC's return.
The model also learns whether an extreme jump away from the day's level reverts immediately.
"""

from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Row, WindowSpec
from pyspark.sql import functions as F

from tapeline.functions.numbers import log_ratio
from tapeline.functions.times import HOUR, MINUTE, timestamp_literal, seconds_between
from tapeline.markets import EXTREME_MOVE_THRESHOLD
from tapeline.operators.bars import group_by_bucket, last_trade, symbol_value_in_bucket
from tapeline.operators.filters import filter_valid_trades
from tapeline.operators.ordered import with_time_range_window
from tapeline.plans.models.evaluation import Forecast, evaluate
from tapeline.scratch import materialize

# Ridge penalty strength: weights and corrections shrink towards 0 as if this many zero-signal samples were added.
PRIOR_SAMPLE_SIZE = 30

_FEATURES = ["own_move", "btc_move", "unseen_btc_move"]
_ONE_MINUTE = timedelta(seconds=MINUTE)


def forecast_next_close(trades: DataFrame, holdout_start: datetime) -> Forecast:
    """Train on the minutes before ``holdout_start`` and predict the next close of each later minute that has one.

    Errors are absolute log ratios. The baseline regresses on BTC's last return alone.
    """
    samples = materialize(_build_samples(trades), "price-cases")
    training_samples = samples.filter(
        F.col("minute") < timestamp_literal(holdout_start - _ONE_MINUTE)
    )
    symbol_stats = materialize(
        _compute_sufficient_stats(training_samples), "price-sums"
    )
    pooled_stats = symbol_stats.agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in symbol_stats.drop("symbol").columns
        )
    ).first()

    weights = _fit_shared_weights(pooled_stats)
    shared_prediction = sum(F.col(name) * weight for name, weight in weights.items())
    predicted_return = _zero_if_null_or_outlier(
        shared_prediction + F.zeroifnull("correction") * F.col("btc_move")
    )
    base_price = F.col(
        "repaired_close" if pooled_stats.repair_gain >= 0 else "close_price"
    )
    baseline_slope = (
        pooled_stats.baseline_product / pooled_stats.baseline_square
        if pooled_stats.baseline_square
        else 0.0
    )
    return evaluate(
        "Next-minute close",
        samples.filter(F.col("minute") >= timestamp_literal(holdout_start))
        .join(
            _fit_symbol_corrections(symbol_stats, pooled_stats, weights),
            "symbol",
            "left",
        )
        .withColumn("predicted_close", base_price * F.exp(predicted_return)),
        ["symbol", "minute", "close_price", "next_close", "predicted_close"],
        miss=log_ratio("predicted_close", "next_close"),
        baseline_miss=baseline_slope * F.col("btc_return")
        - log_ratio("next_close", "close_price"),
    )


def _build_samples(trades: DataFrame) -> DataFrame:
    """Build one sample per symbol and minute that has a ``next_close``, with features as of the end of that minute."""
    close = F.col("close_price")
    close_offset_seconds = seconds_between(
        F.col("minute"), last_trade()["trade_time"]
    ).cast("double")
    closes = group_by_bucket(filter_valid_trades(trades)).agg(
        last_trade()["price"].alias("close_price"),
        (1 - close_offset_seconds / MINUTE).alias("unseen_share"),
    )

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        prev_close = F.lag(close).over(window)
        elapsed = F.col("minute") - F.lag("minute").over(window)
        running_log_mean = F.avg(F.ln(close)).over(window)
        is_jump = (elapsed <= timedelta(seconds=HOUR)) & (
            F.abs(log_ratio(close, prev_close)) > EXTREME_MOVE_THRESHOLD
        )
        is_diverging = (
            F.abs(F.ln(close) - running_log_mean)
            > F.abs(F.ln(prev_close) - running_log_mean) + EXTREME_MOVE_THRESHOLD / 2
        )
        return {
            "log_return": F.when(elapsed == _ONE_MINUTE, log_ratio(close, prev_close)),
            "repaired_close": F.when(is_jump & is_diverging, prev_close).otherwise(
                close
            ),
            "next_close": F.max(close).over(window.rangeBetween(MINUTE, MINUTE)),
        }

    return (
        with_time_range_window(
            closes,
            ["symbol"],
            "minute",
            build_window_columns,
            back_seconds=HOUR,
            ahead_seconds=MINUTE,
        )
        .withColumn(
            "btc_return", F.zeroifnull(symbol_value_in_bucket("log_return", "minute"))
        )
        .filter(F.isnotnull("next_close"))
        .withColumns(
            {
                "own_move": _zero_if_null_or_outlier(F.col("log_return")),
                "btc_move": _zero_if_null_or_outlier(F.col("btc_return")),
            }
        )
        .withColumn("unseen_btc_move", F.col("btc_move") * F.col("unseen_share"))
        .drop("log_return", "unseen_share")
    )


def _compute_sufficient_stats(samples: DataFrame) -> DataFrame:
    """Aggregate per symbol the normal equations of the model and baseline, and the error reduction from repaired closes."""
    next_return = log_ratio("next_close", "close_price")
    btc_return = F.col("btc_return")
    factors = {name: F.col(name) for name in _FEATURES} | {
        "outcome": _zero_if_null_or_outlier(next_return)
    }
    return samples.groupBy("symbol").agg(
        F.count("*").alias("cases"),
        *(
            F.sum(factors[a] * factors[b]).alias(f"{a}_times_{b}")
            for a in _FEATURES
            for b in factors
        ),
        F.sum(btc_return * next_return).alias("baseline_product"),
        F.sum(btc_return * btc_return).alias("baseline_square"),
        F.sum(
            F.abs(next_return) - F.abs(log_ratio("next_close", "repaired_close"))
        ).alias("repair_gain"),
    )


def _fit_shared_weights(pooled_stats: Row) -> dict[str, float]:
    gram = np.array(
        [[pooled_stats[f"{a}_times_{b}"] for b in _FEATURES] for a in _FEATURES]
    )
    target_products = np.array(
        [pooled_stats[f"{name}_times_outcome"] for name in _FEATURES]
    )
    penalty = np.diag(np.diag(gram)) * PRIOR_SAMPLE_SIZE / max(pooled_stats.cases, 1)
    weights, *_ = np.linalg.lstsq(gram + penalty, target_products)
    return dict(zip(_FEATURES, weights.tolist()))


def _fit_symbol_corrections(
    symbol_stats: DataFrame, pooled_stats: Row, weights: dict[str, float]
) -> DataFrame:
    """Fit a per-symbol ridge regression of the shared model's residuals on BTC's return."""
    explained = sum(
        F.col(f"btc_move_times_{name}") * weight for name, weight in weights.items()
    )
    penalty = (
        pooled_stats.btc_move_times_btc_move
        * PRIOR_SAMPLE_SIZE
        / max(pooled_stats.cases, 1)
    )
    slope = F.try_divide(
        F.col("btc_move_times_outcome") - explained,
        F.col("btc_move_times_btc_move") + penalty,
    )
    return symbol_stats.select("symbol", slope.alias("correction"))


def _zero_if_null_or_outlier(log_return: Column) -> Column:
    """Replace a null or extreme log return with 0."""
    return F.when(F.abs(log_return) <= EXTREME_MOVE_THRESHOLD, log_return).otherwise(
        0.0
    )
