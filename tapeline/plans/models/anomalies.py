"""Daily ranking of anomalous minutes for manual review.

Each minute has three signals: price change, volume, and change in the spread to BTC. The centre and
dispersion of each signal are estimated per symbol from quantiles, which are robust to outliers. A
minute's score is the Euclidean norm of its three z-scores. An extreme BTC move is attributed to BTC
only and is excluded from the spread signals.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeline.functions.numbers import log_ratio
from tapeline.functions.times import HOUR, MINUTE, utc_date
from tapeline.markets import EXTREME_MOVE_THRESHOLD
from tapeline.operators.bars import minute_candles, symbol_value_in_bucket
from tapeline.operators.filters import filter_valid_trades, filter_valid_timestamps
from tapeline.operators.ordered import with_time_range_window
from tapeline.operators.quantiles import approx_quantiles
from tapeline.operators.rows import with_summary
from tapeline.scratch import materialize

MIN_SCORE = 4.0

# Symbols with fewer traded minutes fall back to the median dispersion of symbols with enough history.
MIN_MINUTES = 20

# Maximum lookback when comparing a price with an earlier one.
MAX_GAP_SECONDS = 3 * HOUR

# Minimum dispersion per signal, so that a one-tick move in a flat series is not flagged.
DISPERSION_FLOORS = {"price": 1e-4, "volume": 0.1, "spread": 1e-4}

# The distance from the 10th to the 90th percentile of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563


def unusual_minutes(trades: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Rank the minutes scoring at least ``min_score`` within each UTC day. ``reason`` is the dominant signal."""
    rank_window = Window.partitionBy("trade_date").orderBy(
        F.desc("score"), "symbol", "minute"
    )
    anomalies = score_minutes(trades).filter(F.col("score") >= min_score)
    with_date = anomalies.withColumn("trade_date", utc_date("minute"))
    return with_date.select(
        "trade_date",
        F.row_number().over(rank_window).alias("place"),
        *anomalies.columns,
    )


def score_minutes(trades: DataFrame) -> DataFrame:
    """Compute the anomaly score, z-scores and ``thin_history`` flag for each symbol and minute."""
    signals = materialize(_compute_signals(trades), "signals")
    z_scores = {
        name: F.zeroifnull(
            (F.col(f"{name}_signal") - F.col(f"{name}_centre"))
            / F.col(f"{name}_scatter")
        )
        for name in DISPERSION_FLOORS
    }
    # Low volume is normal, so only volume spikes contribute to the score.
    z_scores["volume"] = F.greatest(z_scores["volume"], F.lit(0.0))
    magnitudes = [
        F.struct(F.abs(z).alias("size"), F.lit(name).alias("name"))
        for name, z in z_scores.items()
    ]
    return signals.join(_compute_baseline_stats(signals), "symbol").select(
        "symbol",
        "minute",
        F.sqrt(sum(z * z for z in z_scores.values())).alias("score"),
        F.greatest(*magnitudes)["name"].alias("reason"),
        *(z.alias(f"{name}_z") for name, z in z_scores.items()),
        "low_price",
        "high_price",
        "volume",
        "trade_count",
        "thin_history",
    )


def _compute_signals(trades: DataFrame) -> DataFrame:
    candles = minute_candles(
        filter_valid_timestamps(filter_valid_trades(trades))
    ).select(
        "symbol",
        "minute",
        "low_price",
        "high_price",
        "volume",
        "trade_count",
        F.ln("close_price").alias("level"),
        log_ratio("close_price", symbol_value_in_bucket("close_price", "minute")).alias(
            "gap"
        ),
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"back_{offset}": F.lag(F.struct("minute", "level", "gap"), offset).over(
                window
            )
            for offset in (1, 2)
        }

    rise, fall = F.col("rise"), F.col("fall")
    btc_return = (
        F.col("level") - F.col("gap") - (F.col("back_1.level") - F.col("back_1.gap"))
    )
    return (
        with_time_range_window(
            candles,
            ["symbol"],
            "minute",
            build_lag_columns,
            back_seconds=MAX_GAP_SECONDS,
        )
        .withColumns(
            {
                "rise": _scaled_change(F.ln("high_price"), "level"),
                "fall": _scaled_change(F.ln("low_price"), "level"),
            }
        )
        .select(
            *candles.drop("level", "gap").columns,
            F.when(F.abs(rise) > F.abs(fall), rise)
            .otherwise(fall)
            .alias("price_signal"),
            F.ln("volume").alias("volume_signal"),
            F.when(
                F.abs(btc_return) <= EXTREME_MOVE_THRESHOLD,
                _scaled_change(F.col("gap"), "gap"),
            ).alias("spread_signal"),
        )
    )


def _scaled_change(current: Column, field: str) -> Column:
    """Return the smaller-magnitude change from the previous two traded minutes, so a spike's reversal is not flagged.

    Changes across time gaps are normalised to one minute using square-root-of-time (random walk) scaling.
    """

    def change_since(lagged: Column) -> Column:
        gap_seconds = (F.col("minute") - lagged["minute"]).cast("long")
        return F.when(
            gap_seconds <= MAX_GAP_SECONDS,
            (current - lagged[field]) / F.sqrt(gap_seconds / MINUTE),
        )

    lag1_change = change_since(F.col("back_1"))
    lag2_change = change_since(F.col("back_2"))
    return F.when(F.abs(lag2_change) < F.abs(lag1_change), lag2_change).otherwise(
        lag1_change
    )


def _compute_baseline_stats(signals: DataFrame) -> DataFrame:
    agg_exprs = [(F.count("*") < MIN_MINUTES).alias("thin_history")]
    for name, floor in DISPERSION_FLOORS.items():
        p10, median, p90 = approx_quantiles(
            f"{name}_signal", low=0.1, centre=0.5, high=0.9
        )
        agg_exprs += [
            median.alias(f"{name}_centre"),
            F.greatest((p90 - p10) / _NORMAL_INTERDECILE_RANGE, F.lit(floor)).alias(
                f"{name}_scatter"
            ),
        ]
    symbol_stats = materialize(signals.groupBy("symbol").agg(*agg_exprs), "normals")
    dispersion_cols = [f"{name}_scatter" for name in DISPERSION_FLOORS]
    is_sparse = F.col("thin_history")
    pooled_stats = symbol_stats.filter(~is_sparse).agg(
        *(
            approx_quantiles(name, **{f"usual_{name}": 0.5})[0]
            for name in dispersion_cols
        )
    )
    fallback_exprs = {
        name: F.coalesce(F.when(is_sparse, F.col(f"usual_{name}")), name)
        for name in dispersion_cols
    }
    return (
        with_summary(symbol_stats, pooled_stats)
        .withColumns(fallback_exprs)
        .select(symbol_stats.columns)
    )
