"""Risk metrics per symbol: realised volatility, value at risk and maximum drawdown."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.times import (
    EPOCH,
    MINUTE,
    bucket_start,
    floor_divide,
    timestamp_literal,
    utc_date,
)
from tapeline.operators.averages import week_bucket
from tapeline.operators.bars import minute_closes, minute_returns, with_previous_minute
from tapeline.operators.filters import filter_valid_trades, filter_valid_timestamps
from tapeline.operators.lanes import MIN_ROWS_PER_SALT, AdaptiveSalter
from tapeline.operators.ordered import prefix_max, with_prefix_aggregates
from tapeline.scratch import materialize

# A slice aggregates to one row per distinct timestamp: at most 600,000 at millisecond precision.
_SLICE_SECONDS = 10 * MINUTE

RISK_PERCENT = 95
RISK_HISTORY_DAYS = 7
RISK_MIN_LOSSES = 20


def daily_volatility(trades: DataFrame) -> DataFrame:
    """Compute realised volatility and the largest absolute minute return per symbol and day.

    Realised volatility is the square root of the sum of squared minute log returns.
    """
    returns = minute_returns(minute_closes(filter_valid_trades(trades)))
    log_return = F.col("log_return")
    return returns.groupBy("symbol", utc_date("minute").alias("trade_date")).agg(
        F.count("*").alias("return_count"),
        F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
        F.max(F.abs(log_return)).alias("largest_move"),
    )


def value_at_risk(
    trades: DataFrame,
    percent: int = RISK_PERCENT,
    history_days: int = RISK_HISTORY_DAYS,
) -> DataFrame:
    """Compute one-minute historical value at risk, expected shortfall and breach count per symbol and day.

    The estimates use the preceding ``history_days`` days. Each day's losses are collected into one array of at
    most 1,440 values, so group size is bounded by the lookback period rather than by trading volume.
    """
    closes = with_previous_minute(
        minute_closes(filter_valid_trades(trades)), "close_price", "previous_close"
    )
    daily_losses = closes.dropna(subset="previous_close").groupBy(
        "symbol", utc_date("minute").alias("day")
    )
    daily_losses = daily_losses.agg(
        F.collect_list(1 - F.col("close_price") / F.col("previous_close")).alias(
            "losses"
        )
    )
    age = F.col("age")
    exploded = daily_losses.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(history_days)))
    )
    loss_windows = exploded.groupBy(
        "symbol", F.date_add("day", age).alias("trade_date")
    ).agg(
        F.sort_array(F.flatten(F.collect_list(F.when(age > 0, F.col("losses"))))).alias(
            "history"
        ),
        F.flatten(F.collect_list(F.when(age == 0, F.col("losses")))).alias("own"),
    )
    history_count = F.size("history").cast("long")
    tail = F.col("tail")
    quantile_rank = floor_divide(percent * history_count + 99, 100)
    eligible = loss_windows.filter(
        (F.size("own") > 0) & (history_count >= RISK_MIN_LOSSES)
    )
    return eligible.withColumn(
        "tail", F.slice("history", quantile_rank, history_count)
    ).select(
        "symbol",
        "trade_date",
        history_count.alias("history_count"),
        tail[0].alias("value_at_risk"),
        (
            F.aggregate(tail, F.lit(0.0), lambda total, loss: total + loss)
            / F.size(tail)
        ).alias("expected_shortfall"),
        F.size("own").cast("long").alias("minute_count"),
        F.size(F.filter("own", lambda loss: loss > tail[0]))
        .cast("long")
        .alias("breach_count"),
    )


def deepest_drawdowns(
    trades: DataFrame, min_lane_rows: int = MIN_ROWS_PER_SALT
) -> DataFrame:
    """Compute each symbol's exact, trade-level maximum drawdown.

    The high and low of each time slice are used to prune slices that cannot contain the trough. Only
    trades in the few remaining slices are shuffled and sorted.
    """
    sliced = filter_valid_timestamps(filter_valid_trades(trades)).withColumn(
        "slice", bucket_start("trade_time", _SLICE_SECONDS)
    )
    slice_aggs = (
        F.min("price").alias("low"),
        F.max(_peak_sort_key()).alias("high"),
        F.count("*").alias("count"),
    )
    slice_stats = materialize(
        sliced.groupBy("slice", "symbol").agg(*slice_aggs), "price-ranges"
    )
    salter = AdaptiveSalter(slice_stats, ["symbol", "slice"], min_lane_rows)
    prices_by_time = (
        salter.join(
            salter.deal(sliced, by="trade_time"),
            _find_candidate_trough_slices(slice_stats),
        )
        .groupBy("symbol", "slice", "earlier_peak", "trade_time")
        .agg(F.min("price").alias("low"), F.max("price").alias("price"))
    )
    window = Window.partitionBy("symbol", "slice").orderBy("trade_time")
    with_peak = prices_by_time.withColumn(
        "peak", F.greatest("earlier_peak", F.max(_peak_sort_key()).over(window))
    )
    trough_sort_key = F.struct(
        (F.col("low") / F.col("peak.price")).alias("ratio"), "trade_time", "low", "peak"
    )
    troughs = with_peak.groupBy("symbol").agg(F.min(trough_sort_key).alias("trough"))
    return troughs.select(
        "symbol",
        (timestamp_literal(EPOCH) - F.col("trough.peak.earliness")).alias("peak_time"),
        F.col("trough.peak.price").alias("peak_price"),
        F.col("trough.trade_time").alias("trough_time"),
        F.col("trough.low").alias("trough_price"),
        (1 - F.col("trough.ratio")).alias("drawdown"),
    )


def _find_candidate_trough_slices(slice_stats: DataFrame) -> DataFrame:
    """Return the slices that may contain the maximum drawdown's trough, each with its ``earlier_peak``.

    A slice's drawdown is at least the drop, if any, from the earlier peak to its low, and at most the
    drop from the higher of that peak and its own high. A slice is pruned if its worst-case drawdown is
    smaller than another slice's guaranteed drawdown.
    """
    with_peak = with_prefix_aggregates(
        slice_stats,
        ["symbol"],
        "slice",
        week_bucket("slice"),
        earlier_peak=prefix_max("high"),
    )
    ratio_upper_bound = F.col("low") / F.greatest("earlier_peak.price", "low")
    ratio_lower_bound = F.col("low") / F.greatest("earlier_peak.price", "high.price")
    thresholds = with_peak.groupBy("symbol").agg(
        F.min(ratio_upper_bound).alias("deepest_certain")
    )
    candidates = with_peak.join(thresholds, "symbol").filter(
        ratio_lower_bound <= F.col("deepest_certain")
    )
    return candidates.select("symbol", "slice", "earlier_peak")


def _peak_sort_key() -> Column:
    """Return a sort key whose maximum is the highest-priced trade, with ties broken by earliest time."""
    return F.struct(
        "price", (timestamp_literal(EPOCH) - F.col("trade_time")).alias("earliness")
    )
