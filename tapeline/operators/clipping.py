"""Sigma clipping: mean prices with iterative outlier removal."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.binding import bind_once
from tapeline.operators.lanes import AdaptiveSalter
from tapeline.operators.quantiles import count_trades_by_price
from tapeline.scratch import materialize

CLIP_SIGMAS = 3
MAX_PASSES = 10

# Tolerance relative to the mean, so that rounding error never clips a group of identical prices.
TOLERANCE = 1e-9

# A group with at most this many distinct prices is clipped within a single row of about 1.6 MB.
MAX_LEVELS_IN_ROW = 50_000


def clipped_means(
    trades: DataFrame, keys: Sequence[str], max_levels_in_row: int = MAX_LEVELS_IN_ROW
) -> DataFrame:
    """Return each group's count and mean before and after clipping, and how many passes removed prices (``rounds``).

    Trades are pre-aggregated to counts per distinct price. Small groups are collected into an array and
    clipped in a single row. Large groups get the same result from two distributed aggregations per pass.
    """
    keys = list(keys)
    levels = materialize(count_trades_by_price(trades, keys), "price-levels")
    group_sizes = materialize(levels.groupBy(keys).count(), "group-sizes")
    fits_in_row = F.col("count") <= max_levels_in_row
    if group_sizes.filter(~fits_in_row).isEmpty():
        clipped = _clip_in_arrays(levels, keys)
    else:
        salter = AdaptiveSalter(group_sizes, keys, max_levels_in_row)
        levels_with_size = salter.join(salter.deal(levels, by="price"), group_sizes)
        skewed_levels = materialize(
            salter.deal(levels_with_size.filter(~fits_in_row), by="price"),
            "crowded-levels",
        )
        clipped = _clip_in_arrays(
            levels_with_size.filter(fits_in_row), keys
        ).unionByName(_clip_distributed(skewed_levels, keys, salter))
    return clipped.select(
        *keys,
        F.col("plain.trades").alias("trade_count"),
        F.col("plain.mean").alias("plain_mean"),
        F.col("kept.trades").alias("kept_count"),
        F.col("kept.mean").alias("clipped_mean"),
        F.col("passes").alias("rounds"),
    )


def _relative_deviation(price: Column, mean: Column) -> Column:
    """Return the absolute deviation divided by the mean, so that its square neither overflows nor underflows."""
    return F.abs(price - mean) / mean


def _is_inlier(
    price: Column, trade_count: Column, mean: Column, sum_squares: Column
) -> Column:
    """Test a price against the threshold from the remaining prices' count, mean and sum of squared relative deviations."""
    relative_stddev = F.sqrt(sum_squares / F.greatest(trade_count - 1, F.lit(1)))
    return _relative_deviation(price, mean) <= CLIP_SIGMAS * relative_stddev + TOLERANCE


def _clip_in_arrays(levels: DataFrame, keys: list[str]) -> DataFrame:
    def clip_once(state: Column, pass_index: Column) -> Column:
        """Run one clipping pass unless the group has converged. Only passes that remove a price are counted."""
        prices, stats = state["prices"], state["kept"]

        def remove_outliers(sum_squares: Column) -> Column:
            filtered = F.filter(
                prices,
                lambda level: _is_inlier(
                    level["price"], stats["trades"], stats["mean"], sum_squares
                ),
            )
            return bind_once(
                filtered,
                lambda inliers: _clipping_state(
                    inliers, pass_index + (F.size(inliers) < F.size(prices)).cast("int")
                ),
            )

        def add_squared_deviation(acc: Column, level: Column) -> Column:
            return (
                acc
                + level["trades"]
                * _relative_deviation(level["price"], stats["mean"]) ** 2
            )

        return F.when(
            state["passes"] == pass_index,
            F.aggregate(prices, F.lit(0.0), add_squared_deviation, remove_outliers),
        ).otherwise(state)

    groups = levels.groupBy(keys).agg(
        F.collect_list(F.struct("price", "trades")).alias("prices")
    )
    return (
        groups.withColumn("start", _clipping_state(F.col("prices"), F.lit(0)))
        .withColumn(
            "end",
            F.aggregate(
                F.sequence(F.lit(0), F.lit(MAX_PASSES - 1)), "start", clip_once
            ),
        )
        .select(*keys, F.col("start.kept").alias("plain"), "end.kept", "end.passes")
    )


def _clipping_state(prices: Column, pass_count: Column) -> Column:
    trade_count = F.aggregate(
        prices, F.lit(0).cast("long"), lambda acc, level: acc + level["trades"]
    )
    price_sum = F.aggregate(
        prices, F.lit(0.0), lambda acc, level: acc + level["price"] * level["trades"]
    )
    stats = bind_once(
        trade_count,
        lambda count: F.struct(
            count.alias("trades"), (price_sum / count).alias("mean")
        ),
    )
    return F.struct(
        prices.alias("prices"), stats.alias("kept"), pass_count.alias("passes")
    )


def _clip_distributed(
    levels: DataFrame, keys: list[str], salter: AdaptiveSalter
) -> DataFrame:
    """Clip large groups. Inliers always form a contiguous price range, so passes carry forward bounds instead of rows."""
    price = F.col("price")
    trade_count = F.col("trades")
    stats = F.struct(
        F.sum(trade_count).alias("trades"),
        (F.sum(price * trade_count) / F.sum(trade_count)).alias("mean"),
    )
    summary_aggs = (
        stats.alias("centre"),
        F.min(price).alias("low"),
        F.max(price).alias("high"),
    )
    sum_squares = F.sum(
        trade_count * _relative_deviation(price, F.col("centre.mean")) ** 2
    ).alias("squares")

    def is_within_threshold(price_col: str) -> Column:
        return _is_inlier(
            F.col(price_col),
            F.col("centre.trades"),
            F.col("centre.mean"),
            F.col("squares"),
        )

    def filter_to_bounds(bounds: DataFrame) -> DataFrame:
        return levels.join(bounds, salter.keys).filter(
            price.between(F.col("low"), F.col("high"))
        )

    remaining, history = levels, []
    for pass_index in range(MAX_PASSES + 1):
        summaries = materialize(
            salter.copy(remaining.groupBy(keys).agg(*summary_aggs)), "extents"
        )
        history.append(summaries.withColumn("passes", F.lit(pass_index)))
        dispersion = (
            filter_to_bounds(summaries)
            .groupBy(*keys, "centre", "low", "high")
            .agg(sum_squares)
        )
        unconverged = materialize(
            salter.copy(
                dispersion.filter(
                    ~(is_within_threshold("low") & is_within_threshold("high"))
                )
            ),
            "unsettled-groups",
        )
        if unconverged.isEmpty():
            break
        remaining = filter_to_bounds(unconverged).filter(is_within_threshold("price"))
    return (
        reduce(DataFrame.unionByName, history)
        .groupBy(keys)
        .agg(
            F.min_by("centre", "passes").alias("plain"),
            F.max_by("centre", "passes").alias("kept"),
            F.max("passes").alias("passes"),
        )
    )
