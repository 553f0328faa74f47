"""Quality checks on stored trades: invalid rows, outages, price spikes, and consistency between the two variants."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.numbers import is_positive, parse_decimal
from tapeline.functions.symbols import is_valid_symbol
from tapeline.functions.times import MINUTE, bucket_start, seconds_between, utc_date
from tapeline.operators.bars import group_by_bucket
from tapeline.operators.filters import filter_valid_trades, filter_valid_timestamps
from tapeline.operators.lanes import MIN_ROWS_PER_SALT, AdaptiveSalter
from tapeline.operators.ordered import with_row_lookback
from tapeline.operators.quantiles import compute_lower_median, count_trades_by_price
from tapeline.operators.rows import evaluate_once
from tapeline.scratch import materialize
from tapeline.sources import layouts

OUTAGE_SECONDS = 30

SPIKE_BUCKET_SECONDS = 10 * MINUTE
SPIKE_MIN_TRADES = 5
SPIKE_BAND = (0.95, 1.05)


def daily_report(trades: DataFrame) -> DataFrame:
    """Count invalid prices, invalid quantities and duplicate rows per symbol and day, and validate the symbol."""
    occurrences = F.col("count")

    def count_invalid_rows(col_name: str) -> Column:
        return F.sum(
            F.when(is_positive(F.col(col_name)), 0).otherwise(occurrences)
        ).alias(f"bad_{col_name}_rows")

    distinct_trades = trades.groupBy(layouts.TRADES.columns).count()
    daily_stats = distinct_trades.groupBy(
        "symbol", utc_date("trade_time").alias("trade_date")
    ).agg(
        F.sum(occurrences).alias("row_count"),
        count_invalid_rows("price"),
        count_invalid_rows("quantity"),
        F.sum(occurrences - 1).alias("repeated_rows"),
    )
    return daily_stats.withColumn("symbol_ok", is_valid_symbol(F.col("symbol")))


def outages(trades: DataFrame, longer_than_seconds: int = OUTAGE_SECONDS) -> DataFrame:
    """Find the periods longer than the threshold in which no symbol traded.

    No outage fits inside a bucket as wide as the threshold, so only each bucket's first and last
    trade are compared.
    """
    buckets = (
        filter_valid_timestamps(trades)
        .withColumn("bucket", bucket_start("trade_time", longer_than_seconds))
        .groupBy("bucket")
        .agg(
            F.min("trade_time").alias("next_trade_time"),
            F.max("trade_time").alias("bucket_last"),
        )
    )
    gaps = with_row_lookback(
        buckets,
        [],
        "bucket",
        utc_date("bucket"),
        1,
        lambda window: {"last_trade_time": F.lag("bucket_last").over(window)},
    )
    gap_start = F.col("last_trade_time")
    gap_end = F.col("next_trade_time")
    return gaps.filter(
        gap_end - gap_start > timedelta(seconds=longer_than_seconds)
    ).select(
        gap_start,
        gap_end,
        seconds_between(gap_start, gap_end).cast("double").alias("silent_seconds"),
    )


def price_spikes(
    trades: DataFrame, min_lane_rows: int = MIN_ROWS_PER_SALT
) -> DataFrame:
    """Find trades more than 5% away from the exact median price of their symbol and 10-minute bucket."""
    trades_with_ratio = with_price_ratio(
        filter_valid_trades(trades), "inner", min_lane_rows
    )
    return trades_with_ratio.filter(is_spike()).select(
        *layouts.TRADES.columns, "median_price", "price_ratio"
    )


def with_price_ratio(
    trades: DataFrame, how: str, min_lane_rows: int = MIN_ROWS_PER_SALT
) -> DataFrame:
    """Join valid trades to their bucket's ``median_price`` and add ``price_ratio``, the price divided by that median.

    Medians are computed only for buckets that could contain a spike: those with enough trades and a wide price range.
    """
    group_keys = ["symbol", "bucket"]
    min_ratio, max_ratio = SPIKE_BAND
    bucketed = trades.withColumn(
        "bucket", bucket_start("trade_time", SPIKE_BUCKET_SECONDS)
    )
    has_wide_range = (F.min("price") / F.max("price") < min_ratio) | (
        F.max("price") / F.min("price") > max_ratio
    )
    bucket_stats = materialize(
        bucketed.groupBy(group_keys).agg(
            F.count("*").alias("count"), has_wide_range.alias("is_wide")
        ),
        "buckets",
    )
    candidate_buckets = bucket_stats.filter(
        F.col("is_wide") & (F.col("count") >= SPIKE_MIN_TRADES)
    ).select(group_keys)
    salter = AdaptiveSalter(bucket_stats, group_keys, min_lane_rows)
    salted = salter.deal(bucketed, by="trade_time")
    medians = compute_lower_median(
        count_trades_by_price(salter.join(salted, candidate_buckets), group_keys),
        group_keys,
    )
    return salter.join(salted, medians, how).withColumn(
        "price_ratio", F.col("price") / F.col("median_price")
    )


def is_spike() -> Column:
    """Return whether ``price_ratio`` is outside ``SPIKE_BAND``."""
    return ~F.col("price_ratio").between(*SPIKE_BAND)


def compare_variants(main_trades: DataFrame, stand_trades: DataFrame) -> DataFrame:
    """Compute each variant's trade count and mean price per symbol and minute, and the ratio of the prices."""
    main_prices = main_trades.select(
        "symbol", "trade_time", F.col("price").alias("main")
    ).filter(is_positive(F.col("main")))
    stand_prices = (
        evaluate_once(stand_trades, stand=parse_decimal(F.col("price")))
        .select("symbol", "trade_time", "stand")
        .filter(is_positive(F.col("stand")))
    )
    aggregations = [
        F.count("main").alias("main_count"),
        F.count("stand").alias("stand_count"),
        F.avg("main").alias("main_price"),
        F.avg("stand").alias("stand_price"),
        F.try_divide(F.avg("stand"), F.avg("main")).alias("price_ratio"),
    ]
    minute_stats = group_by_bucket(
        main_prices.unionByName(stand_prices, allowMissingColumns=True)
    ).agg(*aggregations)
    return minute_stats.select("symbol", *minute_stats.drop("symbol").columns)
