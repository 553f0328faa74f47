"""The stand dashboard's mart: 10-second prices, moving averages, spreads and last-hour counts, in Moscow time.

Unlike the minute mart, it uses a shared time grid. A trade in any symbol adds a bucket to the grid, and
that bucket counts as a row in every coin's moving-average window, even if the coin has no trades in it.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.numbers import parse_decimal
from tapeline.functions.times import (
    MOSCOW_OFFSET,
    as_utc,
    bucket_start,
    timestamp_literal,
    floor_to_bucket,
)
from tapeline.markets import COINS
from tapeline.operators.averages import with_moving_average
from tapeline.operators.filters import filter_recent_hours, period_start
from tapeline.operators.rows import with_summary
from tapeline.plans.marts.columns import (
    COUNT_COLUMNS,
    METRICS_SCHEMA,
    pivot_by_coin,
    with_spreads,
)
from tapeline.sources.layouts import Layout

BUCKET_SECONDS = 10
MA_ROWS = 120
PERIOD_HOURS = 24
COUNT_WINDOW_HOURS = 1

LAYOUT = Layout(
    ", ".join([METRICS_SCHEMA, *(f"{name} bigint" for name in COUNT_COLUMNS)]),
    order_by=("minute",),
)

_COIN_TOTALS = [
    f"{coin}_sum double, {coin}_priced bigint, {coin}_count bigint" for coin in COINS
]
TOTALS_LAYOUT = Layout(", ".join(["bucket_start timestamp_ntz", *_COIN_TOTALS]))


def ten_second_mart(
    trades: DataFrame,
    as_of: datetime | None = None,
    period_hours: int = PERIOD_HOURS,
    *,
    nan_fill: bool = False,
) -> DataFrame:
    """Build the mart for the last ``period_hours`` (the dashboard offers 1, 6, 12 and 24), sorted by time.

    ``nan_fill`` reproduces the legacy dashboards: a missing price is NaN instead of null, and
    propagates to every moving average whose window includes it.
    """
    as_of = as_utc(as_of)
    count_start = period_start(as_of, COUNT_WINDOW_HOURS)
    totals = aggregate_bucket_totals(
        filter_recent_hours(trades, as_of, period_hours), count_start
    )
    return build_mart_from_totals(
        totals, floor_to_bucket(count_start, BUCKET_SECONDS), nan_fill=nan_fill
    ).orderBy("minute")


def compute_mart_prices(
    trades: DataFrame, as_of: datetime | None = None, period_hours: int = PERIOD_HOURS
) -> DataFrame:
    """Compute only the mart's ``minute`` and price columns, avoiding window functions."""
    prices = compute_bucket_prices(
        aggregate_bucket_totals(filter_recent_hours(trades, as_of, period_hours))
    )
    return prices.select(_moscow_minute(), "*").drop("bucket_start")


def compute_coin_series(
    trades: DataFrame, as_of: datetime | None = None, period_hours: int = PERIOD_HOURS
) -> DataFrame:
    """Compute the mart's ``avg_price`` and ``ma`` with one row per ``minute`` and ``symbol``, avoiding a pivot."""
    price_map = F.create_map(
        *(
            arg
            for coin, symbol in COINS.items()
            for arg in (F.lit(symbol), f"{coin}_price")
        )
    )
    series = compute_mart_prices(trades, as_of, period_hours).select(
        "minute", F.explode(price_map).alias("symbol", "avg_price")
    )
    return with_moving_average(series, MA_ROWS, is_short=True).drop("rows_used")


def aggregate_bucket_totals(
    trades: DataFrame, count_start: datetime | None = None
) -> DataFrame:
    """Aggregate per bucket and coin: the sum and count of parseable prices, and the row count since ``count_start``."""
    parsed_trades = trades.select(
        bucket_start("trade_time", BUCKET_SECONDS).alias("bucket_start"),
        "symbol",
        F.when(
            F.col("symbol").isin(*COINS.values()), parse_decimal(F.col("price"))
        ).alias("price"),
        (
            F.col("trade_time") >= timestamp_literal(count_start)
            if count_start
            else F.lit(True)
        ).alias("is_counted"),
    )
    agg_exprs = []
    for coin, symbol in COINS.items():
        is_coin = F.col("symbol") == symbol
        price = F.when(is_coin, F.col("price"))
        agg_exprs += [
            F.sum(price).alias(f"{coin}_sum"),
            F.count(price).alias(f"{coin}_priced"),
            F.count_if(is_coin & F.col("is_counted")).alias(f"{coin}_count"),
        ]
    return parsed_trades.groupBy("bucket_start").agg(*agg_exprs)


def compute_bucket_prices(totals: DataFrame) -> DataFrame:
    """Compute each coin's mean price per bucket, or null if it has no price in that bucket."""
    return totals.select(
        "bucket_start", *(_mean_price(coin).alias(f"{coin}_price") for coin in COINS)
    )


def build_mart_from_totals(
    totals: DataFrame, first_counted_bucket: datetime, *, nan_fill: bool = False
) -> DataFrame:
    """Build the mart from the period's :func:`aggregate_bucket_totals` output.

    Averages and counts derive from the same long-format DataFrame, so Spark scans and shuffles the trades once.
    """
    in_count_window = F.col("bucket_start") >= timestamp_literal(first_counted_bucket)
    coin_structs = [
        F.struct(
            F.lit(symbol).alias("symbol"),
            F.coalesce(
                _mean_price(coin), F.lit(float("nan") if nan_fill else None)
            ).alias("avg_price"),
            F.when(in_count_window, F.col(f"{coin}_count")).alias("counted"),
        )
        for coin, symbol in COINS.items()
    ]
    series = totals.select(_moscow_minute(), F.inline(F.array(*coin_structs)))
    count_exprs = [
        F.zeroifnull(F.sum(F.when(F.col("symbol") == symbol, F.col("counted")))).alias(
            f"{coin}_count"
        )
        for coin, symbol in COINS.items()
    ]
    moving_averages = with_moving_average(series, MA_ROWS, is_short=True)
    mart = with_summary(
        with_spreads(pivot_by_coin(moving_averages)), series.agg(*count_exprs)
    )
    if missing := [name for name in LAYOUT.columns if name not in mart.columns]:
        raise ValueError(f"The 10-second mart lacks the columns {missing}.")
    return mart.select(LAYOUT.columns)


def _moscow_minute() -> Column:
    return (F.col("bucket_start") + MOSCOW_OFFSET).alias("minute")


def _mean_price(coin: str) -> Column:
    return F.try_divide(f"{coin}_sum", f"{coin}_priced")
