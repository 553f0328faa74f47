"""The marts' moving averages, computed for all symbols rather than only the three dashboard coins."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.numbers import parse_decimal
from tapeline.operators.averages import with_moving_average
from tapeline.operators.bars import group_by_bucket, mean_prices
from tapeline.operators.filters import filter_recent_hours
from tapeline.operators.grids import compute_grid_moving_average
from tapeline.plans.marts import minute, ten_second


def traded_minute_averages(
    trades: DataFrame, length: int = minute.MA_ROWS
) -> DataFrame:
    """Compute the mean price and its moving average per symbol and minute, skipping minutes with no trades."""
    series = with_moving_average(mean_prices(trades).drop("trade_count"), length)
    return series.withColumnRenamed("rows_used", "minutes_used")


def compute_stand_moving_averages(
    trades: DataFrame,
    as_of: datetime | None = None,
    period_hours: int = ten_second.PERIOD_HOURS,
    length: int = ten_second.MA_ROWS,
) -> DataFrame:
    """Compute the stand dashboard's moving average per symbol on a 10-second grid shared by all symbols."""
    buckets = group_by_bucket(
        filter_recent_hours(trades, as_of, period_hours),
        ten_second.BUCKET_SECONDS,
        "bucket_start",
    )
    return compute_grid_moving_average(
        buckets.agg(F.avg(parse_decimal(F.col("price"))).alias("avg_price")), length
    )
