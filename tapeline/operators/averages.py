"""Moving averages over series that have one ``avg_price`` per symbol and time bucket."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeline.functions.times import DAY, MINUTE, floor_divide, utc_date
from tapeline.operators.ordered import with_row_lookback

# With a shorter span, the weight of a day's first minute would underflow a double.
MIN_EXPONENTIAL_SPAN = 8


def week_bucket(time_col: str) -> Column:
    """Return a week index for partitioning row lookbacks. A week is long enough that few rows are near a boundary."""
    return floor_divide(F.unix_date(utc_date(time_col)), 7)


def with_moving_average(
    series: DataFrame,
    window_size: int,
    time_col: str = "minute",
    *,
    is_short: bool = False,
) -> DataFrame:
    """Add the mean (``ma``) and count (``rows_used``) of non-null prices in each symbol's last ``window_size`` rows.

    Set ``is_short`` for a short series, such as a dashboard period, to partition by symbol only and not by week.
    """

    def build_average_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - window_size, 0)
        return {
            "ma": F.avg("avg_price").over(frame),
            "rows_used": F.count("avg_price").over(frame).cast("int"),
        }

    if is_short:
        return series.withColumns(
            build_average_columns(Window.partitionBy("symbol").orderBy(time_col))
        )
    return with_row_lookback(
        series,
        ["symbol"],
        time_col,
        week_bucket(time_col),
        window_size - 1,
        build_average_columns,
    )


def with_exponential_average(series: DataFrame, span: int) -> DataFrame:
    """Add ``ema`` to a minute series, with smoothing factor 2 / (span + 1) and seeded with the first price.

    The recurrence is linear, so a row's EMA is the contribution of that day's prices plus the decayed
    opening EMA of the day. Days are computed in parallel, and only one summary row per symbol and day
    is processed sequentially. Prices are summed with weights that total less than 1, so the sum cannot
    overflow. The join keys are non-nullable, so Spark adds no null filter to one side of the join
    and computes the series once for both sides.
    """
    if span < MIN_EXPONENTIAL_SPAN:
        raise ValueError(
            f"The span is at least {MIN_EXPONENTIAL_SPAN} minutes, got {span}."
        )
    alpha = 2 / (span + 1)
    day_window = Window.partitionBy("symbol", "day").orderBy("minute")
    decay = F.col("decay")
    remaining_decay = (1 - alpha) ** (DAY // MINUTE) / decay
    intraday = (
        series.filter(F.isnotnull("symbol"))
        .select(
            "symbol",
            "minute",
            "avg_price",
            F.zeroifnull(F.unix_date(utc_date("minute"))).alias("day"),
        )
        .withColumn("decay", F.pow(1 - alpha, F.row_number().over(day_window)))
        .withColumn(
            "from_day",
            F.sum(alpha * remaining_decay * F.col("avg_price")).over(day_window)
            / remaining_decay,
        )
    )
    daily_summaries = intraday.groupBy("symbol", "day").agg(
        F.min_by("avg_price", "minute").alias("first_price"),
        F.min(decay).alias("decay"),
        F.max_by("from_day", "minute").alias("from_day"),
    )

    def compute_opening_emas(days: pa.Table) -> pa.Table:
        days = days.sort_by("day")
        steps = zip(days["from_day"].to_pylist(), days["decay"].to_pylist())
        first_price = days["first_price"][0].as_py()
        emas = accumulate(
            steps, lambda ema, step: step[0] + step[1] * ema, initial=first_price
        )
        return days.select(["symbol", "day"]).append_column(
            "opening", pa.array(emas, pa.float64())[:-1]
        )

    opening_emas = daily_summaries.groupBy("symbol").applyInArrow(
        compute_opening_emas, "symbol string, day int, opening double"
    )
    return intraday.join(opening_emas, ["symbol", "day"], "left").select(
        "symbol",
        "minute",
        "avg_price",
        (F.col("from_day") + decay * F.col("opening")).alias("ema"),
    )
