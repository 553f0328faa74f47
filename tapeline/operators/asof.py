"""As-of join against a single tick series."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.times import bucket_start
from tapeline.operators.lanes import MIN_ROWS_PER_SALT, AdaptiveSalter


def with_latest_tick(
    df: DataFrame,
    time_col: str,
    ticks: DataFrame,
    tick_time_col: str,
    max_age_seconds: int,
    min_rows_per_salt: int = MIN_ROWS_PER_SALT,
) -> DataFrame:
    """Add the columns of the latest tick at or before each row's time, or nulls if it exceeds the maximum age.

    ``ticks`` must have one row per timestamp and no nulls. Rows and ticks are unioned and sorted within
    time buckets of ``max_age_seconds``, so the rows are shuffled once and never duplicated. Skewed
    buckets are salted, with their ticks replicated to every salt value.
    """
    max_age = timedelta(seconds=max_age_seconds)
    bucket = F.col("_slice")
    bucketed_rows = df.withColumn("_slice", bucket_start(time_col, max_age_seconds))
    bucketed_ticks = ticks.withColumns(
        {
            time_col: F.col(tick_time_col),
            "_slice": bucket_start(tick_time_col, max_age_seconds),
        }
    )
    bucketed_ticks = bucketed_ticks.withColumn(
        "_slice", F.explode(F.array(bucket, bucket + max_age))
    )
    salter = AdaptiveSalter(
        bucketed_rows.groupBy("_slice").count(), ["_slice"], min_rows_per_salt
    )

    ticks_first_window = Window.partitionBy(salter.keys).orderBy(time_col, "_is_row")
    running_window = ticks_first_window.rowsBetween(Window.unboundedPreceding, 0)
    is_fresh = F.col(time_col) - F.col(tick_time_col) <= max_age
    return (
        salter.deal(bucketed_rows, by=time_col)
        .unionByName(salter.copy(bucketed_ticks), allowMissingColumns=True)
        .withColumn("_is_row", F.isnull(tick_time_col))
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(running_window)
                for name in ticks.columns
            }
        )
        .filter("_is_row")
        .select(
            *df.columns,
            *(F.when(is_fresh, F.col(name)).alias(name) for name in ticks.columns)
        )
    )
