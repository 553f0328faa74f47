"""Read raw data lakes as lake rows: the four trade fields plus the source file's ``object_name``.

Legacy lakes were written by a single-process writer. They use plain ``YYYY/MM`` directories, derived
from each file's first row, and nanosecond timestamps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import from_epoch_ns, month_text, year_text
from tapeline.sources import layouts
from tapeline.sources.tables import Table


def read_lake(spark: SparkSession, lake_dir: str, *, legacy: bool = False) -> DataFrame:
    """Read all rows from a lake."""
    if legacy:
        return read_legacy_files(spark, [lake_dir])
    return Table(spark, lake_dir, layouts.LAKE).read().select(_object_name(), "*")


def read_legacy_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read legacy files or directories. Spark has no nanosecond timestamp type, so times are read as integers."""
    reader = spark.read.schema(
        "symbol string, price double, quantity double, trade_time bigint"
    )
    raw_df = reader.parquet(
        *paths, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return with_trade_time(
        raw_df.select(_object_name(), "*").withColumnRenamed(
            "trade_time", "trade_time_ns"
        )
    )


def with_trade_time(legacy_df: DataFrame) -> DataFrame:
    """Convert ``layouts.LEGACY_LAKE`` rows to lake rows by adding ``trade_time``, floored to the millisecond."""
    return legacy_df.withColumn("trade_time", from_epoch_ns(F.col("trade_time_ns")))


def is_misfiled(time_col: str = "trade_time") -> Column:
    """Return whether a row is stored outside the year/month partition of its timestamp."""
    expected_prefix = F.concat(
        year_text(time_col), F.lit("/"), month_text(time_col), F.lit("/")
    )
    return ~F.col("object_name").startswith(expected_prefix)


def is_complete() -> Column:
    """Return whether all four trade fields of a lake row are non-null."""
    return (
        F.isnotnull("symbol")
        & F.isnotnull("price")
        & F.isnotnull("quantity")
        & F.isnotnull("trade_time")
    )


def _object_name() -> Column:
    relative_path = F.substring_index("_metadata.file_path", "/", -3)
    return F.regexp_replace(relative_path, "lake_(year|month)=", "").alias(
        "object_name"
    )
