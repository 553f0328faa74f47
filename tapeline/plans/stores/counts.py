"""Store row counts for post-load validation."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import utc_date, year_month


def count_rows_by_month(stores: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and time range per store and month. Rows with a null timestamp count under month 0."""
    trade_times = (
        df.select(F.lit(name).alias("store"), "trade_time")
        for name, df in stores.items()
    )
    month = F.zeroifnull(year_month("trade_time")).alias("yyyymm")
    return (
        reduce(DataFrame.unionByName, trade_times)
        .groupBy("store", month)
        .agg(
            F.count("*").alias("row_count"),
            F.min("trade_time").alias("first_time"),
            F.max("trade_time").alias("last_time"),
        )
    )


def count_rows_by_symbol_and_day(df: DataFrame, count_col: str) -> DataFrame:
    """Count rows per ``symbol`` and ``trade_date`` into the column named by ``count_col``."""
    return df.groupBy("symbol", utc_date("trade_time").alias("trade_date")).agg(
        F.count("*").alias(count_col)
    )


def summarise_files_by_day(df: DataFrame) -> DataFrame:
    """Return each day's row count, file count and maximum rows per file, for a table read directly from date partitions."""
    rows_per_file = df.groupBy(
        "trade_date", F.col("_metadata.file_path").alias("block")
    ).count()
    return rows_per_file.groupBy("trade_date").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("block_count"),
        F.max("count").alias("largest_block"),
    )
