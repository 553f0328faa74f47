"""Replay and maintenance jobs for the lake, whose many small files may be in the wrong month partition."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import (
    epoch_ns,
    timestamp_literal,
    month_text,
    utc_date,
    year_text,
)
from tapeline.operators.bars import mean_prices
from tapeline.operators.filters import filter_dashboard_symbols
from tapeline.plans.marts import minute
from tapeline.scratch import materialize
from tapeline.sources import layouts
from tapeline.sources.lake import is_complete, is_misfiled
from tapeline.sources.layouts import Layout
from tapeline.sources.tables import Table

MANIFEST = Layout(
    "object_name string, row_count bigint, symbol_count bigint, incomplete_rows bigint, "
    "first_time timestamp_ntz, last_time timestamp_ntz, misfiled_rows bigint",
    order_by=("first_time",),
)

MAX_MISFILED_FILES = 10_000


class RowCountMismatchError(RuntimeError):
    """Raised when the row count of a rewritten store differs from that of its source."""


def replay_month(lake_df: DataFrame, year: int, month: int) -> DataFrame:
    """Return one month of trades by event time, flagging those filed under a different month.

    A lake written by this library is pruned to that month's partition. A legacy lake's partitions are
    unreliable, so it is filtered on the raw nanosecond timestamp, which Spark can push down to the scan.
    """
    partition_year = f"{year:04d}"
    partition_month = f"{month:02d}"
    if "trade_time_ns" in lake_df.columns:
        start, end = _month_bounds(year, month)
        in_month = F.col("trade_time_ns").between(epoch_ns(start), epoch_ns(end) - 1)
    else:
        in_month = (F.col("lake_year") == partition_year) & (
            F.col("lake_month") == partition_month
        )
    misfiled = ~F.col("object_name").startswith(f"{partition_year}/{partition_month}/")
    return lake_df.filter(in_month).select(
        *layouts.TRADES.columns, misfiled.alias("misfiled")
    )


def compact(lake_df: DataFrame, target_dir: str) -> DataFrame:
    """Compact the lake into large, time-sorted files partitioned by trade month, and return partition statistics.

    The source is not modified. An existing target is replaced only after the new row counts are verified.
    """
    target = Table(lake_df.sparkSession, target_dir, layouts.LAKE)
    partition_columns = layouts.LAKE.partition_by
    summary_df = materialize(_summarise_partitions(lake_df), "lake-folders")
    expected = {
        tuple(row)
        for row in summary_df.select(*partition_columns, "row_count").collect()
    }

    def check_row_counts(written_df: DataFrame) -> None:
        actual = {
            tuple(row)
            for row in written_df.groupBy(partition_columns).count().collect()
        }
        if actual != expected:
            raise RowCountMismatchError(
                f"Wrote {sorted(actual - expected)} where the source has {sorted(expected - actual)}."
            )

    target.replace(
        target.clustered(lake_df, sum(count for *_, count in expected)),
        check=check_row_counts,
    )
    return summary_df


def write_manifest(lake_df: DataFrame, manifest_dir: str) -> Table:
    """Write each file's time range and data quality counts, so that a replay can skip irrelevant files."""
    misfiled = F.isnotnull("first_time") & is_misfiled("first_time")
    file_stats_df = (
        _aggregate_by_file_and_day(lake_df, "symbol")
        .groupBy("object_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_distinct("symbol").alias("symbol_count"),
            F.sum("incomplete_rows").alias("incomplete_rows"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum(F.when(misfiled, F.col("row_count")).otherwise(0)).alias(
                "misfiled_rows"
            ),
        )
    )
    manifest = Table(lake_df.sparkSession, manifest_dir, MANIFEST)
    manifest.replace(file_stats_df)
    return manifest


def list_objects_for_month(
    manifest_df: DataFrame, year: int, month: int, max_strays: int = MAX_MISFILED_FILES
) -> list[str]:
    """Use the manifest to list the legacy lake paths for a month: its partition directory and any misfiled files.

    If there are more than ``max_strays`` misfiled files, their parent directories are listed instead.
    """
    start, end = _month_bounds(year, month)
    object_name = F.col("object_name")
    overlapping_df = manifest_df.filter(
        (F.col("first_time") < timestamp_literal(end))
        & (F.col("last_time") >= timestamp_literal(start))
    )
    in_other_partition = ~object_name.startswith(f"{year:04d}/{month:02d}/")
    use_file_path = in_other_partition & (
        overlapping_df.filter(in_other_partition).count() <= max_strays
    )
    paths_df = overlapping_df.select(
        F.when(use_file_path, object_name).otherwise(
            F.regexp_replace(object_name, "[^/]+$", "")
        )
    ).distinct()
    return sorted(path for (path,) in paths_df.collect())


def rebuild_minute_mart(lake_df: DataFrame, mart_dir: str) -> Table:
    """Rebuild the minute mart from the lake's full history, overwriting the existing mart."""
    trades_df = filter_dashboard_symbols(lake_df).filter(
        F.isnotnull("price") & F.isnotnull("trade_time")
    )
    mart = Table(lake_df.sparkSession, mart_dir, minute.LAYOUT)
    mart.replace(minute.mart_from_prices(mean_prices(trades_df), whole_history=True))
    return mart


def _month_bounds(year: int, month: int) -> tuple[datetime, datetime]:
    return datetime(year, month, 1), datetime(year + month // 12, month % 12 + 1, 1)


def _summarise_partitions(lake_df: DataFrame) -> DataFrame:
    return (
        _aggregate_by_file_and_day(lake_df)
        .groupBy(
            year_text("first_time").alias("lake_year"),
            month_text("first_time").alias("lake_month"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.count_distinct("object_name").alias("source_objects"),
            F.sum(
                F.when(is_misfiled("first_time"), F.col("row_count")).otherwise(0)
            ).alias("moved_rows"),
        )
    )


def _aggregate_by_file_and_day(lake_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Pre-aggregate by file and day.

    A day's rows belong to one partition, so partition values can be derived per group instead of per row.
    """
    return lake_df.groupBy(
        "object_name", utc_date("trade_time").alias("day"), *extra_keys
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(~is_complete()).alias("incomplete_rows"),
        F.min("trade_time").alias("first_time"),
        F.max("trade_time").alias("last_time"),
    )
