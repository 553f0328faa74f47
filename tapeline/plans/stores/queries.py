"""Store maintenance queries over a snapshot directory. Job output is written to scratch space and read back."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapeline.plans.stores import lake, serving
from tapeline.plans.stores.counts import (
    count_rows_by_month,
    count_rows_by_symbol_and_day,
)
from tapeline.plans.stores.curation import CuratedTrades
from tapeline.plans.stores.rollup import MinuteRollup
from tapeline.scratch import create_scratch_dir
from tapeline.sources import layouts, snapshot
from tapeline.sources.snapshot import AS_OF
from tapeline.sources.tables import Table


def scan_raw_lake(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 12
) -> DataFrame:
    """Return one month of lake trades, including those stored in another month's partition."""
    return lake.replay_month(snapshot.load_lake_rows(spark, data_dir), year, month)


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into large, correctly partitioned Parquet files and return partition statistics."""
    return lake.compact(
        snapshot.load_lake_rows(spark, data_dir),
        create_scratch_dir(spark, "compacted-lake"),
    )


def lake_object_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range and data quality counts of each lake file."""
    return lake.write_manifest(
        snapshot.load_lake_rows(spark, data_dir), create_scratch_dir(spark, "manifest")
    ).read()


def mart_rebuild_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the minute mart from the lake's full history and return its rows."""
    return lake.rebuild_minute_mart(
        snapshot.load_lake_rows(spark, data_dir), create_scratch_dir(spark, "mart")
    ).read()


def lake_serving_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake with the serving table to find missing or duplicated trades, by symbol and hour."""
    return serving.reconcile(
        snapshot.load_lake_rows(spark, data_dir),
        snapshot.read(spark, data_dir, "crypto_trades"),
    )


def serving_backfill_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the serving table with its missing trades backfilled from the lake."""
    scratch_dir = create_scratch_dir(spark, "backfill")
    serving_copy = Table(spark, f"{scratch_dir}/serving", layouts.SERVING)
    serving_copy.append(snapshot.read(spark, data_dir, "crypto_trades"), "copy")
    backfilled_table = serving.backfill(
        snapshot.load_lake_rows(spark, data_dir),
        serving_copy.path,
        f"{scratch_dir}/rejects",
    )
    return backfilled_table.read().drop("trade_date")


def serving_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run retention on copies of both stores and count the expired, archived and remaining rows by symbol and day."""
    scratch_dir = create_scratch_dir(spark, "retention")
    serving_copy = Table(spark, f"{scratch_dir}/serving", layouts.SERVING)
    lake_copy = Table(spark, f"{scratch_dir}/lake", layouts.LAKE)
    serving_copy.append(snapshot.read(spark, data_dir, "crypto_trades"), "copy")
    lake_copy.append(snapshot.load_lake_rows(spark, data_dir), "copy")
    join_keys = ["symbol", "trade_date"]
    report_df = serving.expire(serving_copy, lake_copy, as_of)
    report_df = report_df.join(
        count_rows_by_symbol_and_day(serving_copy.read(), "serving_rows"),
        join_keys,
        "full",
    )
    return report_df.join(
        count_rows_by_symbol_and_day(lake_copy.read(), "lake_rows"), join_keys, "left"
    ).fillna(0)


def lake_to_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean and quarantine tables and return every lake row with its validation result."""
    scratch_dir = create_scratch_dir(spark, "curation")
    curated = CuratedTrades(spark, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine")
    curated.rebuild(snapshot.load_lake_rows(spark, data_dir))
    return curated.read_all()


def stand_to_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the string-typed stand table to a serving table with numeric columns and return its rows."""
    scratch_dir = create_scratch_dir(spark, "migration")
    stand_df = snapshot.read(spark, data_dir, "stand_trades")
    return (
        serving.migrate_stand(
            stand_df, f"{scratch_dir}/serving", f"{scratch_dir}/rejects"
        )
        .read()
        .drop("trade_date")
    )


def write_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the serving table into daily partitions, sorted by symbol and time, and return its rows."""
    table = serving.bulk_load(
        snapshot.read(spark, data_dir, "crypto_trades"),
        create_scratch_dir(spark, "serving"),
    )
    return table.read().drop("trade_date")


def write_serving_table_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the stand table into monthly partitions, sorted by time, and return its rows."""
    table = Table(spark, create_scratch_dir(spark, "monthly"), layouts.STAND)
    table.replace(table.clustered(snapshot.read(spark, data_dir, "stand_trades")))
    return table.read().drop("trade_date")


def minute_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the minute rollup from the serving table, upsert the topic messages and return the result."""
    rollup = MinuteRollup(spark, create_scratch_dir(spark, "rollup"))
    rollup.seed(snapshot.read(spark, data_dir, "crypto_trades"))
    rollup.merge(snapshot.read(spark, data_dir, "topic_messages"))
    return rollup.read()


def monthly_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range of each store by month."""
    return count_rows_by_month(
        {
            "serving": snapshot.read(spark, data_dir, "crypto_trades"),
            "stand": snapshot.read(spark, data_dir, "stand_trades"),
            "lake": snapshot.load_lake_rows(spark, data_dir),
        }
    )
