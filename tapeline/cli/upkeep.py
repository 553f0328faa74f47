"""Maintenance commands that load, repair or rewrite a data store. All are safe to rerun."""

from pyspark.sql import DataFrame, SparkSession

from tapeline.cli.options import (
    AsOf,
    CatalogName,
    FeedSource,
    LakeDir,
    LegacyLayout,
    PeriodHours,
    RejectsDir,
    ServingDir,
    StandDir,
    Strict,
    TargetDir,
    TopicAddress,
)
from tapeline.plans.quality.feed import split_frames
from tapeline.plans.stores import serving
from tapeline.plans.stores.curation import CuratedTrades
from tapeline.plans.stores.lake import compact, rebuild_minute_mart, write_manifest
from tapeline.plans.stores.rollup import MinuteRollup
from tapeline.sources import layouts
from tapeline.sources.catalog import open_table
from tapeline.sources.feeds import open_feed
from tapeline.sources.lake import read_lake
from tapeline.sources.tables import Table
from tapeline.sources.topics import open_topic


def split_feed(
    spark: SparkSession,
    feed: FeedSource,
    target: TargetDir,
    rejects: RejectsDir,
    strict: Strict = False,
) -> None:
    """Split captured frames into a serving table and rejected records."""
    split_frames(open_feed(spark, feed).read(), target, rejects, strict=strict)


def compact_lake(
    spark: SparkSession, lake: LakeDir, target: TargetDir, legacy: LegacyLayout = False
) -> DataFrame:
    """Compact a lake into a few large files, writing each row to its correct month partition."""
    return compact(read_lake(spark, lake, legacy=legacy), target)


def lake_manifest(
    spark: SparkSession, lake: LakeDir, target: TargetDir, legacy: LegacyLayout = False
) -> None:
    """Write a manifest of each lake file's time range and data quality issues."""
    write_manifest(read_lake(spark, lake, legacy=legacy), target)


def rebuild_mart(
    spark: SparkSession, lake: LakeDir, target: TargetDir, legacy: LegacyLayout = False
) -> None:
    """Rebuild the minute mart from the lake's full history."""
    rebuild_minute_mart(read_lake(spark, lake, legacy=legacy), target)


def rewrite_serving(spark: SparkSession, table: ServingDir, target: TargetDir) -> None:
    """Rewrite trades into a serving table with a few sorted files per day."""
    serving.bulk_load(Table(spark, table, layouts.SERVING).read(), target)


def compact_serving(
    spark: SparkSession, table: ServingDir, name: CatalogName = None
) -> None:
    """Compact the serving table's small batches in place. Batch and streaming readers can keep running."""
    serving.compact(open_table(spark, table, layouts.SERVING, name))


def expire(
    spark: SparkSession,
    table: ServingDir,
    lake: LakeDir,
    name: CatalogName = None,
    as_of: AsOf = None,
    period_hours: PeriodHours = serving.RETENTION_HOURS,
) -> DataFrame:
    """Delete trades older than the retention period from the serving table, once they are archived in the lake."""
    tables = open_table(spark, table, layouts.SERVING, name), Table(
        spark, lake, layouts.LAKE
    )
    return serving.expire(*tables, as_of, period_hours)


def curate(
    spark: SparkSession,
    lake: LakeDir,
    target: TargetDir,
    rejects: RejectsDir,
    legacy: LegacyLayout = False,
) -> None:
    """Publish the lake's valid trades with normalised symbols, and quarantine the rest."""
    CuratedTrades(spark, target, rejects).rebuild(read_lake(spark, lake, legacy=legacy))


def backfill(
    spark: SparkSession,
    lake: LakeDir,
    table: ServingDir,
    rejects: RejectsDir,
    legacy: LegacyLayout = False,
) -> None:
    """Backfill the serving table with missing trades from the lake."""
    serving.backfill(read_lake(spark, lake, legacy=legacy), table, rejects)


def migrate_stand(
    spark: SparkSession,
    table: StandDir,
    target: TargetDir,
    rejects: RejectsDir,
    strict: Strict = False,
) -> None:
    """Migrate the stand's text table to a serving table with numeric columns."""
    serving.migrate_stand(
        Table(spark, table, layouts.STAND).read(), target, rejects, strict=strict
    )


def roll_up(
    spark: SparkSession, table: ServingDir, topic: TopicAddress, target: TargetDir
) -> DataFrame:
    """Seed a per-minute price rollup from stored trades, then merge in new messages from the topic."""
    rollup = MinuteRollup(spark, target)
    rollup.seed(Table(spark, table, layouts.SERVING).read())
    rollup.merge(open_topic(spark, topic).read())
    return rollup.read()


COMMANDS = (
    split_feed,
    compact_lake,
    lake_manifest,
    rebuild_mart,
    rewrite_serving,
    compact_serving,
    expire,
    curate,
    backfill,
    migrate_stand,
    roll_up,
)
