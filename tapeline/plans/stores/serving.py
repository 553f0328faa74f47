"""Serving table jobs: bulk load, compaction, retention, lake reconciliation, backfill and stand table migration.

Trades have no ID, so they are matched on all four fields, with timestamps at millisecond precision.
Duplicates are counted rather than joined, so identical rows collapse into one group instead of fanning out.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tapeline.functions.numbers import parse_decimal
from tapeline.functions.times import HOUR, utc_date, truncate_to_ms
from tapeline.markets import MAIN_PERIODS, PROBE_SYMBOL
from tapeline.operators.bars import group_by_bucket
from tapeline.operators.filters import filter_before, period_start, filter_since
from tapeline.operators.rows import evaluate_once, repeat_rows
from tapeline.operators.verdicts import (
    BAD_NUMBER,
    BAD_SYMBOL,
    filter_accepted,
    fail_on_rejects,
    filter_rejected,
)
from tapeline.scratch import materialize
from tapeline.sources import layouts
from tapeline.sources.lake import is_complete
from tapeline.sources.layouts import Layout
from tapeline.sources.tables import Table
from tapeline.sources.versions import generate_write_label

INCOMPLETE_LAKE_ROWS = Layout(f"object_name string, {layouts.TRADES.fields}")
MIGRATION_REJECTS = Layout(f"{layouts.TEXT_TRADES.fields}, reason string")

RETENTION_HOURS = max(MAIN_PERIODS.values())


def bulk_load(trades_df: DataFrame, table_dir: str) -> Table:
    """Overwrite a serving table with the given trades, in a few files per day, sorted by symbol and time."""
    table = Table(trades_df.sparkSession, table_dir, layouts.SERVING)
    table.replace(table.clustered(trades_df))
    return table


def compact(table: Table) -> None:
    """Compact the small batches appended by a stream without changing any rows.

    Batch and streaming readers can keep running. Stop writers first: a concurrent append aborts the rewrite.
    """
    _rewrite_filtered(table, lambda df: df)


def expire(
    table: Table,
    lake: Table,
    as_of: datetime | None = None,
    keep_hours: int = RETENTION_HOURS,
) -> DataFrame:
    """Delete trades older than ``keep_hours`` after archiving any copies that are missing from the lake.

    Each step is atomic and archiving runs first, so an interrupted or repeated run neither loses trades nor archives
    them twice. Stop writers first. Returns ``expired_rows`` and ``archived_rows`` by symbol and day.
    """
    cutoff = period_start(as_of, keep_hours)
    counts_df = count_copies_per_store(
        filter_before(lake.create().read(), cutoff), filter_before(table.read(), cutoff)
    )
    missing_count = F.greatest(F.col("in_serving") - F.col("in_lake"), F.lit(0))
    expired_df = materialize(
        counts_df.filter(F.col("in_serving") > 0).withColumn("lacking", missing_count),
        "expired",
    )
    if not expired_df.isEmpty():
        lake.append(
            repeat_rows(expired_df.filter(F.col("lacking") > 0), "lacking"),
            generate_write_label("expired"),
        )
        _rewrite_filtered(
            table,
            lambda df: filter_since(df, cutoff),
            expired_df.agg(F.sum("in_serving")).first()[0],
        )
    return expired_df.groupBy("symbol", utc_date("trade_time").alias("trade_date")).agg(
        F.sum("in_serving").alias("expired_rows"),
        F.sum("lacking").alias("archived_rows"),
    )


def count_copies_per_store(lake_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct, complete trade per store, as ``in_lake`` and ``in_serving``."""
    key_columns = layouts.TRADES.columns
    complete_lake_df = lake_df.filter(is_complete()).select(
        *key_columns, F.lit(True).alias("from_lake")
    )
    serving_ms_df = serving_df.withColumn("trade_time", truncate_to_ms("trade_time"))
    combined_df = complete_lake_df.unionByName(
        serving_ms_df.select(*key_columns, F.lit(False).alias("from_lake"))
    )
    return combined_df.groupBy(key_columns).agg(
        F.count_if("from_lake").alias("in_lake"),
        F.count_if(~F.col("from_lake")).alias("in_serving"),
    )


def reconcile(lake_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Return each store's total, matched and unmatched row counts by symbol and hour."""
    hourly_df = group_by_bucket(
        count_copies_per_store(lake_df, serving_df), HOUR, "hour_start"
    ).agg(
        F.sum("in_lake").alias("lake_rows"),
        F.sum("in_serving").alias("serving_rows"),
        F.sum(F.least("in_lake", "in_serving")).alias("matched_rows"),
    )
    return hourly_df.select(
        "symbol",
        "hour_start",
        "lake_rows",
        "serving_rows",
        "matched_rows",
        (F.col("lake_rows") - F.col("matched_rows")).alias("lake_only"),
        (F.col("serving_rows") - F.col("matched_rows")).alias("serving_only"),
    )


def backfill(lake_df: DataFrame, table_dir: str, rejects_dir: str) -> Table:
    """Append lake trades missing from the serving table, including their duplicates. Existing rows are unchanged.

    The append is atomic, so a rerun adds either all of the trades or none. Let the table's consumer
    catch up first: otherwise its pending trades would be backfilled here and then duplicated on delivery.
    """
    spark = lake_df.sparkSession
    table = Table(spark, table_dir, layouts.SERVING).create()
    Table(spark, rejects_dir, INCOMPLETE_LAKE_ROWS).replace(
        lake_df.filter(~is_complete()).hint("rebalance")
    )
    missing_df = (
        count_copies_per_store(lake_df, table.read())
        .filter(F.col("in_serving") == 0)
        .drop("in_serving")
    )
    table.append(repeat_rows(missing_df, "in_lake"), generate_write_label("backfill"))
    return table


def migrate_stand(
    stand_df: DataFrame, table_dir: str, rejects_dir: str, *, strict: bool = False
) -> Table:
    """Overwrite a serving table with the stand table's rows, parsing price and quantity as numbers.

    Rows with unparseable numbers or a blank or probe symbol go to the rejects table unchanged. With
    ``strict``, an unparseable number fails the job before either table changes.
    """

    def fail_on_parse_errors(written_df: DataFrame) -> None:
        fail_on_rejects(written_df.filter(F.col("reason") == BAD_NUMBER))

    # Count rows in the same pass that finds the rejects; the count determines the number of range partitions.
    spark = stand_df.sparkSession
    observation = Observation()
    rejected_df = filter_rejected(
        _with_rejection_reason(
            stand_df.observe(observation, F.count("*").alias("rows"))
        )
    ).select(MIGRATION_REJECTS.columns)
    Table(spark, rejects_dir, MIGRATION_REJECTS).replace(
        rejected_df.hint("rebalance"), check=fail_on_parse_errors if strict else None
    )

    # Range-partition first, so that sampling for the partition bounds doesn't parse any numbers.
    table = Table(spark, table_dir, layouts.SERVING)
    trades_df = filter_accepted(
        _with_rejection_reason(table.clustered(stand_df, observation.get["rows"]))
    )
    table.replace(
        trades_df.withColumns(
            {"price": F.col("price_value"), "quantity": F.col("quantity_value")}
        )
    )
    return table


def _rewrite_filtered(
    table: Table,
    filter_fn: Callable[[DataFrame], DataFrame],
    expected_dropped_count: int = 0,
) -> None:
    """Overwrite a table with its filtered rows, failing unless exactly ``expected_dropped_count`` rows are removed."""

    def check_row_counts(written_df: DataFrame) -> None:
        if written_df.count() + expected_dropped_count != table.read().count():
            raise RuntimeError(f"Another writer changed {table.path} meanwhile.")

    table.replace(table.clustered(filter_fn(table.read())), check=check_row_counts)


def _with_rejection_reason(stand_df: DataFrame) -> DataFrame:
    parsed_df = evaluate_once(
        stand_df,
        price_value=parse_decimal(F.col("price")),
        quantity_value=parse_decimal(F.col("quantity")),
    )
    has_invalid_number = F.isnull("price_value") | F.isnull("quantity_value")
    has_invalid_symbol = F.coalesce(F.col("symbol").isin("", PROBE_SYMBOL), F.lit(True))
    return parsed_df.withColumn(
        "reason",
        F.when(has_invalid_number, BAD_NUMBER).when(has_invalid_symbol, BAD_SYMBOL),
    )
