"""Simulate restarts, outages and compactions by replaying captured rows in batches through the real jobs."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import timestamp_literal
from tapeline.operators.filters import filter_before, period_start, filter_since
from tapeline.plans.marts.columns import COUNT_COLUMNS
from tapeline.plans.stores import serving
from tapeline.scratch import materialize
from tapeline.sources import layouts
from tapeline.sources.catalog import CatalogTable
from tapeline.sources.tables import Table
from tapeline.streaming.flows import Dashboards, MainVariant
from tapeline.streaming.jobs import Flow
from tapeline.streaming.tickers import RowCounts

_RESTART_REPORT_SCHEMA = "run_no int, sink string, added_rows bigint, total_rows bigint"


def simulate_restarts(
    messages: DataFrame, cutoffs: Sequence[datetime | None], root: str
) -> DataFrame:
    """Return each sink's added and total row counts after every run. ``root`` must be a new directory.

    Each run sees the messages appended before its cutoff, or all messages if the cutoff is None. Jobs are
    recreated for every run, so only the state persisted under ``root`` carries over.
    """
    spark = messages.sparkSession
    is_delivered = F.lit(False)
    totals = {"lake": 0, "serving": 0}
    report = []
    for run_no, cutoff in enumerate(cutoffs, start=1):
        variant = MainVariant(spark, root)
        is_visible = (
            F.col("appended_at") < timestamp_literal(cutoff) if cutoff else F.lit(True)
        )
        variant.topic.append(
            messages.filter(is_visible & ~is_delivered), f"run-{run_no}"
        )
        is_delivered |= is_visible
        Flow([variant.consumers()]).drain()
        for sink, table in (("lake", variant.lake), ("serving", variant.serving)):
            total = table.read().count()
            report.append(
                {
                    "run_no": run_no,
                    "sink": sink,
                    "added_rows": total - totals[sink],
                    "total_rows": total,
                }
            )
            totals[sink] = total
    return spark.createDataFrame(pa.Table.from_pylist(report), _RESTART_REPORT_SCHEMA)


def simulate_scheduled_refreshes(
    trades: DataFrame,
    stand_trades: DataFrame,
    refresh_times: Sequence[datetime],
    period_hours: int,
    root: str,
) -> DataFrame:
    """Return each mart's row count, time range and last-hour counts after every refresh.

    Rows are appended once the simulated clock passes their timestamp, so refreshes after the last trade
    simulate an outage. ``root`` must be a new directory.
    """
    spark = trades.sparkSession
    tables = Table(spark, f"{root}/serving", layouts.SERVING), Table(
        spark, f"{root}/stand", layouts.STAND
    )
    dashboards = Dashboards(spark, f"{root}/marts")
    reports = []
    for index, (start, end) in enumerate(
        zip(
            [period_start(refresh_times[0], period_hours), *refresh_times],
            refresh_times,
        )
    ):
        for table, df in zip(tables, (trades, stand_trades)):
            table.append(filter_before(filter_since(df, start), end), f"tick-{index}")
        dashboards.flow(*tables, end, period_hours).drain()
        minute_mart = dashboards.minute_mart.read().withColumns(
            dict.fromkeys(COUNT_COLUMNS, F.lit(None).cast("long"))
        )
        summary_df = _summarize_mart(minute_mart, "minute", end).union(
            _summarize_mart(dashboards.ten_second_mart.read(), "10s", end)
        )
        reports.append(materialize(summary_df, "tick"))
    return reduce(DataFrame.union, reports)


def simulate_table_lifecycle(
    trades: DataFrame, second_load_start: datetime, table_name: str, root: str
) -> DataFrame:
    """Compare SQL reads of a serving catalog table with a streaming consumer's row counts, per stage and symbol.

    The stages are an initial load, a compaction, a second load, and a repeated ``create`` followed by another
    compaction. ``root`` must be a new directory.
    """
    spark = trades.sparkSession
    table = CatalogTable(spark, table_name, f"{root}/serving", layouts.SERVING).create()
    stages = [
        lambda: table.append(filter_before(trades, second_load_start), "first-load"),
        lambda: serving.compact(table),
        lambda: table.append(filter_since(trades, second_load_start), "second-load"),
        lambda: serving.compact(table.create()),
    ]
    reports = []
    for stage_no, stage in enumerate(stages, start=1):
        stage()
        consumer = RowCounts(spark, f"{root}/counts")
        consumer.follow(table, f"{root}/checkpoint").drain()
        time_bounds = F.min("trade_time").alias("first_time"), F.max(
            "trade_time"
        ).alias("last_time")
        table_stats = (
            spark.table(table_name)
            .groupBy("symbol")
            .agg(F.count("*").alias("row_count"), *time_bounds)
        )
        comparison_df = table_stats.join(
            consumer.read().toDF("symbol", "followed_rows"), "symbol", "full"
        )
        reports.append(
            materialize(
                comparison_df.select(F.lit(stage_no).alias("stage_no"), "*"), "stage"
            )
        )
    return reduce(DataFrame.union, reports)


def _summarize_mart(mart: DataFrame, name: str, as_of: datetime) -> DataFrame:
    return mart.agg(
        timestamp_literal(as_of).alias("as_of"),
        F.lit(name).alias("mart"),
        F.count("*").alias("mart_rows"),
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        *(F.max(column).alias(column) for column in COUNT_COLUMNS),
    )
