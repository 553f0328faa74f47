"""Extractor progress reporting: cumulative frame counts at intervals of a few seconds."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import bucket_start, utc_date
from tapeline.operators.bars import sum_by_key
from tapeline.operators.decode import decode_text_frames
from tapeline.operators.ordered import prefix_sum, with_prefix_aggregates
from tapeline.sources.daily import DailyTable
from tapeline.sources.layouts import Layout
from tapeline.streaming.jobs import MicroBatch
from tapeline.streaming.live import LiveTable

log = logging.getLogger(__name__)

REPORT_INTERVAL_SECONDS = 5

_KEY_COLUMNS = ["collector_id", "report_time"]
_COUNT_COLUMNS = ["total_frames", "stored_frames", "failed_frames"]


class ExtractorProgress(LiveTable):
    """Cumulative feed frame counts per collector, at the end of every interval in which it received frames.

    The table stores per-interval counts and computes running totals on read. A late frame therefore
    rewrites a single day rather than all subsequent reports.
    """

    LAYOUT = Layout(
        ", ".join(
            [
                "collector_id bigint, report_time timestamp_ntz",
                *(f"{n} bigint" for n in _COUNT_COLUMNS),
            ]
        )
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = DailyTable(spark, path, self.LAYOUT, "report_time")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("collector_id", "received_at", "payload")

    def update(self, batch: MicroBatch) -> None:
        report_time = bucket_start("received_at", REPORT_INTERVAL_SECONDS) + timedelta(
            seconds=REPORT_INTERVAL_SECONDS
        )
        by_interval = (
            decode_text_frames(batch.rows)
            .withColumn("report_time", report_time)
            .groupBy(_KEY_COLUMNS)
        )
        batch_counts = by_interval.agg(
            F.count("*"), F.count_if(F.isnull("reason")), F.count("reason")
        ).toDF(*_KEY_COLUMNS, *_COUNT_COLUMNS)
        self._table.upsert(
            batch_counts, lambda df: sum_by_key(df, *_KEY_COLUMNS), batch.label
        )
        if log.isEnabledFor(logging.INFO):
            for totals in sum_by_key(
                self._table.read().drop("report_time"), "collector_id"
            ).toLocalIterator():
                log.info("After batch %d: %s", batch.number, totals.asDict())

    def read(self) -> DataFrame:
        prefix_sums = {f"earlier_{name}": prefix_sum(name) for name in _COUNT_COLUMNS}
        df = with_prefix_aggregates(
            self._table.read(),
            ["collector_id"],
            "report_time",
            utc_date("report_time"),
            **prefix_sums,
        )
        return df.select(
            *_KEY_COLUMNS,
            *(
                (F.col(f"earlier_{name}") + F.col(name)).alias(name)
                for name in _COUNT_COLUMNS
            ),
        )
