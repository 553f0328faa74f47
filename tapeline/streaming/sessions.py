"""Sessionisation of trades per symbol, used to detect halts, listings and dropped subscriptions."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.times import MINUTE, seconds_between
from tapeline.operators.bars import group_by_bucket
from tapeline.sources.daily import DailyTable
from tapeline.sources.layouts import Layout
from tapeline.streaming.jobs import MicroBatch
from tapeline.streaming.live import LiveTable

# An inactivity gap longer than this ends a session.
GAP_SECONDS = 5 * MINUTE


class ActivitySessions(LiveTable):
    """Trading sessions built from the serving table, with one row per session, partitioned by end date.

    Trades within a bucket as wide as the gap always share a session, so each micro-batch is pre-aggregated
    to one partial session per symbol and bucket: at most 288 a day, regardless of the symbol's volume.
    These are merged with adjacent stored sessions, which a late trade may extend or connect.
    """

    LAYOUT = Layout(
        "symbol string, session_start timestamp_ntz, session_end timestamp_ntz, trade_count bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = DailyTable(spark, path, self.LAYOUT, "session_end")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("symbol", "trade_time")

    def update(self, batch: MicroBatch) -> None:
        partial_sessions = group_by_bucket(batch.rows, GAP_SECONDS, "bucket").agg(
            F.min("trade_time").alias("session_start"),
            F.max("trade_time").alias("session_end"),
            F.count("*").alias("trade_count"),
        )
        self._table.upsert(
            partial_sessions.drop("bucket"),
            join_spells,
            batch.label,
            also_rewrite=self._days_of_nearby_sessions,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _days_of_nearby_sessions(self, days: list[str]) -> list[str]:
        """Return the partitions containing sessions that a trade on any of the given days could belong to."""
        gap = timedelta(seconds=GAP_SECONDS)
        first_day = (F.col("session_start") - gap).cast("date")
        last_day = (F.col("session_end") + gap).cast("date")
        overlaps_days = F.exists(
            F.lit(days).cast("array<date>"),
            lambda day: day.between(first_day, last_day),
        )
        earliest_end = datetime.fromisoformat(min(days)) - gap
        return self._table.periods_of(
            self._table.read_since(earliest_end).filter(overlaps_days)
        )


def join_spells(spells: DataFrame) -> DataFrame:
    """Merge each symbol's partial sessions that overlap or are at most ``GAP_SECONDS`` apart."""
    duration_seconds = seconds_between(F.col("session_start"), F.col("session_end"))
    gap_duration = F.make_interval(
        secs=(duration_seconds + GAP_SECONDS).cast("decimal(18, 6)")
    )
    sessions = spells.groupBy(
        "symbol", F.session_window("session_start", gap_duration)
    ).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("trade_count").alias("trade_count"),
    )
    return sessions.drop("session_window")
