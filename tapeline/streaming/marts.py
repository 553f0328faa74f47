"""Materialised marts that are refreshed incrementally as trades arrive.

Each micro-batch is merged into stored bucket totals, and the mart is recomputed from the totals in
its period. A refresh therefore never rereads a trade, yet a trade that arrives days late still
corrects its bucket and the subsequent averages. The mart is also refreshed as time advances,
so an outage shows up as falling counts and an increasingly stale last row.

``as_of`` is a fixed time, a callable that returns the time, or None for the system clock. It is rounded
down to a bucket boundary. Trades before the period are never read, so the totals are rebuilt
if the period start moves earlier, as well as after the source table is rewritten.
"""

from collections.abc import Callable
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame

from tapeline.functions.times import MINUTE, as_utc, floor_to_bucket
from tapeline.operators.bars import sum_by_key, price_totals, with_avg_price
from tapeline.operators.filters import (
    filter_dashboard_symbols,
    period_start,
    filter_since,
)
from tapeline.plans.marts import minute, ten_second
from tapeline.sources import layouts
from tapeline.sources.daily import DailyTable
from tapeline.sources.files import FileSystemClient
from tapeline.sources.streams import Source
from tapeline.sources.tables import Table
from tapeline.streaming.jobs import MicroBatch, StreamJob, build_job_for_generation

WEEK_HOURS = 168

# Minimum and maximum refresh interval supported by the stand's dashboard, in seconds.
STAND_REFRESH_RANGE = (5, 300)

Clock = datetime | Callable[[], datetime] | None

_HORIZON_FOLDER = "since-%Y%m%dT%H%M%S"


def refresh_minute_mart(
    trades: Source,
    mart_dir: str,
    checkpoint_dir: str,
    *,
    as_of: Clock = None,
    period_hours: int = WEEK_HOURS,
    interval_seconds: float = 60,
    block_size: int | None = None,
) -> StreamJob:
    """Build the job that refreshes the minute mart. Each refresh overwrites the mart."""
    mart = Table(trades.spark, mart_dir, minute.LAYOUT).create()
    now = _make_bucket_clock(as_of, MINUTE)

    def build_job(generation_dir: str) -> StreamJob:
        state_dir, cutoff = _resolve_totals_dir(
            trades, generation_dir, period_start(now(), period_hours)
        )
        totals = DailyTable(
            trades.spark, f"{state_dir}/totals", layouts.MINUTE_TOTALS, "minute"
        )

        def upsert_totals(batch: MicroBatch) -> None:
            totals.upsert(
                price_totals(batch.rows),
                lambda df: sum_by_key(df, "symbol", "minute"),
                batch.label,
            )

        def build_mart(end: datetime) -> DataFrame:
            return minute.mart_from_prices(
                with_avg_price(totals.read_since(period_start(end, period_hours)))
            )

        refresh = _MartRefresher(mart, now, upsert_totals, build_mart)
        stream = filter_dashboard_symbols(
            filter_since(trades.stream(block_size), cutoff)
        ).select("symbol", "price", "trade_time")
        return StreamJob(
            stream, refresh, f"{state_dir}/stream", interval_seconds, tick=refresh
        )

    return build_job_for_generation(trades, checkpoint_dir, build_job)


def refresh_ten_second_mart(
    rows: Source,
    mart_dir: str,
    checkpoint_dir: str,
    *,
    as_of: Clock = None,
    period_hours: int = ten_second.PERIOD_HOURS,
    interval_seconds: float = 5,
    block_size: int | None = None,
) -> StreamJob:
    """Build the job that refreshes the stand's mart and its last-hour counts. Each refresh overwrites the mart."""
    min_interval, max_interval = STAND_REFRESH_RANGE
    if not min_interval <= interval_seconds <= max_interval:
        raise ValueError(
            f"The refresh interval is {min_interval} to {max_interval} seconds, got {interval_seconds}."
        )
    mart = Table(rows.spark, mart_dir, ten_second.LAYOUT).create()
    now = _make_bucket_clock(as_of, ten_second.BUCKET_SECONDS)

    def build_job(generation_dir: str) -> StreamJob:
        state_dir, cutoff = _resolve_totals_dir(
            rows, generation_dir, period_start(now(), period_hours)
        )
        totals = DailyTable(
            rows.spark, f"{state_dir}/totals", ten_second.TOTALS_LAYOUT, "bucket_start"
        )

        def upsert_totals(batch: MicroBatch) -> None:
            totals.upsert(
                ten_second.aggregate_bucket_totals(batch.rows),
                lambda df: sum_by_key(df, "bucket_start"),
                batch.label,
            )

        def build_mart(end: datetime) -> DataFrame:
            period_totals = totals.read_since(period_start(end, period_hours))
            return ten_second.build_mart_from_totals(
                period_totals, period_start(end, ten_second.COUNT_WINDOW_HOURS)
            )

        refresh = _MartRefresher(mart, now, upsert_totals, build_mart)
        stream = filter_since(rows.stream(block_size), cutoff).select(
            "symbol", "price", "trade_time"
        )
        return StreamJob(
            stream, refresh, f"{state_dir}/stream", interval_seconds, tick=refresh
        )

    return build_job_for_generation(rows, checkpoint_dir, build_job)


class _MartRefresher:
    """Refreshes a mart when a micro-batch arrives or the as-of time changes. These calls come from different threads."""

    def __init__(
        self,
        mart: Table,
        now: Callable[[], datetime],
        upsert_totals: Callable[[MicroBatch], None],
        build_mart: Callable[[datetime], DataFrame],
    ):
        self._mart = mart
        self._now = now
        self._add = upsert_totals
        self._mart_at = build_mart
        self._turn = Lock()
        self._published_as_of = None

    def __call__(self, batch: MicroBatch | None = None) -> None:
        with self._turn:
            if batch:
                self._add(batch)
            as_of = self._now()
            if batch or as_of != self._published_as_of:
                self._mart.replace(self._mart_at(as_of))
                self._published_as_of = as_of


def _make_bucket_clock(as_of: Clock, bucket_seconds: int) -> Callable[[], datetime]:
    return lambda: floor_to_bucket(
        as_utc(as_of() if callable(as_of) else as_of), bucket_seconds
    )


def _resolve_totals_dir(
    source: Source, generation_dir: str, start: datetime
) -> tuple[str, datetime]:
    """Return the state directory whose totals cover all trades since ``start``, and the time those totals begin."""
    dir_names = FileSystemClient(source.spark, generation_dir).find(
        generation_dir, "since-*"
    )
    cutoffs = (datetime.strptime(name, _HORIZON_FOLDER) for name in dir_names)
    cutoff = max((cutoff for cutoff in cutoffs if cutoff <= start), default=start)
    return f"{generation_dir}/{cutoff:{_HORIZON_FOLDER}}", cutoff
