"""Test that stored results are independent of input order, batch boundaries and interruptions."""

import logging
import random
import time

import pytest

from tapeline.plans.marts import expected_sql as marts_sql
from tapeline.plans.marts import ten_second
from tapeline.plans.stores import serving
from tapeline.sources import layouts
from tapeline.sources.tables import Table
from tapeline.streaming import expected_sql
from tapeline.streaming.buckets import (
    ClosedCandles,
    LastHourCounts,
    LiveSpreads,
    MinutePrices,
)
from tapeline.streaming.dedup import DistinctTrades
from tapeline.streaming.jobs import MicroBatch
from tapeline.streaming.marts import refresh_minute_mart, refresh_ten_second_mart
from tapeline.streaming.progress import ExtractorProgress
from tapeline.streaming.sessions import ActivitySessions
from tapeline.streaming.tickers import IngestCounters, LatestPrices
from tests.build import (
    BTC,
    ETH,
    XRP,
    at,
    write_source_file,
    make_frame,
    make_message,
    make_payload_rows,
    make_stand_trades,
    make_trades,
)
from tests.compare import assert_same_rows, collect_sorted_tuples

MINUTES_TO_MIDNIGHT = 14 * 60

# Maps each live table or mart refresh to its source table and the SQL for its expected final result.
CASES = {
    MinutePrices: ("topic_messages", expected_sql.TOPIC_MINUTE_PRICES),
    LiveSpreads: ("topic_messages", expected_sql.LIVE_SPREADS),
    ClosedCandles: ("topic_messages", expected_sql.CLOSED_CANDLES),
    LatestPrices: ("topic_messages", expected_sql.LATEST_PRICES),
    IngestCounters: ("feed_frames", expected_sql.COLLECTOR_COUNTERS),
    ExtractorProgress: ("feed_frames", expected_sql.RUNNING_FRAME_TOTALS),
    DistinctTrades: ("feed_frames", expected_sql.DISTINCT_TRADES),
    LastHourCounts: ("stand_trades", expected_sql.SLIDING_HOUR_COUNTS),
    ActivitySessions: ("crypto_trades", expected_sql.ACTIVITY_SESSIONS),
    refresh_minute_mart: ("crypto_trades", marts_sql.WEEK_MINUTE_MART),
    refresh_ten_second_mart: ("stand_trades", marts_sql.TEN_SECOND_MART),
}


@pytest.mark.parametrize("seconds", [4, 301])
def test_ten_second_mart_rejects_out_of_range_refresh_interval(
    spark, tmp_path, seconds
):
    with pytest.raises(ValueError, match="5 to 300"):
        source = Table(spark, str(tmp_path), layouts.STAND)
        refresh_ten_second_mart(
            source,
            f"{tmp_path}/mart",
            f"{tmp_path}/checkpoint",
            interval_seconds=seconds,
        )


def test_late_trades_merge_into_sessions_across_date_partitions(spark, tmp_path):
    sessions = ActivitySessions(spark, str(tmp_path))
    long_session_minutes = [MINUTES_TO_MIDNIGHT + 2 + 5 * step for step in range(600)]
    batches = [
        [
            (BTC, MINUTES_TO_MIDNIGHT - 8),
            *((BTC, minute) for minute in long_session_minutes),
            (ETH, MINUTES_TO_MIDNIGHT - 1),
        ],
        [(BTC, MINUTES_TO_MIDNIGHT - 3)],
        [(ETH, MINUTES_TO_MIDNIGHT + 4), (ETH, MINUTES_TO_MIDNIGHT + 9.001)],
    ]
    for batch_id, batch in enumerate(batches):
        sessions.update(
            MicroBatch(
                make_trades(spark, [(symbol, 1, at(m)) for symbol, m in batch]),
                batch_id,
                str(batch_id),
            )
        )
    assert collect_sorted_tuples(sessions.read()) == [
        (BTC, at(MINUTES_TO_MIDNIGHT - 8), at(long_session_minutes[-1]), 602),
        (ETH, at(MINUTES_TO_MIDNIGHT - 1), at(MINUTES_TO_MIDNIGHT + 4), 2),
        (ETH, at(MINUTES_TO_MIDNIGHT + 9.001), at(MINUTES_TO_MIDNIGHT + 9.001), 1),
    ]


def test_candle_closes_two_minutes_after_window_end(spark, tmp_path):
    topic = Table(spark, f"{tmp_path}/topic", layouts.MESSAGES)
    messages = [
        (at(2, 59.999), make_message(price=1.0)),
        (at(3), make_message(price=9.0)),
        (at(3), make_message(time=at(1))),
    ]
    write_source_file(
        topic.path,
        topic.layout,
        [(0, offset, *message) for offset, message in enumerate(messages)],
    )
    candles = ClosedCandles(spark, f"{tmp_path}/candles")
    candles.follow(topic, f"{tmp_path}/checkpoint").drain()

    assert collect_sorted_tuples(candles.read(), "minute", "high_price") == [
        (at(0), 1.0),
        (at(1), 100.5),
    ]
    assert collect_sorted_tuples(candles.read(final_by=at(3)), "minute") == [(at(0),)]
    assert collect_sorted_tuples(candles.late.read(), "topic_offset", "price") == [
        (1, 9.0)
    ]


def make_trades_for_all_symbols(price, minute):
    return [(symbol, price, at(minute)) for symbol in (BTC, ETH, XRP)]


@pytest.fixture
def table(spark, tmp_path):
    """Return a serving table with one trade per symbol at a price of 10."""
    serving_table = Table(spark, f"{tmp_path}/serving", layouts.SERVING)
    serving_table.append(
        make_trades(spark, make_trades_for_all_symbols(10, 0)), "first"
    )
    return serving_table


def test_ten_second_mart_counts_expire_without_new_data(spark, tmp_path):
    source = Table(spark, f"{tmp_path}/stand", layouts.STAND)
    mart = Table(spark, f"{tmp_path}/10s", ten_second.LAYOUT)
    source.append(
        make_stand_trades(spark, make_trades_for_all_symbols("10", 0)), "first"
    )
    for as_of, expected_counts in ((at(1), [(1,)]), (at(300), [(0,)]), (at(3000), [])):
        refresh_ten_second_mart(
            source, mart.path, f"{tmp_path}/refresh", as_of=as_of
        ).drain()
        assert collect_sorted_tuples(mart.read(), "btc_count") == expected_counts
        assert_same_rows(mart.read(), ten_second.ten_second_mart(source.read(), as_of))


@pytest.mark.parametrize(
    "kind", [IngestCounters, ExtractorProgress], ids=lambda kind: kind.__name__
)
def test_logs_running_totals_after_each_batch(spark, tmp_path, caplog, kind):
    feed = Table(spark, f"{tmp_path}/feed", layouts.FRAMES)
    caplog.set_level(logging.INFO, "tapeline")
    for payload in (make_frame(), None):
        write_source_file(feed.path, feed.layout, make_payload_rows([payload]))
    kind(spark, f"{tmp_path}/totals").follow(
        feed, f"{tmp_path}/follow", block_size=1
    ).drain()
    logged_totals = [
        record.args for record in caplog.records if record.name == kind.__module__
    ]
    assert [
        (batch_id, row["total_frames"], row["failed_frames"])
        for batch_id, row in logged_totals
    ] == [(0, 1, 0), (1, 2, 1)]
