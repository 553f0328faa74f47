"""Test that approximate aggregates meet their stated error bounds on groups large enough to be approximated."""

import random
from bisect import bisect_left, bisect_right
from datetime import timedelta

from tapeline.plans.analytics import prices
from tapeline.plans.quality.feed import compute_latency_percentiles
from tapeline.sources import layouts
from tests.build import BTC, ETH, INF, NAN, at, make_frame, rows, make_trades
from tests.compare import collect_sorted_tuples


def assert_within_rank_error(values, estimates):
    values = sorted(values)
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        assert values[0] <= estimate <= values[-1]
        assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values) + 1
        assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values) - 1


def test_trade_size_quantiles(spark):
    rng = random.Random(1)
    sizes = {
        BTC: [rng.paretovariate(1) for _ in range(40_000)] + [1.5] * 20_000,
        ETH: [3.0],
    }
    trades = [
        (symbol, 1.0, size, at(0))
        for symbol in sizes
        for size in [*sizes[symbol], NAN, INF, 0.0, -1.0]
    ]
    actual = prices.trade_size_quantiles(
        rows(spark, layouts.TRADES.fields, trades)
    ).collect()
    assert len(actual) == len(sizes)
    for row in actual:
        symbol_sizes = sizes[row.symbol]
        assert (row.trade_date, row.trade_count, row.max_quantity) == (
            at(0).date(),
            len(symbol_sizes),
            max(symbol_sizes),
        )
        assert_within_rank_error(
            symbol_sizes, {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}
        )


def test_latency_percentiles_require_only_trade_event_type_and_timestamp(spark):
    rng = random.Random(2)
    delays = [round(rng.lognormvariate(4, 2)) - 30 for _ in range(8000)]
    payloads = [
        make_frame(None, "junk", at(30) - timedelta(milliseconds=delay))
        for delay in delays
    ]
    payloads += [None, make_frame(e="aggTrade"), make_frame(T="5")]
    frames = [
        (frame_id, 1, at(30, 0.0009), payload)
        for frame_id, payload in enumerate(payloads)
    ]
    (row,) = compute_latency_percentiles(
        rows(spark, layouts.FRAMES.fields, frames)
    ).collect()
    assert (row.collector_id, row.hour_start, row.frame_count, row.max_ms) == (
        1,
        at(0),
        len(delays),
        max(delays),
    )
    assert_within_rank_error(
        delays, {0.5: row.p50_ms, 0.95: row.p95_ms, 0.99: row.p99_ms}
    )


def test_distinct_price_levels_are_within_tolerance_and_ignore_duplicates(spark):
    first_day = [(BTC, 1 + tick / 100, at(0)) for tick in range(45_000)]
    second_day = [(BTC, 1 + tick / 100, at(1440)) for tick in range(44_990, 45_010)]
    trades_df = make_trades(
        spark, [*first_day, *second_day, (BTC, NAN, at(0)), (ETH, 0, at(0))]
    )
    baseline, with_duplicates = (
        collect_sorted_tuples(prices.distinct_price_levels(df))
        for df in (trades_df, trades_df.union(trades_df))
    )
    assert [row[:3] for row in baseline] == [
        (BTC, "2025-01-02", 45_000),
        (BTC, "2025-01-03", 20),
        (BTC, "all", 45_020),
    ]
    for row, exact_count in zip(baseline, (45_000, 20, 45_010)):
        assert abs(row[3] - exact_count) <= 0.05 * exact_count
    assert [row[3] for row in with_duplicates] == [row[3] for row in baseline]
