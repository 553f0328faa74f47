"""Test tie-breaking and parameter handling in the analytics queries against hand-computed results."""

import pytest

from tapeline.plans.analytics import expected_sql, orders, prices, risk
from tapeline.sources import layouts, snapshot
from tests.build import (
    BTC,
    ETH,
    NAN,
    XRP,
    at,
    make_frame,
    make_payload_rows,
    rows,
    make_trades,
)
from tests.compare import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.mark.parametrize("widths", [[60], [300], [300, 60]])
def test_candles_break_timestamp_ties_with_lowest_open_and_highest_close(spark, widths):
    trades_df = make_trades(
        spark,
        [
            (BTC, price, at(minute))
            for minute, price in [(0, 5), (0, 3), (4, 1), (4, 2), (4, NAN)]
        ],
    )
    expected_candles = [(60, at(0), 3, 5), (60, at(4), 1, 2), (300, at(0), 3, 2)]
    candles = collect_sorted_tuples(
        prices.candles(trades_df, widths),
        "width_seconds",
        "bucket_start",
        "open_price",
        "close_price",
    )
    assert candles == [candle for candle in expected_candles if candle[0] in widths]


def test_candle_widths_must_be_whole_minutes(spark):
    with pytest.raises(ValueError, match="whole minutes"):
        prices.candles(make_trades(spark, []), [90])


def test_grid_forward_fills_prices_and_never_backward_fills(spark):
    trades_df = make_trades(
        spark,
        [(BTC, 7, at(-1000)), (BTC, 8, at(59)), (ETH, 1, at(58)), (ETH, 9, at(60))],
    )
    grid = collect_sorted_tuples(
        prices.build_forward_filled_grid(trades_df, at(60, 30), period_hours=1)
    )
    assert grid[0] == (BTC, at(0), 7, 1000)
    assert grid[58:] == [
        (BTC, at(58), 7, 1058),
        (BTC, at(59), 8, 0),
        (ETH, at(58), 1, 0),
        (ETH, at(59), 1, 1),
    ]


def test_drawdown_uses_earliest_peak_and_trough(spark):
    price_series = [(0, 10), (20_000, 10), (20_001, 5), (40_000, 20), (40_000, 10)]
    trades_df = make_trades(
        spark,
        [
            *((BTC, price, at(minute)) for minute, price in price_series),
            (ETH, 1, at(0)),
            (ETH, 2, at(90)),
        ],
    )
    assert collect_sorted_tuples(risk.deepest_drawdowns(trades_df)) == [
        (BTC, at(0), 10, at(20_001), 5, 0.5),
        (ETH, at(0), 1, at(0), 1, 0),
    ]


def test_drawdowns_are_independent_of_partitioning(spark, awkward_dir):
    actual_df = risk.deepest_drawdowns(
        snapshot.read(spark, awkward_dir, "crypto_trades"), min_lane_rows=1
    )
    assert_same_rows(actual_df, run_sql(expected_sql.MAX_DRAWDOWNS, awkward_dir))


@pytest.mark.parametrize("copies", [2, 400], ids=["ordinary", "crowded"])
def test_deduplicates_fills_only_when_all_fields_match(spark, copies):
    duplicates = [make_frame(t=1)] * copies + [make_frame(t=1, price="100.50")]
    same_order = [
        make_frame(t=1, price="101.0"),
        make_frame(t=1, q="4.0"),
        make_frame(t=2),
        make_frame(t=2),
    ]
    other_orders = [
        make_frame(t=1, time=at(0, 0.001)),
        make_frame(t=1, m=False, q="4.0"),
        make_frame("", t=1),
    ]
    # Synthetic invalid frames; none of them counts as a fill.
    invalid = [
        None,
        "",
        "{",
        make_frame(None),
        make_frame(t=None),
        make_frame(m=None),
        make_frame(T=None),
        make_frame(q="0.0"),
    ]
    xrp_fills = [make_frame(XRP, time=at(0, second)) for second in range(400)]
    frames_df = rows(
        spark,
        layouts.FRAMES.fields,
        make_payload_rows(
            [*duplicates, *same_order, *other_orders, *invalid, *xrp_fills]
        ),
    )
    assert collect_sorted_tuples(orders.compute_hourly_order_flow(frames_df)) == [
        ("", at(0), "sell", 1, 1, 0, 2, 2, 1),
        (BTC, at(0), "buy", 1, 1, 0, 4, 4, 0.25),
        (BTC, at(0), "sell", 2, 5, 1, 12, 10, 0.75),
        (XRP, at(0), "sell", 400, 400, 0, 800, 2, 1),
    ]


@pytest.mark.parametrize("payloads", [[], [None]])
def test_order_flow_is_empty_without_fills(spark, payloads):
    assert (
        collect_sorted_tuples(
            orders.compute_hourly_order_flow(
                rows(spark, layouts.FRAMES.fields, make_payload_rows(payloads))
            )
        )
        == []
    )
