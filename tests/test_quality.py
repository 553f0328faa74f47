"""Test boundary cases of feed and table quality checks against hand-computed results. Invalid payloads are synthetic."""

import pytest

from tapeline.operators.decode import decode_frames
from tapeline.operators.verdicts import filter_rejected
from tapeline.plans.quality import feed, topic
from tapeline.plans.quality import trades as checks
from tapeline.plans.quality.recovery import recover_trades
from tapeline.sources import layouts
from tests.build import (
    BTC,
    ETH,
    XRP,
    at,
    make_frame,
    make_message,
    millis,
    make_payload_rows,
    rows,
    make_trades,
)
from tests.compare import collect_sorted_tuples


def test_recovers_trades_only_from_repairable_frames(spark):
    now_ms = millis(at(0))
    recoverable = [
        f'{{"data":{make_frame(BTC)}}}',
        f"[{make_frame(ETH)},7,{make_frame(XRP, T=now_ms * 1000 + 1)}]",
        make_frame(T=str(now_ms)),
    ]
    unrecoverable = [
        make_frame()[:-1],
        make_frame(price="n/a"),
        make_frame(T=-1),
        make_frame(T=str(now_ms - 10**9)),
        make_frame(e="aggTrade"),
        None,
    ]
    frames_df = rows(
        spark,
        layouts.FRAMES.fields,
        make_payload_rows([*recoverable, *unrecoverable, make_frame()]),
    )
    recovered_df = recover_trades(
        filter_rejected(decode_frames(frames_df)).select(
            layouts.REJECTED_FRAMES.columns
        )
    )
    assert collect_sorted_tuples(
        recovered_df, "frame_id", "item_no", "rejected_as", "symbol", "trade_time"
    ) == [
        (0, 1, "not_trade", BTC, at(0)),
        (1, 1, "malformed", ETH, at(0)),
        (1, 3, "malformed", XRP, at(0)),
        (2, 1, "bad_time", BTC, at(0)),
    ]


def test_finds_trade_number_gaps_within_and_across_blocks_of_all_sizes(spark):
    trade_numbers = [2**63 - 1, 5, 3, 3, 2**16 - 1, 2**16, 2**40]
    frames_df = rows(
        spark,
        layouts.FRAMES.fields,
        make_payload_rows(
            [*(make_frame(t=number) for number in trade_numbers), make_frame(ETH, t=4)]
        ),
    )
    assert collect_sorted_tuples(
        feed.find_trade_number_gaps(frames_df), "first_missing", "last_missing"
    ) == [
        (4, 4),
        (6, 2**16 - 2),
        (2**16 + 1, 2**40 - 1),
        (2**40 + 1, 2**63 - 2),
    ]


def test_measures_lateness_across_offset_blocks_using_only_valid_messages(spark):
    payloads = {
        0: make_message(time=at(1)),
        1: make_message(None, time=at(9)),
        7: make_message(time=at(1)),
        9: make_message(time=at(0)),
    }
    messages_df = rows(
        spark,
        layouts.MESSAGES.fields,
        [(0, offset, at(0), payload) for offset, payload in payloads.items()],
    )
    assert collect_sorted_tuples(
        topic.audit_partitions(messages_df, offsets_per_block=2)
    ) == [(0, 4, 0, 9, 6, 1, 1, 60_000)]


def test_outage_requires_gap_over_thirty_seconds(spark):
    trades_df = make_trades(
        spark,
        [
            (BTC, 1, at(0)),
            (ETH, 1, at(0, 30)),
            (BTC, 1, at(1, 0.001)),
            (BTC, 1, at(3001, 0.001)),
        ],
    )
    assert collect_sorted_tuples(checks.outages(trades_df), "silent_seconds") == [
        (30.001,),
        (180_000.0,),
    ]


@pytest.mark.parametrize("min_lane_rows", [1, 1000])
def test_price_spike_requires_five_trades_and_deviation_over_five_percent(
    spark, min_lane_rows
):
    prices = {
        BTC: [100, 100, 100, 105, 94.9],
        ETH: [100, 100, 100, 900],
        XRP: [100, 100, 100, 105, 95],
    }
    trades_df = make_trades(
        spark,
        [
            (symbol, price, at(0, price / 2))
            for symbol in prices
            for price in prices[symbol]
        ],
    )
    assert collect_sorted_tuples(
        checks.price_spikes(trades_df, min_lane_rows), "symbol", "price", "median_price"
    ) == [(BTC, 94.9, 100)]
