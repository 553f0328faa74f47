"""Small test cases with expected values computed by hand or in plain Python, without reference SQL."""

import math
import random
import statistics
from itertools import accumulate, pairwise

import pytest

from tapeline.plans.analytics import correlation, orders, risk, spreads
from tapeline.plans.marts import ten_second, views
from tapeline.plans.marts.requests import compute_request_period_stats
from tapeline.plans.models import fits
from tapeline.plans.quality import subscriptions, topic
from tapeline.plans.quality.trades import compare_variants
from tapeline.sources import layouts
from tests.build import (
    BTC,
    ETH,
    XRP,
    at,
    make_frame,
    make_message,
    make_payload_rows,
    rows,
    make_stand_trades,
    make_trades,
)
from tests.compare import collect_sorted_tuples


def make_price_series(symbol, prices, interval_minutes=1):
    return [
        (symbol, price, at(step * interval_minutes))
        for step, price in enumerate(prices)
    ]


def compute_prices_from_returns(log_returns):
    return [math.exp(log_price) for log_price in accumulate(log_returns, initial=0)]


def approx_tuple(*values):
    return tuple(
        pytest.approx(value) if isinstance(value, float) else value for value in values
    )


def test_hedge_ratio_is_two_when_returns_are_doubled(spark):
    btc_returns = [0.01, -0.02, 0.015, 0.0] * 5
    correlated_prices = compute_prices_from_returns(
        2 * log_return + 0.001 for log_return in btc_returns
    )
    trades_df = make_trades(
        spark,
        [
            *make_price_series(BTC, compute_prices_from_returns(btc_returns)),
            *make_price_series(ETH, correlated_prices),
            *make_price_series(XRP, correlated_prices[:-1]),
        ],
    )
    assert collect_sorted_tuples(fits.hedge_ratios(trades_df)) == [
        approx_tuple(ETH, 20, 2.0, 0.001, 1.0)
    ]


def test_half_life_is_one_when_spread_halves_every_minute(spark):
    decaying_prices, oscillating_prices = (
        [math.exp(factor**step) for step in range(21)] for factor in (0.5, -1)
    )
    trades_df = make_trades(
        spark,
        [
            *make_price_series(BTC, [1] * 21),
            *make_price_series(ETH, decaying_prices),
            *make_price_series(XRP, oscillating_prices),
        ],
    )
    assert collect_sorted_tuples(fits.mean_reversion(trades_df)) == [
        approx_tuple(ETH, 20, 0.5, 1.0),
        approx_tuple(XRP, 20, -1.0, None),
    ]


def test_cross_rate_requires_both_legs_in_same_minute(spark):
    trade_rows = [
        *make_price_series(BTC, [100, 100]),
        *make_price_series(ETH, [4]),
        *make_price_series("ETHBTC", [0.05, 0.05]),
        *make_price_series("SOLETH", [1]),
    ]
    assert collect_sorted_tuples(
        spreads.cross_rates(make_trades(spark, trade_rows))
    ) == [approx_tuple("ETHBTC", at(0), 0.05, 0.04, 1.25)]


def test_band_alert_fires_on_three_sigma_spread_but_not_on_repeated_value(spark):
    trade_rows = [
        *make_price_series(
            BTC, [100 + spread for spread in (9, 11, 9, 11, 10, 13, 13)]
        ),
        *make_price_series(ETH, [100] * 7),
    ]
    alerts = collect_sorted_tuples(
        spreads.band_alerts(make_trades(spark, trade_rows)),
        "minute",
        "band_mean",
        "band_stddev",
        "z_score",
    )
    assert alerts == [approx_tuple(at(5), 10.0, 1.0, 3.0)]


def test_value_at_risk_is_second_worst_of_twenty_losses(spark):
    historical_prices = accumulate(
        range(1, 21), lambda price, percent: price * (1 - percent / 100), initial=1000
    )
    backtest_rows = [
        (BTC, price, at(1440 * day + step))
        for day in (7, 15)
        for step, price in enumerate([100, 50, 45])
    ]
    result_df = risk.value_at_risk(
        make_trades(spark, [*make_price_series(BTC, historical_prices), *backtest_rows])
    )
    assert collect_sorted_tuples(result_df) == [
        approx_tuple(BTC, at(1440 * 7).date(), 20, 0.19, 0.195, 2, 1)
    ]


def test_fills_are_grouped_into_orders_by_millisecond_and_side(spark):
    sells = [
        make_frame(t=1),
        make_frame(t=1, price="100.50"),
        make_frame(t=2, price="100.0"),
        make_frame(t=3, time=at(1)),
    ]
    frames_df = rows(
        spark,
        layouts.FRAMES.fields,
        make_payload_rows(
            [*sells, make_frame(t=4, m=False), make_frame(m="true"), make_frame(t=None)]
        ),
    )
    assert collect_sorted_tuples(orders.compute_hourly_order_flow(frames_df)) == [
        (BTC, at(0), "buy", 1, 1, 0, 2, 2, 0.25),
        (BTC, at(0), "sell", 2, 3, 1, 6, 4, 0.75),
    ]


def test_return_correlation_is_numerically_stable_across_days(spark):
    rng = random.Random(1)
    shared_noise = [rng.gauss(0, 1e-10) for _ in range(1500)]
    prices = [
        compute_prices_from_returns(
            0.01 + noise + rng.gauss(0, 3e-11) for noise in shared_noise
        )
        for _ in range(2)
    ]
    expected = statistics.correlation(
        *([math.log(b / a) for a, b in pairwise(closes)] for closes in prices)
    )
    result_df = correlation.return_correlations(
        make_trades(
            spark,
            [*make_price_series(BTC, prices[0]), *make_price_series(ETH, prices[1])],
        )
    )
    assert collect_sorted_tuples(result_df) == [approx_tuple(BTC, ETH, 1500, expected)]


def test_request_period_bounds_are_inclusive(spark):
    request_rows = [
        (0, "stand", "1 HOUR", at(60)),
        (1, "stand", "unknown", at(60)),
        (2, "main", None, at(5000)),
    ]
    requests_df = rows(
        spark,
        layouts.REQUESTS.fields,
        [*request_rows, *((i, "main", None, at(60)) for i in range(3, 40))],
    )
    times = [at(-1380, -0.001), at(-1380), at(-100), at(0), at(60), at(60, 0.001)]
    serving_df = make_trades(
        spark, [*((BTC, 1, time) for time in times), ("SOLUSDT", 1, at(1))]
    )
    assert collect_sorted_tuples(
        compute_request_period_stats(
            requests_df, serving_df, serving_df, min_lane_rows=5
        )
    ) == [
        (0, 1, at(0), 2, at(60)),
        (1, 6, at(-300), 3, at(60)),
        (2, 24, at(3560), 0, None),
        *((request_id, 24, at(-1380), 4, at(60)) for request_id in range(3, 40)),
    ]


def test_stand_price_chart_keeps_buckets_without_prices(spark):
    stand_df = make_stand_trades(
        spark,
        [
            (BTC, "10", at(0)),
            (BTC, "20", at(0, 9)),
            ("TEST", "1", at(1)),
            (BTC, "45", at(2)),
        ],
    )
    chart_df = views.build_labelled_price_lines(
        ten_second.compute_coin_series(stand_df, at(60))
    )
    assert collect_sorted_tuples(
        chart_df.filter(chart_df.symbol == BTC), "series", "tick_label", "amount"
    ) == [
        *zip(["ma"] * 3, ["13:00", "13:01", "13:02"], [15, 15, 30]),
        *zip(["price"] * 3, ["13:00", "13:01", "13:02"], [15, None, 45]),
    ]
    assert (
        collect_sorted_tuples(chart_df, "axis_start", "axis_end")
        == [(at(180), at(182))] * 18
    )


def test_json_key_profile_lists_only_top_level_object_keys(spark):
    # The malformed payloads are synthetic test data.
    payloads = [
        '{"k":1,"x":{"a":1,"a":2}}',
        '{"\\u006b":2.5,"K":"1"}',
        '[{"k":1}]',
        '{"k":1',
        None,
    ]
    frames_df = rows(
        spark,
        layouts.FRAMES.fields,
        [(i, 0, at(i), payload) for i, payload in enumerate(payloads)],
    )
    assert collect_sorted_tuples(
        topic.profile_json_keys(
            frames_df,
            rows(spark, layouts.MESSAGES.fields, make_payload_rows(['{"k":null}'])),
        )
    ) == [
        ("feed", "K", "string", 1, at(1), at(1)),
        ("feed", "k", "number", 2, at(0), at(1)),
        ("feed", "x", "object", 1, at(0), at(0)),
        ("topic", "k", "null", 1, at(0), at(0)),
    ]


def test_price_ratio_is_null_when_minute_exists_in_only_one_variant(spark):
    main_df = make_trades(
        spark,
        [(BTC, 10, at(0)), (BTC, 30, at(0, 59)), (BTC, -1, at(0)), (BTC, 5, at(1))],
    )
    stand_df = make_stand_trades(spark, [(BTC, "25", at(0)), (BTC, "n/a", at(1))])
    result_df = compare_variants(main_df, stand_df)
    assert collect_sorted_tuples(result_df) == [
        (BTC, at(0), 2, 1, 20, 25, 1.25),
        (BTC, at(1), 1, 0, 5, None, None),
    ]


def test_subscription_coverage_counts_only_trades_from_same_collector(spark):
    subscriptions_df = rows(
        spark,
        layouts.SUBSCRIPTIONS.fields,
        [(0, "main", "btcusdt, ethusdt,,btcusdt"), (1, "stand", " x")],
    )
    collector_payloads = [
        (0, make_frame()),
        (0, make_frame()),
        (0, make_frame(e="other")),
        (1, make_frame(ETH)),
    ]
    frame_rows = [
        (i, collector, at(i), payload)
        for i, (collector, payload) in enumerate(collector_payloads)
    ]
    result_df = subscriptions.compute_coverage(
        subscriptions_df, rows(spark, layouts.FRAMES.fields, frame_rows)
    )
    assert collect_sorted_tuples(result_df) == [
        (0, BTC, 2, at(1)),
        (0, ETH, 0, None),
        (1, " X", 0, None),
    ]


def test_trade_is_late_at_or_after_grace_period_end(spark):
    append_times = [at(0, 59), at(1), at(1, 30), at(9)]
    messages_df = rows(
        spark,
        layouts.MESSAGES.fields,
        [(0, i, time, make_message()) for i, time in enumerate(append_times)],
    )
    assert collect_sorted_tuples(topic.profile_lateness(messages_df, [0, 30, 600])) == [
        (0, 3, 0.75, 1),
        (30, 2, 0.5, 1),
        (600, 0, 0, 0),
    ]
