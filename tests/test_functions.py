"""Test column expressions against their plain Python equivalents."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tapeline.functions import display, symbols, times
from tapeline.functions.numbers import is_positive, parse_decimal
from tests.build import INF, NAN, millis, rows

# The third timestamp falls in a DST gap in the session time zone, and the fourth in a DST overlap.
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
    datetime(1970, 1, 1),
    datetime(2024, 3, 10, 2, 30, 59, 999_000),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31, 23, 59, 59, 999_999),
]


@pytest.fixture
def apply(spark):
    def evaluate(function, sql_type, values):
        column = (
            rows(spark, f"value {sql_type}", zip(values))
            .select(function(F.col("value")))
            .toArrow()
            .column(0)
        )
        return column.to_pylist()

    return evaluate


@pytest.mark.parametrize("width", [10, 60, 3600, 86400])
def test_buckets_are_epoch_aligned_and_round_down(apply, width):
    bucket_starts = apply(
        lambda col: times.bucket_start(col, width), "timestamp_ntz", TIMESTAMPS
    )
    assert [millis(start) for start in bucket_starts] == [
        millis(ts) // (width * 1000) * width * 1000 for ts in TIMESTAMPS
    ]
    assert bucket_starts == [times.floor_to_bucket(ts, width) for ts in TIMESTAMPS]


def test_epoch_conversions_round_down_to_the_millisecond(apply):
    truncated = [
        ts.replace(microsecond=ts.microsecond // 1000 * 1000) for ts in TIMESTAMPS
    ]
    assert apply(times.epoch_ms, "timestamp_ntz", TIMESTAMPS) == [
        millis(ts) for ts in TIMESTAMPS
    ]
    assert apply(times.from_epoch_ms, "bigint", map(millis, TIMESTAMPS)) == truncated
    assert (
        apply(
            times.from_epoch_ns,
            "bigint",
            [times.epoch_ns(ts) + 999 for ts in TIMESTAMPS],
        )
        == truncated
    )


def test_floor_division_is_exact_across_bigint_range(apply):
    values = [-(2**63), -8, -7, -1, 0, 6, 7, 2**63 - 1]
    assert apply(lambda col: times.floor_divide(col, 7), "bigint", values) == [
        value // 7 for value in values
    ]


def test_timezone_aware_datetime_is_converted_to_utc():
    assert times.as_utc(
        datetime(2025, 1, 1, 3, tzinfo=timezone(timedelta(hours=3)))
    ) == datetime(2025, 1, 1)


def test_parse_decimal_accepts_only_finite_decimal_strings(apply):
    valid_cases = {
        "1": 1,
        " -2.50 ": -2.5,
        "+.5": 0.5,
        "3.": 3,
        "1E-2": 0.01,
        "1e-999": 0,
        "0." + "3" * 400: 1 / 3,
    }
    invalid_inputs = [None, "", " ", ".", "e5", "1e", "NaN", "Infinity", "1e999"]
    invalid_inputs += ["1,000", "1 0", "\t1", "1\n", "1d", "0x1", "１"]
    assert apply(parse_decimal, "string", [*valid_cases, *invalid_inputs]) == [
        *valid_cases.values(),
        *[None] * len(invalid_inputs),
    ]


def test_is_positive_requires_finite_value_above_zero(apply):
    assert (
        apply(is_positive, "double", [5e-324, 1e308, 0.0, -1.0, NAN, INF, -INF])
        == [True] * 2 + [False] * 5
    )


def test_grouped_amount_matches_python_formatting(apply):
    rng = random.Random(1)
    amounts = [
        0.125,
        0.375,
        2.675,
        0.005,
        0.015,
        -0.001,
        -0.0,
        999.995,
        1e12 + 0.125,
        1e22,
        1e23,
        1.7e308,
        NAN,
        -INF,
    ]
    amounts += [
        rng.randrange(10**exponent) / 100 + 0.005
        for exponent in range(1, 18)
        for _ in range(200)
    ]
    amounts += [rng.uniform(-1, 1) * 10.0**exponent for exponent in range(-8, 300, 3)]
    expected = [
        f"{amount:,.2f}" if math.isfinite(amount) else None for amount in amounts
    ]
    assert apply(display.grouped_amount, "double", amounts) == expected


def test_moscow_time_uses_historical_utc_offset(apply):
    timestamps = [
        datetime(2024, 12, 31, 22, 30, 5, 999_000),
        datetime(2012, 7, 1, 12),
        datetime(2014, 10, 25, 21, 59),
    ]
    formatted = apply(
        lambda col: display.format_timestamp(display.to_moscow_time(col)),
        "timestamp_ntz",
        timestamps,
    )
    assert formatted == [
        "2025-01-01 01:30:05",
        "2012-07-01 16:00:00",
        "2014-10-26 01:59:00",
    ]


def test_ascii_and_unicode_case_conversion(apply):
    names = ["BtcUsdt", "äÄß", "İΣ", "星砂USDT", ""]
    assert apply(symbols.ascii_upper, "string", names) == [
        "BTCUSDT",
        "äÄß",
        "İΣ",
        "星砂USDT",
        "",
    ]
    assert apply(symbols.unicode_lower, "string", names) == [
        name.lower() for name in names
    ]


def test_is_usdt_market_accepts_only_ascii_uppercase_and_digits(apply):
    names = [
        "1INCHUSDT",
        "USDT",
        "ETHBTC",
        "btcUSDT",
        " BTCUSDT",
        "BTCUSDT\n",
        "ÄUSDT",
        "",
    ]
    assert apply(symbols.is_usdt_market, "string", names) == [True] * 2 + [False] * 6
