"""Synthetic market data for edge-case tests, including malformed payloads.

Prices and timestamps are coarse, so ties are common. Trades span week, year and dashboard period
boundaries, and about a third of each table consists of duplicates of one row.
"""

import math
import random
from datetime import datetime, timedelta
from functools import cache

from tapeline.functions.times import epoch_ns
from tapeline.markets import MAIN_PERIODS, STAND_PERIODS
from tests.build import BTC, ETH, INF, NAN, XRP, make_frame, make_message

_BOUNDARY_TIMES = [
    datetime(2024, 12, 27),
    datetime(2025, 1, 1),
    datetime(2025, 1, 2),
    datetime(2025, 1, 2, 23),
]

# Start price and market beta per symbol. The last two symbols sort differently by code point than in UTF-16.
_MARKETS = {
    BTC: (60_000, 1),
    ETH: (3_000, 1.2),
    XRP: (0.5, 0.9),
    "ETHBTC": (0.05, 0.2),
    "XRPETH": (0.0002, -0.3),
    "FLATUSDT": (1, 0),
    "USDT": (9, -1),
    "BTC": (7, -1),
    "btcusdt": (60_000, 0.1),
    "BTCUSDT\n": (60_000, 0.1),
    "": (3, 0.5),
    "ＡUSDT": (20, 1),
    "\U0001d400USDT": (30, 1),
}

_EDGE_CASE_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 999_000),
    datetime(1970, 1, 1),
    datetime(2012, 7, 1, 22, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 1, 3, 0, 4),
]

EDGE_CASE_FRAMES = [
    *(
        None,
        "",
        " ",
        "null",
        "42",
        '"trade"',
        "{}",
        "[]",
        f"[{make_frame()}]",
        make_frame()[:-1],
        make_frame() + "x",
        make_frame() * 2,
    ),
    *(
        f" {make_frame()}\n",
        make_frame().replace('"', "'"),
        f'{{"data":{make_frame()}}}',
        make_frame().replace('"s"', '"\\u0073"'),
    ),
    *(make_frame(e=event) for event in ("TRADE", "aggTrade", None, 1, ["trade"])),
    *(
        make_frame(symbol)
        for symbol in (None, 5, True, {"s": BTC}, "", " BTCUSDT", 'quo"te')
    ),
    *(
        make_frame(price=price)
        for price in (
            None,
            5,
            0.25,
            True,
            [],
            "",
            " 1.5 ",
            "+1",
            "-.5",
            "1.",
            "1e2",
            "1e999",
        )
    ),
    *(
        make_frame(q=quantity)
        for quantity in ("NaN", "Infinity", "1,5", "1.5d", "0x10", "1 5", "0", "-0.0")
    ),
    *(
        make_frame(T=time)
        for time in (
            None,
            0,
            -1,
            1.5,
            1735812000000.0,
            "1735812000000",
            3999999999999,
            4000000000000,
        )
    ),
    *(
        make_frame(T=time)
        for time in (
            1735812000000.5,
            "1735812000",
            1735812000000123,
            1735812000000123456,
        )
    ),
    *(
        make_frame(t=trade_id)
        for trade_id in (None, "8", 8.5, -3, 0, 2**63 - 1, 2**63, 2**70)
    ),
    *(make_frame(t=2**bits + delta) for bits in (17, 32, 48) for delta in (-1, 0, 2)),
    f"[1,{make_frame(T=1735812000000123)},{make_frame(price=None)},{make_frame(ETH)}]",
]

EDGE_CASE_MESSAGES = [
    *(
        None,
        "",
        "null",
        "7",
        "{}",
        f"[{make_message()}]",
        make_message()[:-9],
        make_message() + "}",
        make_message().replace("sym", "Sym"),
    ),
    *(make_message(symbol) for symbol in (None, 5, "", "星USDT")),
    *(make_message(price=price) for price in (None, "1.5", True, 0, -2, 1e-7, 10**25)),
    make_message().replace("100.5", "1e999"),
    *(
        make_message(trade_time=time)
        for time in (None, 0, -1, 1.5, "1735812000000", 4000000000000)
    ),
    make_message(trace={"hops": [1, {"price": None}]}, flag=False),
]


@cache
def tables() -> dict[str, list[tuple]]:
    """Generate the rows of every snapshot table, keyed by table name."""
    rng = random.Random(7)
    return {
        "crypto_trades": (serving_rows := _generate_serving_rows(rng)),
        "lake_trades": _generate_lake_rows(rng, serving_rows),
        "stand_trades": _generate_stand_rows(rng),
        "feed_frames": _generate_frames(rng),
        "topic_messages": _generate_messages(rng),
        "dashboard_requests": _generate_requests(rng, serving_rows),
        "subscriptions": [
            (0, "main", " btcusdt,\tEthUsdt\x0b,,BTCUSDT,Ａusdt"),
            (1, "stand", "btcusdt, ethusdt,ÄÖUSDT,"),
            (2, "Main", None),
            (3, "stand", None),
            (4, "main", "xrpusdt;usdt"),
            (5, "main", ""),
        ],
    }


def _generate_market_trades(rng: random.Random) -> list[tuple]:
    trades, market_log_return = [], 0.0
    for minute in (
        boundary + timedelta(minutes=offset)
        for boundary in _BOUNDARY_TIMES
        for offset in range(-25, 35)
    ):
        market_log_return += rng.gauss(0, 0.004)
        for symbol, (start_price, beta) in _MARKETS.items():
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                log_return = beta and beta * market_log_return + rng.gauss(0, 0.001)
                outlier_factor = (
                    10 if beta and symbol == "btcusdt" and rng.random() < 0.03 else 1
                )
                time = minute + timedelta(
                    seconds=rng.choice([0, 0, 10, 29.999, 30, 59.999])
                )
                trades.append(
                    (
                        symbol,
                        float(
                            f"{start_price * math.exp(log_return) * outlier_factor:.4g}"
                        ),
                        rng.randint(1, 40) / 8,
                        time,
                    )
                )
    trades += [
        (symbol, 5.0, 1.0, time)
        for symbol in (BTC, ETH, XRP, "LONEUSDT")
        for time in _EDGE_CASE_TIMES
    ]
    trades += [(ETH, 3000.0, 0.5, datetime(2025, 1, 2, 23, 10, 10))] * (
        len(trades) // 2
    )
    rng.shuffle(trades)
    return trades


def _generate_serving_rows(rng: random.Random) -> list[tuple]:
    invalid_pairs = [
        (NAN, 1.0),
        (INF, 1.0),
        (-INF, 1.0),
        (0.0, 1.0),
        (-0.001, 1.0),
        (2.0, NAN),
        (2.0, 0.0),
        (2.0, INF),
    ]
    times = (
        _BOUNDARY_TIMES[2] - timedelta(minutes=5, microseconds=1),
        _BOUNDARY_TIMES[3] + timedelta(minutes=30),
    )
    return _generate_market_trades(rng) + [
        (XRP, *price_and_quantity, time + timedelta(minutes=i))
        for time in times
        for i, price_and_quantity in enumerate(invalid_pairs)
    ]


def _generate_lake_rows(rng: random.Random, serving_rows: list[tuple]) -> list[tuple]:
    paths = [
        "2024/12/a",
        "2024/12/b",
        "2025/01/c",
        "2025/1/d",
        "unknown_year/unknown_month/e",
        "f",
    ]
    lake_rows = []
    for symbol, price, quantity, time in [
        *rng.choices(serving_rows, k=3000),
        *serving_rows[-16:],
        *_generate_market_trades(rng)[:300],
    ]:
        fields = [symbol, price, quantity, epoch_ns(time) + rng.choice([0, 0, 999])]
        if rng.random() < 0.05:
            fields[rng.randrange(4)] = None
        lake_rows.append((rng.choice(paths), *fields))
    return (
        lake_rows
        + [("2025/01/c", "ONLYUSDT", NAN, 1.0, epoch_ns(_BOUNDARY_TIMES[1]) - 1)] * 3
    )


def _generate_stand_rows(rng: random.Random) -> list[tuple]:
    edge_case_numbers = [
        "",
        "abc",
        "NaN",
        "Infinity",
        "1,234.5",
        "1e999",
        " 2.5 ",
        "+3",
        "-4",
        "5e-1",
        "0",
        "1.5f",
    ]

    def format_or_corrupt(number: float) -> str:
        return rng.choice(edge_case_numbers) if rng.random() < 0.03 else f"{number:.8f}"

    rows = [
        (symbol, format_or_corrupt(price), format_or_corrupt(quantity), time)
        for symbol, price, quantity, time in _generate_market_trades(rng)
    ]
    return [*rows, ("TEST", "1234.56780000", "0.12340000", datetime(2025, 1, 2, 12))]


def _generate_frames(rng: random.Random) -> list[tuple]:
    trades_with_ids = [
        (*trade, 99 if trade[1] == 3000 else rng.randrange(65_300, 65_700))
        for trade in _generate_market_trades(rng)
    ]
    frames = [
        (
            time,
            make_frame(symbol, f"{price:.8f}", time, q=f"{quantity:.8f}", t=trade_id),
        )
        for symbol, price, quantity, time, trade_id in trades_with_ids
    ]
    frames += [
        (_BOUNDARY_TIMES[2], payload) for payload in EDGE_CASE_FRAMES * 2
    ] + frames[:50]
    rng.shuffle(frames)
    return [
        (
            frame_id,
            rng.randrange(3),
            time + timedelta(microseconds=rng.randrange(-5_000, 900_000)),
            payload,
        )
        for frame_id, (time, payload) in enumerate(frames)
    ]


def _generate_messages(rng: random.Random) -> list[tuple]:
    messages = [
        (time, make_message(symbol, price, time, quantity=quantity))
        for symbol, price, quantity, time in _generate_market_trades(rng)
    ]
    messages += [(_BOUNDARY_TIMES[2], payload) for payload in EDGE_CASE_MESSAGES * 2]
    rng.shuffle(messages)
    offsets = sorted(rng.sample(range(300_000), len(messages)))
    delays = [timedelta(seconds=seconds) for seconds in (0, 1, 150, 179.999, 180)]
    return [
        (rng.choice([0, 0, 1, 5]), offset, time + rng.choice(delays), payload)
        for offset, (time, payload) in zip(offsets, messages)
    ]


def _generate_requests(rng: random.Random, serving_rows: list[tuple]) -> list[tuple]:
    period_labels = [*MAIN_PERIODS, *STAND_PERIODS, None, "", "1 hour", " 1 час"]
    times = [
        row[3] + timedelta(hours=rng.choice([0, 0, 1, 6, 24, -3]))
        for row in rng.sample(serving_rows, 200)
    ]
    return [
        (
            request_id,
            rng.choice(["main", "stand", "Stand"]),
            rng.choice(period_labels),
            time,
        )
        for request_id, time in enumerate(times)
    ]
