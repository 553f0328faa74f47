"""Test that block-partitioned, salted and tiled operators match naive reference implementations.

Size thresholds are set low so that a few hundred rows cross many partition boundaries.
"""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapeline.functions.times import bucket_start, epoch_ms
from tapeline.operators import ordered
from tapeline.operators.asof import with_latest_tick
from tapeline.operators.averages import with_exponential_average
from tapeline.operators.clipping import clipped_means
from tapeline.operators.components import component_roots
from tapeline.operators.grids import compute_grid_moving_average
from tapeline.operators.lanes import AdaptiveSalter
from tapeline.operators.pair_kernels import spread_summary
from tapeline.operators.pairs import summarise_pairs_by_day
from tapeline.operators.quantiles import compute_lower_median, count_trades_by_price
from tapeline.operators.rows import repeat_rows
from tests.build import INF, NAN, at, rows
from tests.compare import assert_same_rows, collect_sorted_tuples

SERIES_SCHEMA = "symbol string, minute timestamp_ntz, avg_price double"


def generate_irregular_series(seed=3):
    """Generate a dense series crossing midnight, a sparse series spanning several weeks and a single-row series."""
    rng = random.Random(seed)
    minutes_by_symbol = {
        "dense": range(780, 900),
        "sparse": rng.sample(range(-30_000, 30_000), 80),
        "lone": [5],
    }
    return [
        (symbol, at(m), rng.uniform(1, 100))
        for symbol, minutes in minutes_by_symbol.items()
        for m in sorted(minutes)
    ]


@pytest.mark.parametrize("depth", [1, 4, 25])
def test_row_lookback_matches_native_window(spark, depth):
    def build_columns(window):
        return {
            "mean": F.avg("avg_price").over(window.rowsBetween(-depth, 0)),
            "back": F.lag("minute").over(window),
        }

    series_df = rows(
        spark,
        SERIES_SCHEMA,
        [
            *generate_irregular_series(),
            ("dense", at(779), NAN),
            ("dense", at(900), INF),
        ],
    )
    actual_df = ordered.with_row_lookback(
        series_df,
        ["symbol"],
        "minute",
        bucket_start("minute", 1200),
        depth,
        build_columns,
    )
    assert_same_rows(
        actual_df,
        series_df.withColumns(
            build_columns(Window.partitionBy("symbol").orderBy("minute"))
        ),
    )


@pytest.mark.parametrize(
    ("back", "ahead"), [(60, 0), (3540, 60), (86400, 0), (0, 200_000)]
)
def test_time_range_window_matches_native_window(spark, back, ahead):
    def build_columns(window):
        return {"total": F.sum("avg_price").over(window.rangeBetween(-back, ahead))}

    series_df = rows(spark, SERIES_SCHEMA, generate_irregular_series())
    expected_df = series_df.withColumns(
        build_columns(
            Window.partitionBy("symbol").orderBy(epoch_ms(F.col("minute")) / 1000)
        )
    )
    actual_df = ordered.with_time_range_window(
        series_df,
        ["symbol"],
        "minute",
        build_columns,
        back_seconds=back,
        ahead_seconds=ahead,
    )
    assert_same_rows(actual_df, expected_df)


def test_prefix_aggregates_match_native_window(spark):
    series_df = rows(spark, SERIES_SCHEMA, generate_irregular_series())
    prefix_aggs = {
        "total": ordered.prefix_sum("avg_price"),
        "peak": ordered.prefix_max("avg_price"),
    }
    preceding_window = (
        Window.partitionBy("symbol")
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_columns = {
        "total": F.zeroifnull(F.sum("avg_price").over(preceding_window)),
        "peak": F.max("avg_price").over(preceding_window),
    }
    actual_df = ordered.with_prefix_aggregates(
        series_df, ["symbol"], "minute", bucket_start("minute", 1200), **prefix_aggs
    )
    assert_same_rows(actual_df, series_df.withColumns(expected_columns))


@pytest.mark.parametrize("span", [8, 60])
def test_exponential_average_matches_recurrence(spark, span):
    series = generate_irregular_series() + [
        ("full day", at(840 + minute), 6e4 + minute % 7) for minute in range(1500)
    ]
    ema_by_symbol, expected = {}, {}
    for symbol, minute, price in series:
        prev_ema = ema_by_symbol.get(symbol, price)
        ema_by_symbol[symbol] = expected[symbol, minute] = prev_ema + 2 / (span + 1) * (
            price - prev_ema
        )
    actual = with_exponential_average(
        rows(spark, SERIES_SCHEMA, series), span
    ).collect()
    assert {(row.symbol, row.minute): row.ema for row in actual} == pytest.approx(
        expected, rel=1e-11
    )


@pytest.mark.parametrize("length", [1, 7, 100])
def test_moving_average_over_shared_time_grid(spark, length):
    rng = random.Random(4)
    prices = {
        (rng.choice("aaabc"), at(rng.randrange(3000))): rng.choice([None, 1.0, 7.0])
        for _ in range(60)
    }
    grid = sorted({bucket for _, bucket in prices})
    expected = []
    for symbol in "abc":
        symbol_prices = [prices.get((symbol, bucket)) for bucket in grid]
        for index, bucket in enumerate(grid):
            window_prices = [
                price
                for price in symbol_prices[max(0, index - length + 1) : index + 1]
                if price
            ]
            expected.append(
                (
                    symbol,
                    bucket,
                    symbol_prices[index],
                    statistics.mean(window_prices) if window_prices else None,
                )
            )
    prices_df = rows(
        spark,
        SERIES_SCHEMA.replace("minute", "bucket_start"),
        [(*key, price) for key, price in prices.items()],
    )
    assert (
        collect_sorted_tuples(compute_grid_moving_average(prices_df, length))
        == expected
    )


def test_salts_only_skewed_keys_and_distributes_identical_rows_evenly(spark):
    skewed_df = spark.range(1200, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS time"
    )
    salter = AdaptiveSalter(
        skewed_df.groupBy("key").count(), ["key"], min_lane_rows=100
    )
    salted_df = salter.deal(skewed_df, by="time")
    assert Counter(
        Counter(collect_sorted_tuples(salted_df, *salter.keys)).values()
    ) == {100: 4, 1: 800}
    assert collect_sorted_tuples(
        salter.join(salted_df, skewed_df.select("key").distinct())
    ) == collect_sorted_tuples(skewed_df)


@pytest.mark.parametrize("min_lane_rows", [5, 10_000])
def test_asof_join_returns_latest_tick_within_tolerance(spark, min_lane_rows):
    rng = random.Random(5)
    ticks = [
        (at(seconds=second), float(second))
        for second in sorted(rng.sample(range(0, 900, 10), 12))
    ]
    lookup_times = [at(seconds=second) for second in range(-20, 1000, 5)] + [
        ticks[3][0]
    ] * 100
    expected = []
    for time in sorted(lookup_times):
        recent_ticks = [
            tick for tick in ticks if time - timedelta(seconds=60) <= tick[0] <= time
        ]
        expected.append((time, *max(recent_ticks, default=(None, None))))
    lookup_times_df = rows(spark, "time timestamp_ntz", zip(lookup_times))
    ticks_df = rows(spark, "tick_time timestamp_ntz, price double", ticks)
    assert (
        collect_sorted_tuples(
            with_latest_tick(
                lookup_times_df, "time", ticks_df, "tick_time", 60, min_lane_rows
            )
        )
        == expected
    )


@pytest.mark.parametrize("max_levels_in_row", [3, 1000])
def test_in_row_and_multi_pass_sigma_clipping_match_reference(spark, max_levels_in_row):
    groups = {
        "lone": [5.0],
        "equal": [0.1] * 30,
        "tiny": [1e-200, 3e-200],
        "huge": [1e200] * 20 + [1e250],
        "calm": [float(price) for price in range(1, 20)],
        "two passes": [100.0, 101.0, 99.0] * 10 + [150.0, 1e4],
        "more than ten passes": [1.0] * 50 + [100.0**power for power in range(1, 14)],
    }
    expected = []
    for name, prices in sorted(groups.items()):
        inliers, passes = prices, 0
        while passes < 10 and len(inliers) > 1:
            mean, stddev = statistics.mean(inliers), statistics.stdev(inliers)
            next_inliers = [
                price
                for price in inliers
                if abs(price - mean) <= 3 * stddev + 1e-9 * mean
            ]
            if next_inliers == inliers:
                break
            inliers, passes = next_inliers, passes + 1
        stats = (
            len(prices),
            statistics.mean(prices),
            len(inliers),
            statistics.mean(inliers),
            passes,
        )
        expected.append(pytest.approx((name, *stats)))
    prices_df = rows(
        spark,
        "name string, price double",
        [(name, price) for name in groups for price in groups[name]],
    )
    assert (
        collect_sorted_tuples(clipped_means(prices_df, ["name"], max_levels_in_row))
        == expected
    )


def test_lower_median(spark):
    rng = random.Random(6)
    price_levels = [1e-9, 5.0, 5.0, 1e9, *(5 + rng.random() / 1e4 for _ in range(6))]
    groups = {size: rng.choices(price_levels, k=size) for size in range(1, 40)}
    prices_df = rows(
        spark,
        "size bigint, price double",
        [(size, price) for size in groups for price in groups[size]],
    )
    expected = [
        (size, statistics.median_low(prices), size) for size, prices in groups.items()
    ]
    assert (
        collect_sorted_tuples(
            compute_lower_median(count_trades_by_price(prices_df, ["size"]), ["size"])
        )
        == expected
    )


def test_pairs_across_tiles_appear_once(spark):
    rng = random.Random(7)
    prices = {
        (symbol, at(rng.randrange(830, 850))): rng.random()
        for symbol in "abcdefghi"
        for _ in range(7)
    }
    spreads = defaultdict(list)
    for (a, minute), (b, other_minute) in combinations(sorted(prices), 2):
        if minute == other_minute:
            spreads[a, b, minute.date()].append(prices[a, minute] - prices[b, minute])
    series_df = rows(
        spark, SERIES_SCHEMA, [(*key, price) for key, price in prices.items()]
    )
    metric_columns = ["avg_spread", "min_spread", "max_spread", "last_spread"]
    actual = collect_sorted_tuples(
        summarise_pairs_by_day(
            series_df, "avg_price", spread_summary, metric_columns, symbols_per_group=2
        )
    )
    assert [row[:3] for row in actual] == sorted(spreads)
    for row in actual:
        pair_spreads = spreads[row[:3]]
        assert row[3:] == pytest.approx(
            (
                len(pair_spreads),
                statistics.mean(pair_spreads),
                min(pair_spreads),
                max(pair_spreads),
                pair_spreads[-1],
            )
        )


def test_connected_components_of_chain_ring_and_star_graphs(spark):
    chain = random.Random(8).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        (101, 102),
        (102, 100),
        (100, 101),
        *((209, leaf) for leaf in range(200, 209)),
    ]
    non_root_nodes = [*range(1, 60), 101, 102, *range(201, 210)]
    assert collect_sorted_tuples(
        component_roots(rows(spark, "a bigint, b bigint", edges))
    ) == [(n, n // 100 * 100) for n in non_root_nodes]


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts_df = rows(
        spark, "name string, copies bigint", [("one", 1), ("even", 20), ("hot", 1003)]
    )
    repeated_rows = collect_sorted_tuples(
        repeat_rows(counts_df, "copies", chunk_size=10).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert Counter(name for name, _ in repeated_rows) == {
        "one": 1,
        "even": 20,
        "hot": 1003,
    }
    assert max(Counter(repeated_rows).values()) < 300
