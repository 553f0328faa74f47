"""Pairwise symbol statistics, computed without materializing a row per pair and minute."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapeline.functions.times import utc_date
from tapeline.operators.pair_kernels import SummaryKernel, summarise_tile
from tapeline.operators.rows import repartition_by_keys

SYMBOLS_PER_GROUP = 128


def summarise_pairs_by_day(
    series: DataFrame,
    value_col: str,
    kernel: SummaryKernel,
    metric_cols: Sequence[str],
    symbols_per_group: int = SYMBOLS_PER_GROUP,
) -> DataFrame:
    """Compute ``minute_count`` and the kernel's ``metric_cols`` for each symbol pair and day with a common minute.

    ``series`` has one row per symbol and minute, and is scanned twice. A self-join on the minute
    would be quadratic in the number of symbols. Instead, symbols are hashed into groups of about
    ``symbols_per_group``, and each (day, group pair) tile is processed by one task as a small matrix.
    Tile size is independent of both trading volume and the number of symbols.
    """
    symbol_count = series.agg(F.count_distinct("symbol")).first()[0]
    num_groups = max(1, math.ceil(symbol_count / symbols_per_group))
    tiles = series.select(
        "symbol",
        "minute",
        F.col(value_col).alias("value"),
        utc_date("minute").alias("trade_date"),
        F.pmod(F.hash("symbol"), F.lit(num_groups)).alias("own_group"),
        F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1))).alias("other_group"),
    ).withColumns(
        {
            "low_group": F.least("own_group", "other_group"),
            "high_group": F.greatest("own_group", "other_group"),
        }
    )
    schema = pa.schema(
        {
            "symbol_a": pa.string(),
            "symbol_b": pa.string(),
            "trade_date": pa.date32(),
            "minute_count": pa.int64(),
        }
        | dict.fromkeys(metric_cols, pa.float64())
    )
    tile_key = ["trade_date", "low_group", "high_group"]
    return (
        repartition_by_keys(tiles, *tile_key)
        .groupBy(tile_key)
        .applyInArrow(
            lambda tile: summarise_tile(tile, kernel, schema), from_arrow_schema(schema)
        )
    )
