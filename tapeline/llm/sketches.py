"""Mergeable quantile sketches as DataFrames (DDSketch: Masson, Rim and Lee, VLDB 2019).

A sketch counts values in buckets whose widths grow geometrically. Building and merging are plain sums, so
Spark partially aggregates before each shuffle, results are independent of partitioning, and stored sketches
can be merged incrementally. Estimates are within ``RELATIVE_ERROR`` of the exact quantile, and a sketch of
values from 1e-9 to 1e9 has at most about 2,000 rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build one sketch of non-negative values per key, as rows of ``bucket`` (null for zero) and ``count``."""
    bucket = F.ceil(F.ln(value_column) / math.log(_BUCKET_GROWTH_FACTOR)).alias(
        "bucket"
    )
    return df.filter(F.col(value_column).isNotNull()).groupBy(*keys, bucket).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return ``count`` and one column per named quantile for each key.

    Quantile ``q`` is estimated as the smallest value whose cumulative fraction is at least ``q``.
    """
    key_window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(key_window.orderBy("bucket")) / F.sum(
        "count"
    ).over(key_window)
    bucket_value = F.coalesce(
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        F.lit(0.0),
    )
    estimates = [
        F.min(F.when(F.col("reached") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *estimates)
    )
