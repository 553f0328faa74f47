"""Single-pass approximate quantiles and exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The relative rank error of an approximate quantile is at most 1 / ACCURACY.
ACCURACY = 1000

# The exact median buckets prices into log-scale cells with a relative width of about 1 / CELLS_PER_LOG_UNIT.
CELLS_PER_LOG_UNIT = 10_000


def approx_quantiles(value_col: str, **probabilities: float) -> list[Column]:
    """Return one aggregate per named probability. All share one mergeable sketch, so the estimates are monotonic."""
    estimates = F.percentile_approx(
        F.col(value_col).cast("double"), list(probabilities.values()), ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def count_trades_by_price(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``trades`` per group and distinct price. Prices move in ticks, so their cardinality is low."""
    return trades.groupBy(*keys, "price").agg(F.count("*").alias("trades"))


def compute_lower_median(price_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's exact lower ``median_price`` and its ``trade_count``.

    ``price_counts`` is the output of :func:`count_trades_by_price`, and its prices must be positive.
    A histogram of narrow price cells locates the median, and only that cell's prices are sorted.
    The ``cell`` join key is never null, so Spark adds no null filter to either side of the join
    and computes ``price_counts`` only once.
    """
    bucketed = price_counts.withColumn(
        "cell", F.zeroifnull(F.floor(F.ln("price") * CELLS_PER_LOG_UNIT))
    )
    cell_counts = bucketed.groupBy(*keys, "cell").agg(F.sum("trades").alias("trades"))
    with_totals = cell_counts.withColumn(
        "trade_count", F.sum("trades").over(Window.partitionBy(*keys))
    )
    with_median_rank = with_totals.withColumn(
        "rank", F.shiftright(F.col("trade_count") + 1, 1)
    )
    median_cells = _find_row_at_rank(with_median_rank, keys, "cell")
    medians = _find_row_at_rank(
        bucketed.join(median_cells, [*keys, "cell"]), [*keys, "cell"], "price"
    )
    return medians.select(*keys, F.col("price").alias("median_price"), "trade_count")


def _find_row_at_rank(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return each group's row where cumulative ``trades`` reach ``rank``, with ``rank`` made relative to that row."""
    preceding_count = F.sum("trades").over(
        Window.partitionBy(*keys).orderBy(order_col)
    ) - F.col("trades")
    ranked = df.withColumn("rank", F.col("rank") - preceding_count)
    return ranked.filter(F.col("rank").between(1, F.col("trades"))).drop("trades")
