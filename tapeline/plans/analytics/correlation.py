"""Pairwise return correlations and clusters of correlated symbols."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.operators.bars import minute_closes, minute_returns
from tapeline.operators.components import component_roots
from tapeline.operators.filters import filter_valid_trades
from tapeline.operators.pair_kernels import moment_summary
from tapeline.operators.pairs import summarise_pairs_by_day
from tapeline.scratch import materialize

MIN_COMMON_MINUTES = 20
LINK_CORRELATION = 0.65

_MOMENTS = [
    "products_aa",
    "products_ab",
    "products_bb",
    "mean_a",
    "mean_b",
    "min_a",
    "min_b",
    "max_a",
    "max_b",
]


def return_correlations(
    trades: DataFrame, min_common_minutes: int = MIN_COMMON_MINUTES
) -> DataFrame:
    """Compute the Pearson correlation of minute returns for each symbol pair over their common minutes.

    The correlation is null if either series is constant. Daily moments are centred on the daily means and merged
    with the parallel variance formula (Chan et al., 1979), which stays numerically stable when the drift is large
    relative to the variation.
    """
    returns = materialize(
        minute_returns(minute_closes(filter_valid_trades(trades))), "returns"
    )
    eligible = materialize(
        returns.groupBy("symbol").count().filter(F.col("count") >= min_common_minutes),
        "symbols",
    )
    daily_moments = summarise_pairs_by_day(
        returns.join(eligible, "symbol", "left_semi"),
        "log_return",
        moment_summary,
        _MOMENTS,
    )
    pair_window = Window.partitionBy("symbol_a", "symbol_b")
    minute_count = F.col("minute_count")

    def daily_mean_shift(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        return mean - F.sum(minute_count * mean).over(pair_window) / F.sum(
            minute_count
        ).over(pair_window)

    def co_moment(x: str, y: str) -> Column:
        return F.sum(
            F.col(f"products_{x}{y}")
            + minute_count * F.col(f"shift_{x}") * F.col(f"shift_{y}")
        )

    def centred_norm(side: str) -> Column:
        return F.when(
            F.min(f"min_{side}") < F.max(f"max_{side}"), F.sqrt(co_moment(side, side))
        )

    correlation = F.try_divide(
        co_moment("a", "b"), centred_norm("a") * centred_norm("b")
    )
    clamped_correlation = F.when(
        F.abs(correlation) > 1, F.signum(correlation)
    ).otherwise(correlation)
    return (
        daily_moments.withColumns(
            {f"shift_{side}": daily_mean_shift(side) for side in "ab"}
        )
        .groupBy("symbol_a", "symbol_b")
        .agg(
            F.sum(minute_count).alias("minute_count"),
            clamped_correlation.alias("correlation"),
        )
        .filter(F.col("minute_count") >= min_common_minutes)
    )


def clusters(
    trades: DataFrame, link_correlation: float = LINK_CORRELATION
) -> DataFrame:
    """Assign each symbol to its connected component in the graph of strongly correlated pairs."""
    correlated_pairs = return_correlations(trades).filter(
        F.col("correlation") >= link_correlation
    )
    edges = materialize(correlated_pairs.select("symbol_a", "symbol_b"), "links")
    degrees = (
        edges.select(F.explode(F.array(*edges.columns)).alias("symbol"))
        .groupBy("symbol")
        .count()
    )
    members = (
        filter_valid_trades(trades)
        .select("symbol")
        .distinct()
        .join(
            component_roots(edges).withColumnRenamed("node", "symbol"), "symbol", "left"
        )
        .select("symbol", F.coalesce("root", "symbol").alias("cluster_symbol"))
    )
    cluster_sizes = members.groupBy("cluster_symbol").agg(
        F.count("*").alias("cluster_size")
    )
    return (
        members.join(cluster_sizes, "cluster_symbol")
        .join(degrees, "symbol", "left")
        .select(
            "symbol",
            "cluster_symbol",
            "cluster_size",
            F.zeroifnull("count").alias("link_count"),
        )
    )
