"""Window calculations over series that are too long for one task.

A standard window processes a key's entire history in one task. These operators partition each series
into blocks, process the blocks in parallel and exchange only a few rows across block boundaries. The
results match a standard window. Keys must be non-null, ``order`` must be unique within a key, and
``block`` must be non-decreasing in ``order``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeline.functions.times import DAY, EPOCH, timestamp_literal

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def with_row_lookback(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    lookback: int,
    build_columns: WindowColumns,
) -> DataFrame:
    """Add window columns that read at most ``lookback`` preceding rows, regardless of their age.

    Interior rows are computed within their own block. The first ``lookback`` rows of a block are
    computed over a short series made of the first and last ``lookback`` rows of every block.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    flagged = df.withColumn("_block", block).withColumns(
        {
            "_head": F.row_number().over(block_window) <= lookback,
            "_tail": F.lead(order, lookback).over(block_window).isNull(),
        }
    )
    interior_rows = flagged.withColumns(build_columns(block_window)).filter(
        ~F.col("_head")
    )
    boundary_rows = flagged.filter(F.col("_head") | F.col("_tail"))
    head_rows = boundary_rows.withColumns(
        build_columns(Window.partitionBy(*keys).orderBy(order))
    ).filter("_head")
    return interior_rows.unionByName(head_rows).drop("_block", "_head", "_tail")


def with_time_range_window(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    build_columns: WindowColumns,
    *,
    back_seconds: int,
    ahead_seconds: int = 0,
) -> DataFrame:
    """Add window columns bounded by ``back_seconds`` and ``ahead_seconds``. Timestamps must be whole seconds.

    The window is ordered by epoch seconds for use with ``rangeBetween``. Blocks are days, and
    rows near a day boundary are replicated to the adjacent days.
    """
    epoch_seconds = F.col("_second")
    target_days = F.sequence(
        F.floor((epoch_seconds - ahead_seconds) / DAY),
        F.floor((epoch_seconds + back_seconds) / DAY),
    )
    return (
        df.withColumn(
            "_second", (F.col(time_col) - timestamp_literal(EPOCH)).cast("long")
        )
        .withColumn("_block", F.explode(target_days))
        .withColumns(
            build_columns(Window.partitionBy(*keys, "_block").orderBy(epoch_seconds))
        )
        .filter(F.col("_block") == F.floor(epoch_seconds / DAY))
        .drop("_block", "_second")
    )


@dataclass(frozen=True)
class PrefixAggregate:
    """An input value, its aggregate function and a null-safe function that combines two partial aggregates."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def prefix_sum(value: Column | str) -> PrefixAggregate:
    """Define a sum over all preceding rows, 0 if there are none."""
    return PrefixAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def prefix_product(value: Column | str) -> PrefixAggregate:
    """Define a product over all preceding rows, 1 if there are none."""
    return PrefixAggregate(
        value,
        F.product,
        lambda left, right: F.coalesce(left, F.lit(1)) * F.coalesce(right, F.lit(1)),
    )


def prefix_max(value: Column | str) -> PrefixAggregate:
    """Define a maximum over all preceding rows, null if there are none."""
    return PrefixAggregate(value, F.max, F.greatest)


def with_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: str | list[str],
    block: Column,
    **aggregates: PrefixAggregate,
) -> DataFrame:
    """Add aggregates over each key's preceding rows, combining earlier block totals with rows of the current block."""
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = []
    block_prefix_cols = []
    output_cols = {}
    for name, spec in aggregates.items():
        total = spec.aggregate(spec.value)
        block_totals.append(total.alias(name))
        block_prefix_cols.append(
            spec.aggregate(name).over(preceding_blocks).alias(name)
        )
        output_cols[name] = spec.combine(F.col(name), total.over(preceding_rows))

    block_rows = df.withColumn("_block", block)
    block_prefixes = (
        block_rows.groupBy(*keys, "_block")
        .agg(*block_totals)
        .select(*keys, "_block", *block_prefix_cols)
    )
    return (
        block_rows.join(block_prefixes, [*keys, "_block"], "left")
        .withColumns(output_cols)
        .drop("_block")
    )
