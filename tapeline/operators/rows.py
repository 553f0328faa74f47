"""Small DataFrame operations that are easy to get wrong at scale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.session import get_shuffle_partitions

COPIES_PER_CHUNK = 10_000


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator so that each is evaluated only once.

    Predicate pushdown inlines a plain projection's expressions into the filter, which would parse
    each payload once per condition. Spark does not push down filters on a generator's output.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def with_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Append the columns of a single-row aggregate to every row, using a scalar subquery instead of a join."""
    summary_struct = summary.select(F.struct(*summary.columns)).scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count.

    Spark would otherwise coalesce small but compute-heavy rows into too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def repeat_rows(
    df: DataFrame, count_col: str, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times. Counts must be positive, and large ones are split across tasks."""
    chunks = df.withColumn("_made", _explode_range(F.col(count_col), chunk_size))
    repartitioned = repartition_by_keys(chunks, *chunks.columns)
    copies_in_chunk = F.least(F.col(count_col) - F.col("_made"), F.lit(chunk_size))
    return repartitioned.withColumn("_copy", _explode_range(copies_in_chunk, 1)).drop(
        count_col, "_made", "_copy"
    )


def _explode_range(stop: Column, step: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("long"), stop - 1, F.lit(step).cast("long"))
    )
