"""Salting for the few joins and windows that must shuffle unaggregated trades, applied only to skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.operators.rows import with_summary
from tapeline.scratch import materialize
from tapeline.session import get_shuffle_partitions

MIN_ROWS_PER_SALT = 250_000


class AdaptiveSalter:
    """Salt each group in proportion to its size. ``group_sizes`` holds each group's keys and ``count``.

    Each salt value covers a quarter of an average shuffle partition, or ``min_lane_rows`` rows if that is more,
    so there are at most four skewed keys per partition at any scale. These are collected into a local
    table and broadcast; if there are none, Spark removes the lookup from the plan.
    """

    def __init__(
        self,
        group_sizes: DataFrame,
        keys: Sequence[str],
        min_lane_rows: int = MIN_ROWS_PER_SALT,
    ):
        self._group = list(keys)
        self.keys = [*keys, "_lane"]
        rows_per_salt = F.greatest(
            F.sum("count") / (4 * get_shuffle_partitions(group_sizes.sparkSession)),
            F.lit(min_lane_rows),
        )
        salt_counts = with_summary(
            group_sizes, group_sizes.agg(rows_per_salt.alias("lane_rows"))
        ).select(
            *keys,
            F.ceil(F.col("count") / F.col("lane_rows")).cast("int").alias("_lanes"),
        )
        skewed_keys = salt_counts.filter(F.col("_lanes") > 1)
        self._crowded = F.broadcast(
            group_sizes.sparkSession.createDataFrame(
                skewed_keys.toArrow(), skewed_keys.schema
            )
        )

    def deal(self, df: DataFrame, by: str) -> DataFrame:
        """Assign each row a salt from the hash of ``by``, a high-cardinality column, and its input partition ID.

        The partition ID spreads even identical rows. Both inputs are stable across task retries.
        """
        hashed = df.withColumn("_lot", F.hash(by).cast("long") + F.spark_partition_id())
        return self._with_lane(hashed, F.pmod("_lot", _salt_count()).cast("int")).drop(
            "_lot"
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every salt value of its group."""
        return self._with_lane(df, F.explode(F.sequence(F.lit(0), _salt_count() - 1)))

    def join(
        self, salted: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join salted rows to a lookup with one row per group: by broadcast if it is small enough, else by salted shuffle."""
        return salted.join(
            materialize(self.copy(lookup), "group-facts"), self.keys, how
        ).drop("_lane")

    def _with_lane(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(self._crowded, self._group, "left")
            .withColumn("_lane", salt)
            .drop("_lanes")
        )


def _salt_count() -> Column:
    return F.coalesce("_lanes", F.lit(1))
