"""Curate the raw lake into a clean trades table for analysts and a quarantine table for invalid rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.functions.numbers import is_positive
from tapeline.functions.symbols import ascii_upper, is_valid_symbol, trim_ascii_space
from tapeline.functions.times import MIN_VALID_TIME, timestamp_literal
from tapeline.operators.verdicts import BAD_NUMBER, BAD_SYMBOL
from tapeline.plans.quality.trades import is_spike, with_price_ratio
from tapeline.plans.stores.lake import RowCountMismatchError
from tapeline.scratch import materialize
from tapeline.sources import layouts
from tapeline.sources.lake import is_complete
from tapeline.sources.layouts import Layout
from tapeline.sources.tables import Table

CLEAN = "clean"
QUARANTINE = Layout(f"object_name string, {layouts.TRADES.fields}, verdict string")


class CuratedTrades:
    """A ``clean`` table with normalised symbols and a ``quarantine`` table that preserves the original values."""

    def __init__(self, spark: SparkSession, table_dir: str, quarantine_dir: str):
        self.clean = Table(spark, table_dir, layouts.SERVING)
        self.quarantine = Table(spark, quarantine_dir, QUARANTINE)

    def rebuild(self, lake_df: DataFrame) -> None:
        """Overwrite both tables. The clean table is committed only if their combined row count matches the lake's."""
        validated_df = materialize(
            with_validation_results(lake_df), "verdicts", partition_by=["verdict"]
        )
        is_clean = F.col("verdict") == CLEAN
        self.quarantine.replace(
            validated_df.filter(~is_clean).withColumn("symbol", F.col("given_symbol"))
        )

        def check_row_counts(written_df: DataFrame) -> None:
            actual = written_df.count() + self.quarantine.read().count()
            expected = lake_df.count()
            if actual != expected:
                raise RowCountMismatchError(
                    f"Wrote {actual} rows where the lake has {expected}."
                )

        self.clean.replace(
            self.clean.by_folder(validated_df.filter(is_clean)), check=check_row_counts
        )

    def read_all(self) -> DataFrame:
        """Return the union of both tables, with normalised symbols and a ``verdict`` column."""
        columns = [*layouts.TRADES.columns, "verdict"]
        quarantined_df = (
            self.quarantine.read()
            .withColumn("symbol", _normalised_symbol())
            .select(columns)
        )
        return (
            self.clean.read()
            .withColumn("verdict", F.lit(CLEAN))
            .select(columns)
            .union(quarantined_df)
        )


def with_validation_results(lake_df: DataFrame) -> DataFrame:
    """Validate each row and set ``verdict`` to its first failed check, or to "clean".

    ``symbol`` is normalised, and its original value is preserved in ``given_symbol``.
    """
    row_error = (
        F.when(~is_complete(), "incomplete")
        .when(~is_valid_symbol(F.col("symbol")), BAD_SYMBOL)
        .when(
            ~is_positive(F.col("price")) | ~is_positive(F.col("quantity")), BAD_NUMBER
        )
        .when(F.col("trade_time") < timestamp_literal(MIN_VALID_TIME), "lost_time")
    )
    df = lake_df.select(
        "object_name", *layouts.TRADES.columns, F.col("symbol").alias("given_symbol")
    )
    df = df.withColumn("symbol", _normalised_symbol()).withColumn("verdict", row_error)
    df = materialize(df, "lake-rows", partition_by=["verdict"])
    price_ratio_df = with_price_ratio(df.filter(F.isnull("verdict")), "left")
    spike_checked_df = price_ratio_df.withColumn(
        "verdict", F.when(is_spike(), "wild_price").otherwise(CLEAN)
    )
    return spike_checked_df.select(df.columns).union(df.filter(F.isnotnull("verdict")))


def _normalised_symbol() -> Column:
    return ascii_upper(trim_ascii_space(F.col("symbol")))
