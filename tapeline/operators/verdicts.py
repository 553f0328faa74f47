"""Helpers for validation results. The ``reason`` column holds the rejection reason, or null for accepted rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MALFORMED = "malformed"
NOT_TRADE = "not_trade"
BAD_SYMBOL = "bad_symbol"
BAD_NUMBER = "bad_number"
BAD_TIME = "bad_time"


class InvalidRowError(ValueError):
    """Raised when a job in strict mode encounters a row that fails validation."""


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(F.isnull("reason"))


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated.filter(F.isnotnull("reason"))


def filter_trade_events(frames: DataFrame) -> DataFrame:
    """Return the decoded frames that are trade events, including those with invalid fields."""
    return frames.filter(
        F.isnull("reason") | ~F.col("reason").isin(MALFORMED, NOT_TRADE)
    )


def counts(validated: DataFrame) -> DataFrame:
    """Return a single row with the total, accepted and rejected row counts."""
    return validated.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.isnull("reason")).alias("stored_rows"),
        F.count("reason").alias("failed_rows"),
    )


def fail_on_rejects(validated: DataFrame) -> None:
    """Raise :class:`InvalidRowError` with a sample rejected row if any row failed validation."""
    if row := filter_rejected(validated).first():
        raise InvalidRowError(f"Strict mode refuses {row.asDict()}")
