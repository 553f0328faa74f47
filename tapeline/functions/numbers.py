"""Checks and conversions for prices and quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")

# A decimal number with optional sign, exponent and surrounding spaces.
DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def is_finite(number: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < INFINITY


def is_positive(number: Column) -> Column:
    """Check that a number is finite and positive, using a range predicate that is pushed down to the Parquet scan."""
    return (number > 0) & (number < INFINITY)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(number), number)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal string to the nearest double, returning null for any other text.

    A plain cast is too lenient: it also accepts "NaN", "1.5d" and hexadecimal notation.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def log_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ln(numerator / denominator), or null if either input is null."""
    return F.ln(F.try_divide(numerator, denominator))
