"""Normalisation and validation of market symbols."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def unicode_lower(text: Column) -> Column:
    """Lowercase text using Unicode's default case mapping.

    Loading the case tables takes seconds per JVM, so they are used only for text that needs them.
    """
    has_non_ascii_upper = text.rlike(r"[\p{IsUppercase}\p{IsTitlecase}&&[^A-Z]]")
    ascii_lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(has_non_ascii_upper, F.lower(text)).otherwise(ascii_lower)


def trim_ascii_space(text: Column) -> Column:
    """Trim ASCII whitespace, including the tabs and line breaks that Spark's ``trim`` does not remove."""
    return F.btrim(text, F.lit(string.whitespace))


def is_valid_symbol(symbol: Column) -> Column:
    """Check that a symbol is non-empty and contains only uppercase ASCII letters and digits."""
    return symbol.rlike(r"\A[A-Z0-9]+\z")


def is_usdt_market(symbol: Column) -> Column:
    """Check that a symbol is valid and quoted in USDT."""
    return symbol.endswith("USDT") & is_valid_symbol(symbol)
