"""Regex fast path for JSON payloads that exactly match their producer's usual format.

A single anchored regex verifies that the payload is well formed and every value is valid, so values
can be extracted as substrings. This takes less than half the time of full parsing.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class JsonValuePattern(NamedTuple):
    """A JSON type and a regex that matches only values of that type."""

    json_type: str
    pattern: str


# The digit limits ensure that every match is a 64-bit integer, a finite double or a plausible timestamp.
BOOLEAN = JsonValuePattern("boolean", "(?:true|false)")
INTEGER = JsonValuePattern("number", r"[1-9]\d{0,17}+")
EPOCH_MS = JsonValuePattern("number", r"[1-3]\d{12}")
NUMBER = JsonValuePattern(
    "number", r"(?:0|[1-9]\d{0,17}+)(?:\.\d{1,24}+)?+(?:[eE][+-]?+\d{1,2}+)?+"
)
QUOTED_DECIMAL = JsonValuePattern("string", r'"\d{1,18}+\.\d{1,24}+"')
SYMBOL = JsonValuePattern("string", '"[A-Z0-9]++"')


class JsonObjectPattern:
    """Pattern for a flat JSON object with exactly the given keys, in order, and at most one space after each colon and comma."""

    def __init__(self, **values: JsonValuePattern):
        self.values = values

    def matches(self, payload: Column) -> Column:
        """Return whether the payload matches this pattern; false for null."""
        members = ", ?+".join(
            f'"{key}": ?+{value.pattern}' for key, value in self.values.items()
        )
        return payload.rlike(rf"\A\{{{members}\}}\z").eqNullSafe(True)

    def text(self, payload: Column, key: str) -> Column:
        """Extract a key's value from a matching payload, as an unquoted string or numeric text ready to cast."""
        after_key = F.substring_index(payload, f'"{key}":', -1)
        if self.values[key].json_type == "string":
            return F.substring_index(F.substring_index(after_key, '"', 2), '"', -1)
        return F.substring_index(
            after_key, "}" if key == list(self.values)[-1] else ",", 1
        )
