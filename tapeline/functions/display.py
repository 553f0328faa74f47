"""Format timestamps and amounts for the dashboards, independent of the system locale and time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.functions.numbers import is_finite
from tapeline.functions.times import MOSCOW_ZONE

# Below this magnitude format_number rounds on the exact binary value. Above it, it prints only the
# digits that identify the double and pads them with zeros.
_EXACT_FORMAT_LIMIT = 1e12

# The largest double has 309 digits, or 103 three-digit groups.
_THOUSANDS_GROUPS = 103


def to_moscow_time(timestamp: Column) -> Column:
    """Convert a UTC timestamp to Moscow time, using the offset in effect on that date."""
    return F.convert_timezone(F.lit("UTC"), F.lit(MOSCOW_ZONE), timestamp)


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def extract_hour_minute(formatted_timestamp: Column) -> Column:
    """Extract HH:mm from the output of :func:`format_timestamp`."""
    return F.substring(formatted_timestamp, -8, 5)


def grouped_amount(amount: Column) -> Column:
    """Format with thousands separators and two decimals, rounding the exact value half to even; null if not finite."""
    magnitude = F.abs(amount)
    sign = F.when(amount < 0, "-").otherwise("")
    return F.when(magnitude < _EXACT_FORMAT_LIMIT, F.format_number(amount, 2)).when(
        is_finite(amount), F.concat(sign, _format_large_amount(magnitude))
    )


def strip_thousands_separators(formatted_amount: Column) -> Column:
    """Remove the commas from the output of :func:`grouped_amount`."""
    return F.replace(formatted_amount, F.lit(","), F.lit(""))


def format_dollars(formatted_amount: Column) -> Column:
    """Prefix the output of :func:`grouped_amount` with a dollar sign, placed before any minus sign."""
    return F.concat(F.lit("$"), formatted_amount)


def _format_large_amount(magnitude: Column) -> Column:
    fraction = magnitude % 1
    cents = F.rint(fraction * 100).cast("int")
    integer_part = magnitude - fraction + (cents == 100).cast("int")
    return F.concat(
        _format_whole_number(integer_part), F.format_string(".%02d", cents % 100)
    )


def _format_whole_number(number: Column) -> Column:
    """Format an integer-valued double exactly: scale it down to 64 bits, then repeatedly double its digit groups."""
    exponent = F.greatest(F.floor(F.log2(number)) - 60, F.lit(0)).cast("int")
    scaled = (number / F.pow(2.0, exponent)).cast("long")
    digits = F.lpad(scaled.cast("string"), 3 * _THOUSANDS_GROUPS, "0")

    def double_with_carry(groups: Column, _: Column) -> Column:
        return F.transform(
            groups,
            lambda group, i: group * 2 % 1000
            + F.when(F.get(groups, i + 1) >= 500, 1).otherwise(0),
        )

    scaled_groups = F.regexp_extract_all(digits, F.lit(r"(\d{3})")).cast("array<int>")
    groups = F.aggregate(
        F.array_repeat(F.lit(0), exponent), scaled_groups, double_with_carry
    )
    padded = F.array_join(
        F.transform(groups, lambda group: F.format_string("%03d", group)), ","
    )
    return F.ltrim(padded, F.lit("0,"))
