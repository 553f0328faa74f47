"""Time arithmetic on ``timestamp_ntz`` columns interpreted as UTC.

Values are never converted to zoned timestamps, so results are independent of the session time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

EPOCH = datetime(1970, 1, 1)

# Writers store a 1970 timestamp when the actual one is missing or in the wrong unit.
MIN_VALID_TIME = datetime(2000, 1, 1)

# Lake partition values for rows with a null timestamp.
UNKNOWN_YEAR = "unknown_year"
UNKNOWN_MONTH = "unknown_month"

MOSCOW_ZONE = "Europe/Moscow"
MOSCOW_OFFSET = timedelta(hours=3)


def as_utc(dt: datetime | None) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC, and None means the current time."""
    dt = dt or datetime.now(timezone.utc)
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def floor_to_bucket(dt: datetime, width_seconds: int) -> datetime:
    """Round a naive UTC datetime down to the start of its epoch-aligned bucket."""
    return dt - (dt - EPOCH) % timedelta(seconds=width_seconds)


def timestamp_literal(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal in UTC."""
    return F.lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def bucket_start(time: Column | str, width_seconds: int) -> Column:
    """Return the epoch-aligned bucket start. Spark drops rows with null timestamps and allows one width per projection."""
    return F.window(time, f"{width_seconds} seconds").start


def truncate_to_ms(time: Column | str) -> Column:
    """Round a timestamp down to the millisecond. Like :func:`bucket_start`, this drops rows with null timestamps."""
    return F.window(time, "1 millisecond").start


def from_epoch_ms(milliseconds: Column) -> Column:
    """Convert integer epoch milliseconds to a timestamp."""
    return timestamp_literal(EPOCH) + milliseconds * F.lit(timedelta(milliseconds=1))


def from_epoch_ns(nanoseconds: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding down to the millisecond."""
    return from_epoch_ms(floor_divide(nanoseconds, 1_000_000))


def epoch_ms(time: Column) -> Column:
    """Convert a timestamp to integer epoch milliseconds, rounding down."""
    return F.floor(seconds_between(timestamp_literal(EPOCH), time) * 1000).cast("long")


def epoch_ns(dt: datetime) -> int:
    """Convert a datetime to epoch nanoseconds."""
    return (as_utc(dt) - EPOCH) // timedelta(microseconds=1) * 1000


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20, 6)")


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for every 64-bit value."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def utc_date(time: str) -> Column:
    """Return the date of the named timestamp column."""
    return F.col(time).cast("date")


def year_month(time: str) -> Column:
    """Return the year and month as a yyyyMM integer."""
    date = utc_date(time)
    return F.year(date) * 100 + F.month(date)


def year_text(time: str) -> Column:
    """Return the four-digit year used as a lake partition value."""
    return F.coalesce(
        F.lpad(F.year(utc_date(time)).cast("string"), 4, "0"), F.lit(UNKNOWN_YEAR)
    )


def month_text(time: str) -> Column:
    """Return the two-digit month used as a lake partition value."""
    return F.coalesce(
        F.lpad(F.month(utc_date(time)).cast("string"), 2, "0"), F.lit(UNKNOWN_MONTH)
    )
