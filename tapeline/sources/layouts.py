"""Schemas, partition columns and sort orders of the tables shared between jobs.

Spark can't skip Parquet row groups on a ``timestamp_ntz`` filter, so every table that is queried by
time range is partitioned by time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from tapeline.functions.times import month_text, utc_date, year_month, year_text


class PartitionColumn(NamedTuple):
    """A partition column and the function that derives it from ``trade_time``."""

    name: str
    sql_type: str
    of_time: Callable[[str], Column]


@dataclass(frozen=True)
class Layout:
    """A table's data schema (as flat DDL), partition columns and sort order."""

    fields: str
    folders: tuple[PartitionColumn, ...] = ()
    order_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The data column names, excluding partition columns."""
        return [field.split()[0] for field in self.fields.split(",")]

    @property
    def partition_by(self) -> list[str]:
        return [column.name for column in self.folders]

    def with_folders(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {column.name: column.of_time("trade_time") for column in self.folders}
        )


BY_DAY = (PartitionColumn("trade_date", "date", utc_date),)
BY_MONTH = (PartitionColumn("yyyymm", "int", year_month),)
BY_YEAR_AND_MONTH = (
    PartitionColumn("lake_year", "string", year_text),
    PartitionColumn("lake_month", "string", month_text),
)

FRAMES = Layout(
    "frame_id bigint, collector_id bigint, received_at timestamp_ntz, payload string"
)
REJECTED_FRAMES = Layout(f"{FRAMES.fields}, reason string")

MESSAGES = Layout(
    "topic_partition bigint, topic_offset bigint, appended_at timestamp_ntz, payload string"
)
REJECTED_MESSAGES = Layout(f"{MESSAGES.fields}, reason string")

TRADES = Layout(
    "symbol string, price double, quantity double, trade_time timestamp_ntz"
)
SERVING = Layout(TRADES.fields, BY_DAY, order_by=("trade_date", "symbol", "trade_time"))
LAKE = Layout(TRADES.fields, BY_YEAR_AND_MONTH, order_by=("trade_time",))
LEGACY_LAKE = Layout(
    "object_name string, symbol string, price double, quantity double, trade_time_ns bigint"
)

TEXT_TRADES = Layout(
    "symbol string, price string, quantity string, trade_time timestamp_ntz"
)
STAND = Layout(TEXT_TRADES.fields, BY_MONTH + BY_DAY, order_by=("trade_time", "symbol"))

MINUTE_TOTALS = Layout(
    "symbol string, minute timestamp_ntz, price_sum double, trade_count bigint"
)

REQUESTS = Layout(
    "request_id bigint, app_variant string, period_label string, requested_at timestamp_ntz"
)
SUBSCRIPTIONS = Layout("collector_id bigint, app_variant string, symbols string")
