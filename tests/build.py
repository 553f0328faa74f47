"""Helpers for building small test inputs from plain tuples."""

import json
import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tapeline.functions.times import EPOCH
from tapeline.sources import layouts, snapshot
from tapeline.sources.layouts import Layout

BTC, ETH, XRP = "BTCUSDT", "ETHUSDT", "XRPUSDT"
NAN, INF = float("nan"), float("inf")

# 10:00 on the last day before the snapshots' as-of time.
BASE_TIME = datetime(2025, 1, 2, 10)

_ARROW_TYPES = {
    "string": "string",
    "double": "float64",
    "bigint": "int64",
    "timestamp_ntz": "timestamp[us]",
}
_file_counter = count(1)


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes, seconds=seconds)


def millis(time: datetime) -> int:
    return (time - EPOCH) // timedelta(milliseconds=1)


def make_frame(
    symbol: object = BTC,
    price: object = "100.5",
    time: datetime = BASE_TIME,
    **overrides: object,
) -> str:
    """Build a feed payload in the exchange's format. ``overrides`` replace or add JSON fields."""
    defaults = {
        "e": "trade",
        "E": millis(BASE_TIME),
        "s": symbol,
        "t": 7,
        "p": price,
        "q": "2.0",
        "T": millis(time),
    }
    return json.dumps(
        defaults | {"m": True, "M": False} | overrides,
        separators=(",", ":"),
        ensure_ascii=False,
    )


def make_message(
    symbol: object = BTC,
    price: object = 100.5,
    time: datetime = BASE_TIME,
    **overrides: object,
) -> str:
    """Build a topic message payload. ``overrides`` replace or add JSON fields."""
    return json.dumps(
        {"symbol": symbol, "price": price, "quantity": 2.0, "trade_time": millis(time)}
        | overrides
    )


def make_payload_rows(payloads: Iterable[str | None], start: int = 0) -> list[tuple]:
    """Wrap payloads in rows that match both the feed and topic schemas."""
    return [
        (index, index, BASE_TIME, payload)
        for index, payload in enumerate(payloads, start)
    ]


def make_arrow_table(schema_ddl: str, values: Iterable[tuple]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[spark_type])
        for name, spark_type in map(str.split, schema_ddl.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in values], schema
    )


def rows(spark: SparkSession, schema_ddl: str, values: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema_ddl, values), schema_ddl)


def make_trades(
    spark: SparkSession, values: Iterable[tuple[str, float, datetime]]
) -> DataFrame:
    """Build a serving trades DataFrame from (symbol, price, time) tuples, with quantity 1."""
    return rows(
        spark,
        layouts.TRADES.fields,
        ((symbol, float(price), 1.0, time) for symbol, price, time in values),
    )


def make_stand_trades(
    spark: SparkSession, values: Iterable[tuple[str, str, datetime]]
) -> DataFrame:
    """Build a stand trades DataFrame from (symbol, price string, time) tuples, with quantity 1."""
    return rows(
        spark,
        layouts.TEXT_TRADES.fields,
        ((symbol, price, "1", time) for symbol, price, time in values),
    )


def write_source_file(
    directory: str | Path, layout: Layout, values: Iterable[tuple]
) -> None:
    """Atomically add a Parquet file to a directory, with a later mtime than any previous call's file."""
    file_number = next(_file_counter)
    temp_path = Path(directory, f".{file_number}")
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(layout.fields, values), temp_path)
    os.utime(temp_path, (1.7e9 + file_number,) * 2)
    temp_path.rename(temp_path.with_name(f"{file_number}.parquet"))


def write_snapshot(directory: Path, **tables: list[tuple]) -> str:
    for name, values in tables.items():
        pq.write_table(
            make_arrow_table(snapshot.LAYOUTS[name].fields, values),
            directory / f"{name}.parquet",
        )
    return str(directory)
