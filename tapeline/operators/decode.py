"""Decode JSON payloads into typed trades, and encode trades as JSON.

Decoding never drops a row and never fails. It adds the trade fields, null where invalid, and a
rejection ``reason`` that is null for valid rows. The same plans serve batch and streaming input.
Payloads in the expected format use a fast text-extraction path; all others fall back to the JSON parser.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.json_shapes import (
    BOOLEAN,
    EPOCH_MS,
    INTEGER,
    NUMBER,
    QUOTED_DECIMAL,
    SYMBOL,
    JsonObjectPattern,
    JsonValuePattern,
)
from tapeline.functions.json_values import (
    boolean_value,
    valid_epoch_ms_or_null,
    integer_value,
    is_missing,
    number_value,
    parse_json_object,
    string_value,
)
from tapeline.functions.numbers import parse_decimal
from tapeline.functions.times import from_epoch_ms
from tapeline.operators.rows import evaluate_once
from tapeline.operators.verdicts import (
    BAD_NUMBER,
    BAD_SYMBOL,
    BAD_TIME,
    MALFORMED,
    NOT_TRADE,
)

# The exchange's trade format: event type and time, symbol, trade number, price, quantity, trade time, flags.
FAST_PATH_FRAME = JsonObjectPattern(
    e=JsonValuePattern("string", '"trade"'),
    E=INTEGER,
    s=SYMBOL,
    t=INTEGER,
    p=QUOTED_DECIMAL,
    q=QUOTED_DECIMAL,
    T=EPOCH_MS,
    m=BOOLEAN,
    M=BOOLEAN,
)

# The trade message format published by producers.
FAST_PATH_MESSAGE = JsonObjectPattern(
    symbol=SYMBOL, price=NUMBER, quantity=NUMBER, trade_time=EPOCH_MS
)


def decode_frames(frames: DataFrame) -> DataFrame:
    """Decode feed frames, adding symbol, price, quantity, trade_ms, trade_time, trade_number and taker_sells."""
    return _frame_decoder()(frames)


def decode_text_frames(frames: DataFrame) -> DataFrame:
    """Decode feed frames for the stand, keeping numbers as strings and skipping the event type check.

    Missing fields default to an empty string or the epoch; only a field of the wrong type rejects the frame.
    """
    return _text_frame_decoder()(frames)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode topic messages, adding symbol, price, quantity, trade_ms and trade_time."""
    return _message_decoder()(messages)


def encode_messages(trades: DataFrame) -> DataFrame:
    """Serialize each trade as a JSON ``payload`` with no message key and the time in epoch milliseconds."""
    message = F.struct(
        "symbol", "price", "quantity", F.col("trade_ms").alias("trade_time")
    )
    return trades.select(F.to_json(message).alias("payload"))


class _Decoder:
    """Column expressions that decode one payload type, built once and reused across micro-batches.

    ``fast_path_fields`` maps each field to its JSON key and SQL type on the fast path. For other payloads,
    ``extract_fields`` receives the object parsed with ``schema`` and returns the same fields; it may add ``is_trade``.
    """

    def __init__(
        self,
        fast_path: JsonObjectPattern,
        fast_path_fields: dict[str, tuple[str, str]],
        schema: str,
        extract_fields: Callable[[Column], dict[str, Column]],
    ):
        def build_fallback_struct(parsed: Column) -> Column:
            fields = {
                "is_object": parsed.isNotNull(),
                "is_trade": F.lit(True),
            } | extract_fields(parsed)
            return F.struct(*(column.alias(name) for name, column in fields.items()))

        payload = F.col("payload")
        fallback = F.col("_unusual")
        self._unusual = F.when(
            ~fast_path.matches(payload),
            parse_json_object(payload, schema, build_fallback_struct),
        )
        self._fields = {
            name: F.nvl2(
                fallback,
                fallback[name],
                fast_path.text(payload, key).try_cast(sql_type),
            )
            for name, (key, sql_type) in fast_path_fields.items()
        }
        self._fields["reason"] = (
            F.when(fallback.isNull(), None)
            .when(~fallback["is_object"], MALFORMED)
            .when(~fallback["is_trade"], NOT_TRADE)
            .when(fallback["symbol"].isNull(), BAD_SYMBOL)
            .when(
                fallback["price"].isNull() | fallback["quantity"].isNull(), BAD_NUMBER
            )
            .when(fallback["trade_ms"].isNull(), BAD_TIME)
        )
        self._time = from_epoch_ms(F.col("trade_ms"))

    def __call__(self, df: DataFrame) -> DataFrame:
        decoded = evaluate_once(df, _unusual=self._unusual).withColumns(self._fields)
        return decoded.withColumn("trade_time", self._time).drop("_unusual")


@cache
def _frame_decoder() -> _Decoder:
    schema_template = "struct<e: string, s: variant, p: string, q: string, {time}: variant, {number}: variant, m: variant>"

    def extract_fields(parsed: Column) -> dict[str, Column]:
        # Spark resolves field names case-insensitively, so rename t and T with a positional cast.
        frame = parsed.cast(schema_template.format(time="time", number="number"))
        return {
            "is_trade": frame["e"].eqNullSafe("trade"),
            "symbol": string_value(frame["s"]),
            "price": parse_decimal(frame["p"]),
            "quantity": parse_decimal(frame["q"]),
            "trade_ms": valid_epoch_ms_or_null(integer_value(frame["time"])),
            "trade_number": integer_value(frame["number"]),
            "taker_sells": boolean_value(frame["m"]),
        }

    fast_path_fields = {
        "symbol": ("s", "string"),
        "price": ("p", "double"),
        "quantity": ("q", "double"),
        "trade_ms": ("T", "bigint"),
        "trade_number": ("t", "bigint"),
        "taker_sells": ("m", "boolean"),
    }
    return _Decoder(
        FAST_PATH_FRAME,
        fast_path_fields,
        schema_template.format(time="T", number="t"),
        extract_fields,
    )


@cache
def _text_frame_decoder() -> _Decoder:
    string_keys = {"symbol": "s", "price": "p", "quantity": "q"}

    def extract_fields(frame: Column) -> dict[str, Column]:
        def get_or_default(
            key: str, convert: Callable[[Column], Column], default: str | int
        ) -> Column:
            return F.when(
                frame.isNotNull() & is_missing(frame[key]), default
            ).otherwise(convert(frame[key]))

        string_fields = {
            name: get_or_default(key, string_value, "")
            for name, key in string_keys.items()
        }
        return string_fields | {
            "trade_ms": valid_epoch_ms_or_null(get_or_default("T", integer_value, 0))
        }

    fast_path_fields = {name: (key, "string") for name, key in string_keys.items()} | {
        "trade_ms": ("T", "bigint")
    }
    return _Decoder(
        FAST_PATH_FRAME,
        fast_path_fields,
        "struct<s: variant, p: variant, q: variant, T: variant>",
        extract_fields,
    )


@cache
def _message_decoder() -> _Decoder:
    def extract_fields(message: Column) -> dict[str, Column]:
        return {
            "symbol": string_value(message["symbol"]),
            "price": number_value(message["price"]),
            "quantity": number_value(message["quantity"]),
            "trade_ms": valid_epoch_ms_or_null(integer_value(message["trade_time"])),
        }

    fast_path_fields = {
        "symbol": ("symbol", "string"),
        "price": ("price", "double"),
        "quantity": ("quantity", "double"),
        "trade_ms": ("trade_time", "bigint"),
    }
    schema = "struct<symbol: variant, price: variant, quantity: variant, trade_time: variant>"
    return _Decoder(FAST_PATH_MESSAGE, fast_path_fields, schema, extract_fields)
