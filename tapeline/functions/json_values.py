"""Strict, type-preserving JSON parsing that distinguishes between 5, 5.0 and "5"."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeline.functions.binding import bind_once
from tapeline.functions.numbers import finite_or_null

# Epoch values at or above this limit (the year 2096) are assumed to be in a unit other than milliseconds.
EPOCH_MS_LIMIT = 4_000_000_000_000

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# JSON grammar for the members of an array or object that contains only scalars and empty containers.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_ELEMENT = rf"{_SPACE}(?:{_STRING}|{_NUMBER}|true|false|null|\[{_SPACE}\]|\{{{_SPACE}\}}){_SPACE}"
_MEMBER = rf"{_SPACE}{_STRING}{_SPACE}:{_ELEMENT}"
_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_INNERMOST_CONTAINER = rf"(?s)({_QUOTED})|(\[){_ELEMENT}(?:,{_ELEMENT})*+(\])|(\{{){_MEMBER}(?:,{_MEMBER})*+(\}})"

# Spark's parser rejects numbers of about twice this length.
_LONG_NUMBER_LENGTH = 500


def parse_json_object(
    payload: Column, object_type: str, extract: Callable[[Column], Column]
) -> Column:
    """Apply ``extract`` to the payload parsed as ``object_type``, or to null if it is not a single valid JSON object.

    Spark's parser also rejects very deep nesting, very long numbers and duplicate keys in a nested
    object, so a rejected payload is retried in a simplified form that has none of these.
    """

    def try_parse(parsed: Column, is_retry: Column) -> Column:
        text = F.when(~is_retry, payload).when(
            payload.rlike(r"(?s)\A\s*+\{.*\}\s*+\z"), _simplify_payload(payload)
        )
        return F.coalesce(
            parsed,
            bind_once(text, lambda candidate: _parse_strict(candidate, object_type)),
        )

    return F.aggregate(
        F.lit([False, True]), F.lit(None).cast(object_type), try_parse, extract
    )


def _parse_strict(payload: Column, object_type: str) -> Column:
    """Parse a payload and reject trailing text, which Spark's parsers ignore after the first value.

    Only a payload without trailing text is valid both as the sole element of an array and as a member of an object.
    """
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    )
    wrapped_payload = F.when(
        is_single_value, F.concat(F.lit('{"value":'), payload, F.lit("}"))
    )
    envelope = F.from_json(
        wrapped_payload, f"value {object_type}, corrupt string", _STRICT_JSON_OPTIONS
    )
    return bind_once(
        envelope, lambda parsed: F.when(parsed["corrupt"].isNull(), parsed["value"])
    )


def _simplify_payload(payload: Column) -> Column:
    """Empty an object's well-formed nested containers, innermost first, and round its long numbers."""
    members = F.substr(payload, F.instr(payload, "{") + 1)
    passes = F.array_repeat(F.lit(0), F.regexp_count(members, F.lit(r"[\[{]")))
    flattened = F.aggregate(
        passes,
        members,
        lambda text, _: F.regexp_replace(text, _INNERMOST_CONTAINER, "$1$2$3$4$5"),
    )

    def round_long_number(token: Column) -> Column:
        number = F.replace(
            token.try_cast("double").cast("string"), F.lit("Infinity"), F.lit("1e999")
        )
        return F.when(
            (F.length(token) > _LONG_NUMBER_LENGTH) & token.rlike(rf"\A{_NUMBER}\z"),
            number,
        ).otherwise(token)

    tokens = F.regexp_extract_all(flattened, F.lit(rf"(?s){_QUOTED}|[\w.+-]++|."), 0)
    return F.concat_ws(
        "",
        F.substring_index(payload, "{", 1),
        F.lit("{"),
        F.transform(tokens, round_long_number),
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant value."""
    schema = F.schema_of_variant(value)
    return (
        F.when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def is_missing(value: Column) -> Column:
    """Return true for a missing key or a JSON null."""
    return value.isNull() | F.is_variant_null(value)


def string_value(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def boolean_value(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def integer_value(value: Column) -> Column:
    """Return the value if it is an unquoted 64-bit integer, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def number_value(value: Column) -> Column:
    """Return the value if it is an unquoted finite number, otherwise null."""
    is_castable_non_number = F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(~is_castable_non_number, finite_or_null(value.try_cast("double")))


def valid_epoch_ms_or_null(milliseconds: Column) -> Column:
    """Return the value if it is within the valid range for epoch milliseconds, otherwise null."""
    return F.when((milliseconds >= 0) & (milliseconds < EPOCH_MS_LIMIT), milliseconds)
