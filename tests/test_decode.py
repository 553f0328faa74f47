"""Test the decoders against Python's JSON parser. All payloads are synthetic, and most are deliberately corrupted."""

import json
import random
import re
import sys

from pyspark.sql import functions as F

from tapeline.operators import decode
from tapeline.operators.verdicts import filter_accepted
from tapeline.sources import layouts
from tests.awkward import EDGE_CASE_FRAMES, EDGE_CASE_MESSAGES
from tests.build import make_frame, make_message, make_payload_rows, rows
from tests.compare import collect_sorted_tuples

FIELDS = ["symbol", "price", "quantity", "trade_ms"]


def generate_single_char_edits(payload):
    """Return the payload, its prefixes and its single-character deletions, insertions and substitutions."""
    variants = [payload]
    for position in range(len(payload) + 1):
        prefix, suffix = payload[:position], payload[position:]
        variants += [prefix, prefix + suffix[1:]]
        variants += [
            prefix + char + suffix[skip:]
            for char in '04-+.eEx "\\,:{}[]\n'
            for skip in (0, 1)
        ]
    return variants


def generate_parser_edge_cases(payload):
    """Return valid and malformed variants with deep nesting, long numbers or duplicate nested keys in each field."""
    nested = "[" * 1001 + '{"a": [1, "]"]}' + "]" * 1001
    values = [
        nested,
        nested.replace("1,", "1"),
        nested.replace('"a"', "'a'"),
        nested[1:],
        '{"a":1,"a":2}',
        '[{"a":1,"a":2,}]',
    ]
    values += [
        "9" * 1001,
        "0" * 1001,
        "2." + "5" * 1001,
        '["{\\"", {"a":"\\u00e9","a":[null]}]',
        '{"a":1,"a":"\n"}',
    ]
    return [
        f'{payload[:-1]}, "{key}": {value}}}'
        for key in [*json.loads(payload), "extra"]
        for value in values
    ]


def parse_json_object(payload):
    try:
        parsed = json.loads(payload, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def parse_string(value):
    return value if isinstance(value, str) else None


def number(value):
    return (
        float(value)
        if type(value) in (int, float) and abs(value) <= sys.float_info.max
        else None
    )


def parse_decimal(value):
    is_decimal_text = isinstance(value, str) and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value
    )
    return number(float(value) if is_decimal_text else value)


def parse_integer(value, low=0, high=4 * 10**12):
    return value if type(value) is int and low <= value < high else None


def with_reject_reason(parsed, symbol, price, quantity, trade_ms, is_trade=True):
    reject_conditions = {
        "malformed": parsed is None,
        "not_trade": not is_trade,
        "bad_symbol": symbol is None,
        "bad_number": price is None or quantity is None,
        "bad_time": trade_ms is None,
    }
    return (
        symbol,
        price,
        quantity,
        trade_ms,
        next(
            (reason for reason, applies in reject_conditions.items() if applies), None
        ),
    )


def assert_decoder_matches_reference(
    spark, decoder, payloads, reference_decoder, *extra_columns
):
    decoded_df = decoder(
        rows(spark, layouts.FRAMES.fields, make_payload_rows(payloads))
    )
    actual = collect_sorted_tuples(
        decoded_df, "frame_id", "payload", *FIELDS, "reason", *extra_columns
    )
    assert len(actual) == len(payloads)
    for _, payload, *fields in actual:
        parsed = parse_json_object(payload)
        assert tuple(fields) == reference_decoder(parsed, (parsed or {}).get), payload


def test_decode_frames_matches_reference(spark):
    def build_expected_row(parsed, get_field):
        trade = (
            parse_string(get_field("s")),
            parse_decimal(get_field("p")),
            parse_decimal(get_field("q")),
            parse_integer(get_field("T")),
        )
        return *with_reject_reason(
            parsed, *trade, get_field("e") == "trade"
        ), parse_integer(get_field("t"), -(2**63), 2**63)

    payloads = (
        EDGE_CASE_FRAMES
        + generate_single_char_edits(make_frame())
        + generate_parser_edge_cases(make_frame())
    )
    assert_decoder_matches_reference(
        spark, decode.decode_frames, payloads, build_expected_row, "trade_number"
    )


def test_decode_text_frames_matches_reference(spark):
    def build_expected_row(parsed, get_field):
        if parsed is None:
            return with_reject_reason(parsed, None, None, None, None)
        string_fields = (
            "" if get_field(key) is None else parse_string(get_field(key))
            for key in "spq"
        )
        return with_reject_reason(
            parsed,
            *string_fields,
            0 if get_field("T") is None else parse_integer(get_field("T")),
        )

    payloads = (
        EDGE_CASE_FRAMES
        + generate_single_char_edits(make_frame())
        + generate_parser_edge_cases(make_frame())
    )
    assert_decoder_matches_reference(
        spark, decode.decode_text_frames, payloads, build_expected_row
    )


def test_decode_messages_matches_reference(spark):
    def build_expected_row(parsed, get_field):
        numeric_fields = number(get_field("price")), number(get_field("quantity"))
        return with_reject_reason(
            parsed,
            parse_string(get_field("symbol")),
            *numeric_fields,
            parse_integer(get_field("trade_time")),
        )

    payloads = (
        EDGE_CASE_MESSAGES
        + generate_single_char_edits(make_message(price=2.5e-7))
        + generate_parser_edge_cases(make_message())
    )
    assert_decoder_matches_reference(
        spark, decode.decode_messages, payloads, build_expected_row
    )


def test_trailing_content_after_json_object_is_malformed(spark):
    payloads = [
        make_frame() + suffix
        for suffix in (
            ",null",
            ",null]}",
            ',null],"x":[1',
            "]}",
            ",{}",
            '],"items":[{}',
        )
    ]
    decoded_df = decode.decode_frames(
        rows(spark, layouts.FRAMES.fields, make_payload_rows(payloads))
    )
    assert collect_sorted_tuples(decoded_df, "reason") == [("malformed",)] * len(
        payloads
    )


def test_duplicate_json_keys_use_last_value(spark):
    decoded_df = decode.decode_frames(
        rows(
            spark,
            layouts.FRAMES.fields,
            make_payload_rows([make_frame()[:-1] + ',"p":"7"}']),
        )
    )
    assert collect_sorted_tuples(decoded_df, "price", "reason") == [(7.0, None)]


def test_message_round_trip_is_lossless(spark):
    rng = random.Random(2)
    prices = [
        0.0,
        -1.5,
        5e-324,
        1.7e308,
        1e23,
        *(rng.random() * 10.0**exponent for exponent in range(-120, 120)),
    ]
    payloads = [
        make_frame(symbol, repr(price))
        for price in prices
        for symbol in ("BTCUSDT", 'a"\\\n星\U0001d400')
    ]
    accepted_df = filter_accepted(
        decode.decode_frames(
            rows(spark, layouts.FRAMES.fields, make_payload_rows(payloads))
        )
    )
    encoded_df = decode.encode_messages(accepted_df)
    assert list(json.loads(encoded_df.first().payload)) == [
        "symbol",
        "price",
        "quantity",
        "trade_time",
    ]
    assert collect_sorted_tuples(
        decode.decode_messages(encoded_df), *FIELDS
    ) == collect_sorted_tuples(accepted_df, *FIELDS)
    assert collect_sorted_tuples(accepted_df, "price") == sorted(zip(prices * 2))


def test_typical_payloads_match_fast_path(spark):
    frames_df = rows(
        spark,
        layouts.FRAMES.fields,
        make_payload_rows([make_frame(price="0.00001230")]),
    )
    messages_df = decode.encode_messages(decode.decode_frames(frames_df)).union(
        rows(spark, "payload string", [(make_message(),)])
    )
    assert (
        frames_df.filter(decode.FAST_PATH_FRAME.matches(F.col("payload"))).count() == 1
    )
    assert (
        messages_df.filter(decode.FAST_PATH_MESSAGE.matches(F.col("payload"))).count()
        == 2
    )
