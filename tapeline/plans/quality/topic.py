"""Quality checks on topic partitions, late arrivals and JSON payload schemas."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.json_shapes import JsonObjectPattern
from tapeline.functions.json_values import json_type, parse_json_object
from tapeline.functions.times import DAY, HOUR, MINUTE, floor_divide
from tapeline.operators.bars import group_by_bucket
from tapeline.operators.decode import (
    FAST_PATH_FRAME,
    FAST_PATH_MESSAGE,
    decode_messages,
)
from tapeline.operators.ordered import prefix_max, with_prefix_aggregates
from tapeline.operators.verdicts import filter_accepted
from tapeline.scratch import materialize

OFFSETS_PER_BLOCK = 65_536

GRACE_PERIODS_SECONDS = (0, 5, 30, 2 * MINUTE, 10 * MINUTE, HOUR, 6 * HOUR, DAY)

_TYPED_KEYS = "array<struct<json_key: string, json_type: string>>"


def audit_partitions(
    messages: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Count each partition's missing offsets, invalid messages, and trades older than one at a lower offset."""
    offset = F.col("topic_offset")
    valid_ms = F.when(F.isnull("reason"), F.col("trade_ms")).alias("valid_ms")
    event_times = materialize(
        decode_messages(messages).select("topic_partition", offset, valid_ms),
        "message-times",
    )
    with_running_max = with_prefix_aggregates(
        event_times,
        ["topic_partition"],
        "topic_offset",
        floor_divide(offset, offsets_per_block),
        newest_before=prefix_max("valid_ms"),
    )
    lateness = F.greatest(F.col("newest_before") - F.col("valid_ms"), F.lit(0))
    return with_running_max.groupBy("topic_partition").agg(
        F.count("*").alias("message_count"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        (F.max(offset) - F.min(offset) - F.count("*") + 1).alias("missing_offsets"),
        F.count_if(F.isnull("valid_ms")).alias("invalid_messages"),
        F.count_if(lateness > 0).alias("late_messages"),
        F.max(lateness).alias("max_lateness_ms"),
    )


def profile_lateness(
    messages: DataFrame, grace_seconds: Sequence[int] = GRACE_PERIODS_SECONDS
) -> DataFrame:
    """Count late trades and incomplete candles for each grace period, measured from the end of the trade's minute."""
    lateness = F.col("appended_at") - F.col("minute") - timedelta(seconds=MINUTE)
    late_columns = {grace: f"late_after_{grace}" for grace in grace_seconds}
    candles = group_by_bucket(filter_accepted(decode_messages(messages))).agg(
        F.count("*").alias("trades"),
        *(
            F.count_if(lateness >= timedelta(seconds=grace)).alias(name)
            for grace, name in late_columns.items()
        ),
    )
    grace_metrics = [
        F.struct(
            F.lit(grace).alias("grace_seconds"),
            F.zeroifnull(F.sum(name)).alias("late_trades"),
            (F.sum(name) / F.sum("trades")).alias("late_share"),
            F.count_if(F.col(name) > 0).alias("incomplete_candles"),
        )
        for grace, name in late_columns.items()
    ]
    return candles.agg(F.array(*grace_metrics).alias("costs")).select(F.inline("costs"))


def profile_json_keys(frames: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each top-level JSON key and value type in the feed and the topic, with its first and last seen times.

    There are few distinct payload shapes, so payloads are aggregated by shape before the keys are exploded.
    """
    feed_keys = _extract_keys_by_shape(
        frames, FAST_PATH_FRAME, "received_at"
    ).withColumn("origin", F.lit("feed"))
    topic_keys = _extract_keys_by_shape(
        messages, FAST_PATH_MESSAGE, "appended_at"
    ).withColumn("origin", F.lit("topic"))
    return (
        feed_keys.unionByName(topic_keys)
        .groupBy("origin", "json_key", "json_type")
        .agg(
            F.sum("payload_count").alias("payload_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _extract_keys_by_shape(
    df: DataFrame, pattern: JsonObjectPattern, time_col: str
) -> DataFrame:
    def extract_typed_keys(parsed: Column) -> Column:
        return F.array_distinct(
            F.map_entries(F.transform_values(parsed, lambda _, value: json_type(value)))
        )

    payload = F.col("payload")
    matches_pattern = F.col("is_usual")
    parsed_keys = F.when(
        ~matches_pattern,
        parse_json_object(payload, "map<string, variant>", extract_typed_keys),
    )
    shapes = (
        df.withColumn("is_usual", pattern.matches(payload))
        .groupBy(matches_pattern, parsed_keys.cast(_TYPED_KEYS).alias("other_keys"))
        .agg(
            F.count("*").alias("payload_count"),
            F.min(time_col).alias("first_seen"),
            F.max(time_col).alias("last_seen"),
        )
    )
    pattern_keys = F.arrays_zip(
        F.lit(list(pattern.values)),
        F.lit([value.json_type for value in pattern.values.values()]),
    )
    keys = F.when(matches_pattern, pattern_keys.cast(_TYPED_KEYS)).otherwise(
        F.col("other_keys")
    )
    return shapes.select(F.inline(keys), "payload_count", "first_seen", "last_seen")
