"""Recover valid trades from rejected frames that use an envelope, an array or a non-standard timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.json_values import parse_json_object
from tapeline.functions.times import DAY, epoch_ms, floor_divide, from_epoch_ms
from tapeline.operators.decode import decode_frames
from tapeline.operators.verdicts import BAD_TIME, MALFORMED, NOT_TRADE
from tapeline.sources import layouts

# A repaired timestamp is accepted only if it is within this tolerance of the frame's receipt time.
MAX_DELAY_MS = DAY * 1000


def recover_trades(rejects: DataFrame) -> DataFrame:
    """Extract trades from ``layouts.REJECTED_FRAMES`` rows, with their frame ID, position and rejection reason.

    A non-trade frame may wrap a trade under the ``data`` key, as the exchange's combined streams
    do. A malformed frame may be an array of trades. A timestamp may be quoted, fractional, or in seconds,
    microseconds or nanoseconds. Symbols, prices and quantities are never inferred.
    """
    reason = F.col("reason")
    payload = F.col("payload")
    wrapped_payload = F.concat(F.lit('{"items":'), payload, F.lit("}"))
    items = (
        F.when(
            reason == NOT_TRADE,
            parse_json_object(
                payload,
                "struct<data: string>",
                lambda envelope: F.array(envelope["data"]),
            ),
        )
        .when(
            reason == MALFORMED,
            parse_json_object(
                wrapped_payload,
                "struct<items: array<string>>",
                lambda envelope: envelope["items"],
            ),
        )
        .when(reason == BAD_TIME, F.array(payload))
    )
    exploded = rejects.select(
        "frame_id",
        "received_at",
        reason.alias("rejected_as"),
        F.posexplode(items).alias("position", "payload"),
    )
    return (
        decode_frames(exploded)
        .filter(reason.isNull() | (reason == BAD_TIME))
        .withColumn(
            "trade_time",
            F.coalesce("trade_time", from_epoch_ms(_normalised_epoch_ms())),
        )
        .filter(F.isnotnull("trade_time"))
        .select(
            "frame_id",
            (F.col("position") + 1).alias("item_no"),
            "rejected_as",
            *layouts.TRADES.columns
        )
    )


def _normalised_epoch_ms() -> Column:
    """Return the trade time in epoch milliseconds, inferring its unit from the receipt time, or null if no unit fits."""
    received_ms = epoch_ms(F.col("received_at"))
    earliest = received_ms - MAX_DELAY_MS
    latest = received_ms + MAX_DELAY_MS

    def infer_epoch_ms(frame: Column) -> Column:
        raw_epoch = F.regexp_extract(
            frame["T"].try_cast("string"), r"\A(\d+)(\.\d+)?\z", 1
        ).try_cast("bigint")
        candidates = [
            F.try_multiply(raw_epoch, F.lit(1000)),
            raw_epoch,
            floor_divide(raw_epoch, 1000),
            floor_divide(raw_epoch, 10**6),
        ]
        return F.coalesce(
            *(
                F.when(candidate.between(earliest, latest), candidate)
                for candidate in candidates
            )
        )

    return parse_json_object(F.col("payload"), "struct<T: variant>", infer_epoch_ms)
