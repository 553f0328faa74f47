"""Quality checks on captured feed frames: rejected frames, missing trades and latency."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.times import HOUR, bucket_start, epoch_ms
from tapeline.operators.decode import decode_frames
from tapeline.operators.quantiles import approx_quantiles
from tapeline.operators.verdicts import (
    NOT_TRADE,
    filter_accepted,
    fail_on_rejects,
    filter_rejected,
    filter_trade_events,
)
from tapeline.scratch import materialize
from tapeline.sources import layouts
from tapeline.sources.tables import Table

# Sizes of the nested blocks of trade numbers, as powers of two. The last level covers the full range.
_BLOCK_BITS = (16, 32, 48, 63)


def split_frames(
    frames: DataFrame, trades_dir: str, rejects_dir: str, *, strict: bool = False
) -> tuple[Table, Table]:
    """Write decoded trades to one table, and rejected frames with their rejection reason to another.

    With ``strict``, an invalid frame fails the job before either table is written. Well-formed
    non-trade events go to the rejects table in either mode. The feed is read and decoded once, then
    materialized with one partition per ``reason``.
    """
    trades_table = Table(frames.sparkSession, trades_dir, layouts.SERVING)
    rejects_table = Table(frames.sparkSession, rejects_dir, layouts.REJECTED_FRAMES)
    rejected_frame = F.when(
        F.isnotnull("reason"), F.struct(*layouts.FRAMES.columns)
    ).alias("frame")
    decoded = decode_frames(frames).select(
        *layouts.TRADES.columns, rejected_frame, "reason"
    )
    staged = materialize(decoded, "frames", partition_by=["reason"])
    rejects = filter_rejected(staged).select("frame.*", "reason")
    if strict:
        fail_on_rejects(rejects.filter(F.col("reason") != NOT_TRADE))
    trades_table.replace(trades_table.by_folder(filter_accepted(staged)))
    rejects_table.replace(rejects)
    return trades_table, rejects_table


def find_trade_number_gaps(frames: DataFrame) -> DataFrame:
    """Find the gaps in each symbol's trade numbers, and when the number after each gap first arrived.

    Gaps are found hierarchically: within each block, then between the blocks of a larger block, and
    so on. However numerous or sparse the numbers are, no window partition exceeds 65,536 rows.
    """
    range_start = F.col("first")
    prev_end = F.col("previous")
    ranges = (
        filter_trade_events(decode_frames(frames))
        .filter(F.isnotnull("symbol") & (F.col("trade_number") >= 0))
        .groupBy("symbol", F.col("trade_number").alias("first"))
        .agg(F.min("received_at").alias("noticed_at"))
        .withColumn("last", range_start)
    )
    gap_candidates = []
    for bits in _BLOCK_BITS:
        with_block = ranges.withColumn("block", F.shiftright(range_start, bits))
        block_window = Window.partitionBy("symbol", "block").orderBy(range_start)
        gap_candidates.append(
            with_block.select(
                "symbol",
                F.lag("last").over(block_window).alias("previous"),
                range_start,
                "noticed_at",
            )
        )
        ranges = with_block.groupBy("symbol", "block").agg(
            F.min(range_start).alias("first"),
            F.max("last").alias("last"),
            F.min_by("noticed_at", range_start).alias("noticed_at"),
        )
    gaps = reduce(DataFrame.unionByName, gap_candidates).filter(
        range_start - prev_end > 1
    )
    return gaps.select(
        "symbol",
        (prev_end + 1).alias("first_missing"),
        (range_start - 1).alias("last_missing"),
        (range_start - prev_end - 1).alias("missing_count"),
        "noticed_at",
    )


def compute_latency_percentiles(frames: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of trade-to-receipt latency per collector and hour."""
    latencies = (
        filter_trade_events(decode_frames(frames))
        .filter(F.isnotnull("trade_ms"))
        .select(
            "collector_id",
            bucket_start("received_at", HOUR).alias("hour_start"),
            (epoch_ms(F.col("received_at")) - F.col("trade_ms")).alias("latency"),
        )
    )
    return latencies.groupBy("collector_id", "hour_start").agg(
        F.count("*").alias("frame_count"),
        F.max("latency").alias("max_ms"),
        *approx_quantiles("latency", p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
    )
