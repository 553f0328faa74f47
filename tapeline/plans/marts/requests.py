"""Time ranges and trade statistics for dashboard requests."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.times import MINUTE, bucket_start
from tapeline.markets import (
    MAIN_FALLBACK_HOURS,
    MAIN_PERIODS,
    STAND_FALLBACK_HOURS,
    STAND_PERIODS,
)
from tapeline.operators.filters import filter_dashboard_symbols
from tapeline.operators.lanes import MIN_ROWS_PER_SALT, AdaptiveSalter
from tapeline.operators.ordered import prefix_max, prefix_sum, with_prefix_aggregates
from tapeline.scratch import materialize

# Each time block has one row per distinct timestamp: at most 600,000 at millisecond precision.
_BLOCK_SECONDS = 10 * MINUTE


def period_hours(on_stand: Column, label: Column) -> Column:
    """Map a period label to its length in hours for the given dashboard. Labels must match exactly."""

    def lookup_hours(periods: dict[str, int], fallback: int) -> Column:
        return F.coalesce(
            *(F.when(label == name, hours) for name, hours in periods.items()),
            F.lit(fallback)
        )

    return F.when(
        on_stand, lookup_hours(STAND_PERIODS, STAND_FALLBACK_HOURS)
    ).otherwise(lookup_hours(MAIN_PERIODS, MAIN_FALLBACK_HOURS))


def compute_request_period_stats(
    requests: DataFrame,
    main_trades: DataFrame,
    stand_trades: DataFrame,
    min_lane_rows: int = MIN_ROWS_PER_SALT,
) -> DataFrame:
    """Return each request's period with the trade count and latest trade time across the three coins.

    Both period boundaries are inclusive. Periods overlap heavily, so this avoids a range join of
    requests to trades: each count is the difference between the cumulative counts at the boundaries.
    """
    periods = (
        requests.withColumn("on_stand", F.col("app_variant") == "stand")
        .withColumn(
            "period_hours", period_hours(F.col("on_stand"), F.col("period_label"))
        )
        .withColumn(
            "period_start",
            F.col("requested_at") - F.make_dt_interval(hours=F.col("period_hours")),
        )
    )
    exclusive_end = F.col("requested_at") + timedelta(microseconds=1)
    request_bounds = periods.withColumn(
        "moment", F.explode(F.array("period_start", exclusive_end))
    )
    boundaries = materialize(
        request_bounds.groupBy("on_stand", "moment").count(), "period-ends"
    )
    salter = AdaptiveSalter(boundaries, ["on_stand", "moment"], min_lane_rows)
    prior_stats = _compute_prior_trade_stats(
        boundaries, aggregate_trade_events(boundaries, main_trades, stand_trades)
    )
    latest_time = F.max("latest_before")
    return (
        salter.join(salter.deal(request_bounds, by="request_id"), prior_stats, "left")
        .groupBy("request_id", "period_hours", "period_start")
        .agg(
            (F.max("trades_before") - F.min("trades_before")).alias("trade_count"),
            F.when(latest_time >= F.col("period_start"), latest_time).alias(
                "latest_trade_time"
            ),
        )
    )


def aggregate_trade_events(
    boundaries: DataFrame, main_trades: DataFrame, stand_trades: DataFrame
) -> DataFrame:
    """Count the dashboard coins' trades, keeping per-timestamp detail only in time blocks that contain a boundary.

    Every other block is pre-aggregated before the shuffle and becomes one event at its last trade's timestamp.
    """
    block = bucket_start("moment", _BLOCK_SECONDS).alias("block")
    boundary_blocks = materialize(
        boundaries.select("on_stand", block, F.lit(True).alias("is_open")).distinct(),
        "open-blocks",
    )
    main_times, stand_times = (
        filter_dashboard_symbols(trades).select(
            F.lit(on_stand).alias("on_stand"), F.col("trade_time").alias("moment")
        )
        for on_stand, trades in ((False, main_trades), (True, stand_trades))
    )
    trade_times = (
        main_times.union(stand_times)
        .select("*", block)
        .join(boundary_blocks, ["on_stand", "block"], "left")
    )
    event_key = F.when(F.col("is_open"), F.col("moment")).otherwise(F.col("block"))
    grouped = trade_times.groupBy("on_stand", event_key.alias("event"))
    return grouped.agg(
        F.max("moment").alias("moment"), F.count("*").alias("trades")
    ).drop("event")


def _compute_prior_trade_stats(boundaries: DataFrame, events: DataFrame) -> DataFrame:
    """Return the count and latest timestamp of the trades strictly before each boundary."""
    timeline = events.unionByName(
        boundaries.select("on_stand", "moment"), allowMissingColumns=True
    )
    cumulative = with_prefix_aggregates(
        timeline,
        ["on_stand"],
        ["moment", "trades"],
        bucket_start("moment", _BLOCK_SECONDS),
        trades_before=prefix_sum("trades"),
        latest_before=prefix_max(F.when(F.isnotnull("trades"), F.col("moment"))),
    )
    return cumulative.filter(F.isnull("trades")).select(
        "on_stand", "moment", "trades_before", "latest_before"
    )
