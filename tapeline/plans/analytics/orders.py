"""Market orders reconstructed from the feed's fills, because the stored trades lack the buy/sell flag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.times import HOUR, bucket_start
from tapeline.operators.decode import decode_frames
from tapeline.operators.filters import filter_valid_trades
from tapeline.operators.verdicts import filter_accepted
from tapeline.scratch import materialize
from tapeline.session import get_shuffle_partitions

_ORDER_KEYS = ["trade_time", "symbol", "taker_sells"]


def aggregate_market_orders(frames: DataFrame) -> DataFrame:
    """Deduplicate redelivered fills and aggregate them into one order per symbol, millisecond and side."""
    fills = filter_valid_trades(filter_accepted(decode_frames(frames))).select(
        *_ORDER_KEYS, "trade_number", "price", "quantity"
    )
    # Materialize the fills so that measuring partition sizes doesn't decode the feed a second time.
    fills = materialize(fills.dropna(subset=["taker_sells", "trade_number"]), "fills")
    is_skewed = _is_in_skewed_partition(fills)
    return _aggregate_unskewed_orders(fills.filter(~is_skewed)).unionByName(
        _aggregate_skewed_orders(fills.filter(is_skewed))
    )


def _is_in_skewed_partition(fills: DataFrame) -> Column:
    """Flag fills that a shuffle by order key would put in a partition more than twice the average size."""
    num_partitions = get_shuffle_partitions(fills.sparkSession)
    partition_id = F.pmod(F.hash(*_ORDER_KEYS), F.lit(num_partitions))
    partition_sizes = dict(fills.groupBy(partition_id).count().collect())
    avg_size = sum(partition_sizes.values()) / num_partitions
    return partition_id.isin(
        [index for index, size in partition_sizes.items() if size > 2 * avg_size]
    )


def _aggregate_unskewed_orders(fills: DataFrame) -> DataFrame:
    """Aggregate fills into orders with a single shuffle.

    The window functions share one sort, which uses less memory than multiple aggregations in one stage.
    """
    order_window = Window.partitionBy(_ORDER_KEYS)
    dedup_window = order_window.orderBy("trade_number", "price", "quantity")
    ranked = fills.withColumns(
        {
            "position": F.row_number().over(dedup_window),
            "rank": F.rank().over(dedup_window),
        }
    )
    # Duplicate fills share a rank, so only the first has a row number equal to its rank.
    totals = ranked.filter(F.col("position") == F.col("rank")).select(
        *_ORDER_KEYS,
        "position",
        F.count("*").over(order_window).alias("fills"),
        F.sum("quantity").over(order_window).alias("quantity"),
        (F.min("price").over(order_window) < F.max("price").over(order_window)).alias(
            "is_sweep"
        ),
    )
    return totals.filter(F.col("position") == 1).drop("position")


def _aggregate_skewed_orders(fills: DataFrame) -> DataFrame:
    """The same orders from two shuffles, which spread a huge order or a much repeated fill over many tasks."""
    return (
        fills.distinct()
        .groupBy(_ORDER_KEYS)
        .agg(
            F.count("*").alias("fills"),
            F.sum("quantity").alias("quantity"),
            (F.min("price") < F.max("price")).alias("is_sweep"),
        )
    )


def compute_hourly_order_flow(frames: DataFrame) -> DataFrame:
    """Compute order, fill and multi-price sweep counts and volume metrics per symbol, hour and side."""
    side = F.when(F.col("taker_sells"), "sell").otherwise("buy").alias("side")
    orders = aggregate_market_orders(frames).withColumn(
        "hour_start", bucket_start("trade_time", HOUR)
    )
    flow_by_side = orders.groupBy("symbol", "hour_start", side).agg(
        F.count("*").alias("order_count"),
        F.sum("fills").alias("fill_count"),
        F.count_if("is_sweep").alias("sweep_orders"),
        F.sum("quantity").alias("volume"),
        F.max("quantity").alias("largest_order"),
    )
    total_volume = F.sum("volume").over(Window.partitionBy("symbol", "hour_start"))
    return flow_by_side.withColumn("volume_share", F.col("volume") / total_volume)
