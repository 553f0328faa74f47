"""Gap-filled series on a dense time grid, including buckets in which a symbol had no trades."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.times import (
    MINUTE,
    bucket_start,
    floor_divide,
    timestamp_literal,
    seconds_between,
    utc_date,
)
from tapeline.operators.bars import last_trade
from tapeline.operators.ordered import prefix_sum, with_prefix_aggregates
from tapeline.operators.rows import repartition_by_keys, with_summary
from tapeline.scratch import materialize


def compute_grid_moving_average(prices: DataFrame, window_size: int) -> DataFrame:
    """Return every symbol's ``avg_price`` and ``ma`` for each bucket in which any symbol has a row.

    The grid is indexed and split into pages of ``window_size`` buckets. The mean changes only when a price enters
    the window or, one page later, leaves it. Only these deltas are shuffled and sorted; the dense grid is built
    last, by forward-filling each mean to the next delta. No group is larger than one page of one symbol.
    """
    prices = materialize(
        prices.select("symbol", "bucket_start", "avg_price"), "bucket-prices"
    )
    pages = materialize(_build_grid_pages(prices, window_size), "grid")
    means = _with_window_means(_compute_window_deltas(prices, pages), window_size)
    exploded_buckets = F.posexplode(
        F.slice("buckets", F.col("place") + 1, "places")
    ).alias("age", "bucket_start")
    dense_grid = means.join(pages, "page").select(
        "symbol", "entering", "ma", exploded_buckets
    )
    return dense_grid.select(
        "symbol",
        "bucket_start",
        F.when(F.col("age") == 0, F.col("entering")).alias("avg_price"),
        "ma",
    )


def forward_fill_closes(trades: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Forward-fill each symbol's close for every minute in ``[start, end)`` and report its staleness.

    All earlier history is aggregated map-side into one bucket per symbol, so a symbol has at most
    one more row than the grid has minutes.
    """
    step = timedelta(seconds=MINUTE)
    clamped_minute = F.greatest(
        bucket_start("trade_time", MINUTE), timestamp_literal(start)
    )
    closes = (
        trades.filter(F.col("trade_time") < timestamp_literal(end))
        .withColumn("slot", clamped_minute)
        .groupBy("slot", "symbol")
        .agg(last_trade().alias("close"))
        .withColumn("traded_minute", bucket_start("close.trade_time", MINUTE))
        .withColumn(
            "next_slot",
            F.lead("slot").over(Window.partitionBy("symbol").orderBy("slot")),
        )
    )
    minutes = F.sequence(
        "slot", F.coalesce("next_slot", timestamp_literal(end)) - step, F.lit(step)
    )
    return closes.withColumn("minute", F.explode(minutes)).select(
        "symbol",
        "minute",
        F.col("close.price").alias("close_price"),
        (seconds_between(F.col("traded_minute"), F.col("minute")) / MINUTE)
        .cast("long")
        .alias("stale_minutes"),
    )


def _build_grid_pages(prices: DataFrame, page_size: int) -> DataFrame:
    """Return one row per zero-based ``page``, with its sorted ``buckets``."""
    buckets = prices.select("bucket_start").distinct()
    indexed = with_prefix_aggregates(
        buckets,
        [],
        "bucket_start",
        utc_date("bucket_start"),
        number=prefix_sum(F.lit(1)),
    )
    by_page = indexed.groupBy(floor_divide(F.col("number"), page_size).alias("page"))
    return by_page.agg(F.sort_array(F.collect_list("bucket_start")).alias("buckets"))


def _compute_window_deltas(prices: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the ``entering`` and ``leaving`` prices per symbol, page and offset (``place``). Offset 0 always has a row."""
    grid = pages.select("page", F.posexplode("buckets").alias("place", "bucket_start"))
    page = F.col("page")
    price = F.col("avg_price")
    null_price = F.lit(None).cast("double")
    entry_event = F.struct(
        page.alias("page"), price.alias("entering"), null_price.alias("leaving")
    )
    exit_event = F.struct(
        (page + 1).alias("page"), null_price.alias("entering"), price.alias("leaving")
    )
    indexed_prices = prices.filter(price.isNotNull()).join(grid, "bucket_start")
    events = indexed_prices.select(
        "symbol", "place", F.inline(F.array(entry_event, exit_event))
    )

    symbols = with_summary(
        prices.select("symbol").distinct(), pages.agg(F.max("page").alias("last_page"))
    )
    page_starts = symbols.select(
        "symbol", F.explode(F.sequence(F.lit(0), "last_page")).alias("page")
    )
    deltas = repartition_by_keys(
        events.unionByName(page_starts.withColumn("place", F.lit(0)), True),
        "symbol",
        "page",
    )
    by_offset = deltas.groupBy("symbol", "page", "place")
    return by_offset.agg(
        F.max("entering").alias("entering"), F.max("leaving").alias("leaving")
    )


def _with_window_means(deltas: DataFrame, window_size: int) -> DataFrame:
    """Add the moving average (``ma``) and the number of buckets it applies to (``places``).

    The window consists of the prices that entered in this page and those yet to leave, so no subtraction is needed.
    """
    page_window = Window.partitionBy("symbol", "page")
    running_window = page_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, 0
    )
    following_window = page_window.orderBy(F.desc("place")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    total = F.zeroifnull(F.sum("entering").over(running_window)) + F.zeroifnull(
        F.sum("leaving").over(following_window)
    )
    count = F.count("entering").over(running_window) + F.count("leaving").over(
        following_window
    )
    next_offset = F.lead("place", 1, window_size).over(page_window.orderBy("place"))
    return deltas.withColumns(
        {"ma": F.try_divide(total, count), "places": next_offset - F.col("place")}
    )
