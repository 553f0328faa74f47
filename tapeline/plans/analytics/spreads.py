"""Spread analytics beyond the dashboard: trade-level spreads, pairwise statistics, cross rates and alerts."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeline.functions.symbols import is_usdt_market
from tapeline.functions.times import MINUTE
from tapeline.markets import BTC, COINS, SPREAD_PAIRS
from tapeline.operators.asof import with_latest_tick
from tapeline.operators.averages import week_bucket
from tapeline.operators.bars import minute_closes, symbol_value_in_bucket
from tapeline.operators.filters import filter_dashboard_symbols, filter_valid_trades
from tapeline.operators.ordered import with_row_lookback
from tapeline.operators.pair_kernels import spread_summary
from tapeline.operators.pairs import summarise_pairs_by_day
from tapeline.scratch import materialize

CROSS_QUOTES = ("BTC", "ETH")

BAND_ROWS = 60
BAND_MIN_ROWS = 5
BAND_DEVIATIONS = 2


def spread_at_each_trade(trades: DataFrame, max_age_seconds: int = MINUTE) -> DataFrame:
    """As-of join each trade in the other USDT markets to the latest BTC price and compute the spread.

    The BTC columns and the spread are null if that price is older than ``max_age_seconds``.
    """
    valid_trades = filter_valid_trades(trades)
    btc_ticks = (
        valid_trades.filter(F.col("symbol") == BTC)
        .groupBy(F.col("trade_time").alias("btc_time"))
        .agg(F.max("price").alias("btc_price"))
    )
    non_btc_trades = valid_trades.filter(
        (F.col("symbol") != BTC) & is_usdt_market(F.col("symbol"))
    )
    return with_latest_tick(
        non_btc_trades, "trade_time", btc_ticks, "btc_time", max_age_seconds
    ).select(
        "symbol",
        "trade_time",
        "price",
        "btc_time",
        "btc_price",
        (F.col("btc_price") - F.col("price")).alias("spread"),
    )


def daily_pair_spreads(trades: DataFrame) -> DataFrame:
    """Compute daily spread statistics for each pair of USDT markets over the minutes in which both traded."""
    closes = minute_closes(
        filter_valid_trades(trades).filter(is_usdt_market(F.col("symbol")))
    )
    metric_cols = ["avg_spread", "min_spread", "max_spread", "last_spread"]
    return summarise_pairs_by_day(
        materialize(closes, "closes"), "close_price", spread_summary, metric_cols
    )


def cross_rates(trades: DataFrame) -> DataFrame:
    """Compare each BTC- or ETH-quoted market's minute close with the cross rate implied by its two USDT legs."""
    quote = F.col("quote")
    close = F.col("close_price")
    quotes = (
        F.when(F.col("symbol").endswith(name), name) for name in ("USDT", *CROSS_QUOTES)
    )
    markets = (
        minute_closes(filter_valid_trades(trades))
        .withColumn("quote", F.coalesce(*quotes))
        .withColumn("base", F.left("symbol", F.length("symbol") - F.length(quote)))
        .filter(F.col("base") != "")
    )
    quote_legs = (
        F.when(quote == name, symbol_value_in_bucket(close, "minute", f"{name}USDT"))
        for name in CROSS_QUOTES
    )
    base_leg = F.max(F.when(quote == "USDT", close)).over(
        Window.partitionBy("minute", "base")
    )
    implied_rates = markets.withColumn("quote_leg", F.coalesce(*quote_legs)).withColumn(
        "implied_price", base_leg / F.col("quote_leg")
    )
    return implied_rates.filter(F.isnotnull("implied_price")).select(
        "symbol",
        "minute",
        close.alias("direct_price"),
        "implied_price",
        F.try_divide(close, "implied_price").alias("price_ratio"),
    )


def band_alerts(trades: DataFrame) -> DataFrame:
    """Return the minutes in which a dashboard spread's absolute z-score against its previous 60 values exceeds 2."""
    pair_labels = (
        F.when(F.col("symbol") == COINS[coin], pair)
        for pair, coin in SPREAD_PAIRS.items()
    )
    spread = symbol_value_in_bucket("close_price", "minute") - F.col("close_price")
    spreads = (
        minute_closes(filter_dashboard_symbols(filter_valid_trades(trades)))
        .select(
            F.coalesce(*pair_labels).alias("pair"), "minute", spread.alias("spread")
        )
        .filter(F.isnotnull("pair") & F.isnotnull("spread"))
    )

    def compute_band(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rowsBetween(-BAND_ROWS, -1)
        has_variance = F.min("spread").over(lookback_window) < F.max("spread").over(
            lookback_window
        )
        return {
            "band_mean": F.avg("spread").over(lookback_window),
            "band_stddev": F.stddev_samp("spread").over(lookback_window),
            "has_band": has_variance
            & (F.count("*").over(lookback_window) >= BAND_MIN_ROWS),
        }

    scored = with_row_lookback(
        spreads, ["pair"], "minute", week_bucket("minute"), BAND_ROWS, compute_band
    ).withColumn(
        "z_score", F.try_divide(F.col("spread") - F.col("band_mean"), "band_stddev")
    )
    return scored.filter(F.col("has_band") & (F.abs("z_score") > BAND_DEVIATIONS)).drop(
        "has_band"
    )
