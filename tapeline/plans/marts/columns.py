"""Column definitions and pivot logic shared by both marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.markets import COINS, SPREAD_PAIRS

PRICE_COLUMNS = [f"{coin}_{metric}" for coin in COINS for metric in ("price", "ma")]
SPREAD_COLUMNS = [f"btc_{coin}_spread" for coin in SPREAD_PAIRS.values()]
METRIC_COLUMNS = PRICE_COLUMNS + SPREAD_COLUMNS
COUNT_COLUMNS = [f"{coin}_count" for coin in COINS]

METRICS_SCHEMA = ", ".join(
    ["minute timestamp_ntz", *(f"{name} double" for name in METRIC_COLUMNS)]
)


def pivot_by_coin(series: DataFrame) -> DataFrame:
    """Pivot (symbol, minute, avg_price, ma) rows to one row per minute, with nulls where a coin has no data."""
    pivot_aggs = [
        F.max(F.when(F.col("symbol") == symbol, F.col(source_col))).alias(
            f"{coin}_{metric}"
        )
        for coin, symbol in COINS.items()
        for metric, source_col in (("price", "avg_price"), ("ma", "ma"))
    ]
    return series.groupBy("minute").agg(*pivot_aggs)


def btc_spread(coin: str) -> Column:
    """Return the BTC price minus the coin's price, or null if either is null."""
    return F.col("btc_price") - F.col(f"{coin}_price")


def with_spreads(prices: DataFrame) -> DataFrame:
    """Add the dashboards' two spread columns, computed from the three coins' price columns."""
    return prices.withColumns(
        {
            name: btc_spread(coin)
            for name, coin in zip(SPREAD_COLUMNS, SPREAD_PAIRS.values())
        }
    )
