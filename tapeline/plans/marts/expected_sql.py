"""Reference DuckDB SQL for the expected results of the mart queries on a snapshot."""

from tapeline.operators.expected_sql import AS_OF, decimal_sql


def minute_mart(trades_sql: str, join: str = "JOIN") -> str:
    """Return SQL that builds the minute mart by joining the three coins' series."""
    return f"""
WITH series AS (
    SELECT symbol, minute, price, avg(price) OVER (PARTITION BY symbol ORDER BY minute ROWS 59 PRECEDING) AS ma
    FROM (SELECT symbol, date_trunc('minute', trade_time) AS minute, avg(price) AS price FROM ({trades_sql}) GROUP BY ALL)
)
SELECT btc.minute, btc.price AS btc_price, btc.ma AS btc_ma,
       coalesce(eth.price, 0) AS eth_price, coalesce(eth.ma, 0) AS eth_ma,
       coalesce(xrp.price, 0) AS xrp_price, coalesce(xrp.ma, 0) AS xrp_ma,
       btc_price - eth_price AS btc_eth_spread, btc_price - xrp_price AS btc_xrp_spread
FROM series btc
{join} series eth ON eth.minute = btc.minute AND eth.symbol = 'ETHUSDT'
{join} series xrp ON xrp.minute = btc.minute AND xrp.symbol = 'XRPUSDT'
WHERE btc.symbol = 'BTCUSDT'
ORDER BY btc.minute"""


def ten_second_mart(trades_sql: str, no_price: str = "NULL") -> str:
    """Return SQL that builds the stand dashboard's 24-hour mart from trades with string prices."""
    return f"""
WITH recent AS (
    SELECT symbol, {decimal_sql("price")} AS amount, trade_time,
           time_bucket(INTERVAL 10 SECOND, trade_time) + INTERVAL 3 HOUR AS minute
    FROM ({trades_sql}) WHERE trade_time >= {AS_OF} - INTERVAL 24 HOUR
), last_hour AS (
    SELECT symbol FROM recent WHERE trade_time >= {AS_OF} - INTERVAL 1 HOUR
), grid AS (
    SELECT minute, coalesce(COLUMNS('_price'), {no_price})
    FROM (PIVOT recent ON symbol IN ('BTCUSDT' AS btc_price, 'ETHUSDT' AS eth_price, 'XRPUSDT' AS xrp_price)
          USING avg(amount) GROUP BY minute)
)
SELECT minute, btc_price, avg(btc_price) OVER latest AS btc_ma, eth_price, avg(eth_price) OVER latest AS eth_ma,
       xrp_price, avg(xrp_price) OVER latest AS xrp_ma,
       btc_price - eth_price AS btc_eth_spread, btc_price - xrp_price AS btc_xrp_spread,
       (SELECT count(*) FROM last_hour WHERE symbol = 'BTCUSDT') AS btc_count,
       (SELECT count(*) FROM last_hour WHERE symbol = 'ETHUSDT') AS eth_count,
       (SELECT count(*) FROM last_hour WHERE symbol = 'XRPUSDT') AS xrp_count
FROM grid
WINDOW latest AS (ORDER BY minute ROWS 119 PRECEDING)
ORDER BY minute"""


def _latest_metrics_sql(mart_sql: str) -> str:
    return f"""
SELECT metric, minute, amount
FROM (SELECT minute, COLUMNS('_(price|ma|spread)$') FROM ({mart_sql}) ORDER BY minute DESC LIMIT 1)
UNPIVOT INCLUDE NULLS (amount FOR metric IN (COLUMNS(* EXCLUDE minute)))"""


DAY_MINUTE_MART = minute_mart(
    f"FROM crypto_trades WHERE trade_time >= {AS_OF} - INTERVAL 24 HOUR"
)

WEEK_MINUTE_MART = minute_mart(
    f"FROM crypto_trades WHERE trade_time >= {AS_OF} - INTERVAL 168 HOUR"
)

ZERO_FILLED_MINUTE_MART = minute_mart(
    f"FROM crypto_trades WHERE date_trunc('minute', trade_time) >= {AS_OF} + INTERVAL 30 SECOND - INTERVAL 24 HOUR",
    join="LEFT JOIN",
)

TEN_SECOND_MART = ten_second_mart("FROM stand_trades")

NAN_FILLED_TEN_SECOND_MART = ten_second_mart(
    "FROM stand_trades", no_price="'NaN'::DOUBLE"
)

PRICE_LINES = f"""
SELECT minute, upper(line[:3]) || 'USDT' AS symbol, line[5:] AS series, amount
FROM ({WEEK_MINUTE_MART}) UNPIVOT (amount FOR line IN (COLUMNS('_(price|ma)$')))"""

STAND_PRICE_LINES = f"""
SELECT minute, upper(line[:3]) || 'USDT' AS symbol, line[5:] AS series, amount, strftime(minute, '%H:%M') AS tick_label,
       min(minute) OVER () AS axis_start, max(minute) OVER () AS axis_end
FROM ({TEN_SECOND_MART}) UNPIVOT INCLUDE NULLS (amount FOR line IN (COLUMNS('_(price|ma)$')))"""

SPREAD_LINES = f"""
SELECT minute, pair, spread, strftime(minute, '%H:%M') AS tick_label,
       min(minute) OVER () AS axis_start, max(minute) OVER () AS axis_end
FROM ({TEN_SECOND_MART})
UNPIVOT INCLUDE NULLS (spread FOR pair IN (btc_eth_spread AS 'BTC-ETH', btc_xrp_spread AS 'BTC-XRP'))"""

MAIN_KPIS = f"""
SELECT *, if(isfinite(amount), if(suffix(metric, '_ma'), 'MA: ', '') || printf('%.2f', amount), NULL) AS display
FROM ({_latest_metrics_sql(DAY_MINUTE_MART)})"""

STAND_KPIS = f"SELECT *, '$' || format('{{:,.2f}}', amount) AS display FROM ({_latest_metrics_sql(TEN_SECOND_MART)})"

COUNT_BARS = f"""
SELECT coin AS cryptocurrency, count(symbol) AS record_count
FROM (VALUES ('BTC'), ('ETH'), ('XRP')) coins(coin)
LEFT JOIN stand_trades ON symbol = coin || 'USDT' AND trade_time >= {AS_OF} - INTERVAL 1 HOUR
GROUP BY coin"""

DEBUG_ROWS = f"""
SELECT row_number() OVER (ORDER BY minute) AS row_no, strftime(minute, '%Y-%m-%d %H:%M:%S') AS minute_text,
       * EXCLUDE minute, count(*) OVER () AS mart_rows,
       date_diff('second', min(minute) OVER (), max(minute) OVER ()) AS span_seconds
FROM ({TEN_SECOND_MART})
QUALIFY row_no = 1 OR row_no > mart_rows - 100"""

MART_PROFILE = f"""
SELECT count(*) AS mart_rows, min(minute) AS first_minute, max(minute) AS last_minute,
       date_diff('second', min(minute), max(minute)) AS span_seconds
FROM ({TEN_SECOND_MART})"""

REQUEST_PERIODS = """
WITH periods AS (
    SELECT request_id, requested_at, app_variant = 'stand' AS on_stand,
           if(on_stand,
              CASE period_label WHEN '1 HOUR' THEN 1 WHEN '12 HOUR' THEN 12 WHEN '24 HOUR' THEN 24 ELSE 6 END,
              CASE period_label WHEN '1 час' THEN 1 WHEN '1 неделя' THEN 168 ELSE 24 END) AS period_hours,
           requested_at - to_hours(period_hours) AS period_start
    FROM dashboard_requests
), trades AS (
    FROM (SELECT false AS on_stand, symbol, trade_time FROM crypto_trades
          UNION ALL SELECT true, symbol, trade_time FROM stand_trades)
    WHERE symbol IN ('BTCUSDT', 'ETHUSDT', 'XRPUSDT')
)
SELECT request_id, period_hours, period_start, count(trade_time) AS trade_count, max(trade_time) AS latest_trade_time
FROM periods
LEFT JOIN trades ON trades.on_stand = periods.on_stand AND trade_time BETWEEN period_start AND requested_at
GROUP BY ALL"""

MINUTE_MEAN_PRICES = """
SELECT symbol, date_trunc('minute', trade_time) AS minute, avg(price) AS avg_price, count(*) AS trade_count
FROM crypto_trades GROUP BY ALL"""

_STAND_PRICES = f"""
SELECT symbol, trade_time, time_bucket(INTERVAL 10 SECOND, trade_time) AS bucket_start, {decimal_sql("price")} AS amount
FROM stand_trades"""

WIDE_BUCKET_PRICES = f"""
PIVOT ({_STAND_PRICES}) ON symbol IN ('BTCUSDT' AS btc_price, 'ETHUSDT' AS eth_price, 'XRPUSDT' AS xrp_price)
USING avg(amount) GROUP BY bucket_start"""

TRADED_MINUTE_AVERAGES = f"""
SELECT symbol, minute, avg_price, avg(avg_price) OVER latest AS ma, (count(*) OVER latest)::INT AS minutes_used
FROM ({MINUTE_MEAN_PRICES})
WINDOW latest AS (PARTITION BY symbol ORDER BY minute ROWS 59 PRECEDING)"""

SHARED_GRID_AVERAGES = f"""
WITH prices AS (
    SELECT symbol, bucket_start, avg(amount) AS avg_price
    FROM ({_STAND_PRICES}) WHERE trade_time >= {AS_OF} - INTERVAL 24 HOUR GROUP BY ALL
), grid AS (
    SELECT unnest((SELECT list(DISTINCT symbol) FROM prices)) AS symbol, bucket_start
    FROM (SELECT DISTINCT bucket_start FROM prices)
)
SELECT symbol, bucket_start, avg_price,
       avg(avg_price) OVER (PARTITION BY symbol ORDER BY bucket_start ROWS 119 PRECEDING) AS ma
FROM grid LEFT JOIN prices USING (symbol, bucket_start)"""

DISPLAYED_TRADES = """
SELECT symbol, price, trade_time,
       strftime(timezone('Europe/Moscow', timezone('UTC', trade_time)), '%Y-%m-%d %H:%M:%S') AS moscow_time,
       moscow_time[12:16] AS clock_label,
       if(isfinite(price), printf('%.2f', price), NULL) AS price_text,
       if(isfinite(price), '$' || format('{:,.2f}', price), NULL) AS dollar_text
FROM crypto_trades"""

WEEK_SUMMARY = f"""
SELECT symbol, count(*) AS trade_count, avg(price) AS avg_price,
       min(trade_time) AS first_time, max(trade_time) AS last_time
FROM crypto_trades WHERE trade_time >= {AS_OF} - INTERVAL 168 HOUR GROUP BY ALL"""
