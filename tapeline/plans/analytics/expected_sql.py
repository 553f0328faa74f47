"""DuckDB reference SQL that computes the expected analytics results from a snapshot's tables."""

from tapeline.operators.expected_sql import (
    AS_OF,
    FEED_TRADES,
    IS_USDT_MARKET,
    MINUTE_CLOSES,
    MINUTE_RETURNS,
    VALID_TRADES,
)

_MINUTE_MEANS = f"""
SELECT symbol, minute, avg(price) AS avg_price, sum(price * quantity) AS turnover, sum(quantity) AS volume
FROM ({VALID_TRADES}) GROUP BY ALL"""

CANDLES = f"""
SELECT width_seconds, symbol, time_bucket(to_seconds(width_seconds), trade_time) AS bucket_start,
       first(price ORDER BY trade_time, price) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_time, price) AS close_price, sum(quantity) AS volume,
       sum(price * quantity) / sum(quantity) AS vwap, count(*) AS trade_count
FROM (SELECT *, unnest([60, 3600, 86400]) AS width_seconds FROM ({VALID_TRADES}))
GROUP BY ALL"""

FILLED_GRID = f"""
WITH closes AS ({MINUTE_CLOSES}), grid AS (
    SELECT symbol, unnest(range({AS_OF} - INTERVAL 24 HOUR, {AS_OF}, INTERVAL 1 MINUTE)) AS minute
    FROM (SELECT DISTINCT symbol FROM closes)
)
SELECT grid.symbol, grid.minute, close_price, date_diff('minute', closes.minute, grid.minute) AS stale_minutes
FROM grid ASOF JOIN closes ON grid.symbol = closes.symbol AND grid.minute >= closes.minute"""

TOP_MOVERS = f"""
SELECT moscow_date, (row_number() OVER by_move)::INT AS place, symbol, open_price, close_price,
       close_price / open_price AS price_ratio, trade_count
FROM (SELECT symbol, (trade_time + INTERVAL 3 HOUR)::DATE AS moscow_date, count(*) AS trade_count,
             first(price ORDER BY trade_time, price) AS open_price,
             last(price ORDER BY trade_time, price) AS close_price
      FROM ({VALID_TRADES}) GROUP BY ALL)
WINDOW by_move AS (
    PARTITION BY moscow_date ORDER BY greatest(open_price, close_price) / least(open_price, close_price) DESC, symbol
)
QUALIFY place <= 10"""

CLIPPED_HOURLY_MEANS = f"""
WITH RECURSIVE remaining AS (
    SELECT symbol, date_trunc('hour', trade_time) AS hour_start, price, 0 AS pass FROM ({VALID_TRADES})
    UNION ALL
    SELECT symbol, hour_start, price, pass + 1 FROM remaining WHERE pass < 10
    WINDOW peers AS (PARTITION BY symbol, hour_start)
    QUALIFY abs(price - avg(price) OVER peers)
        <= 3 * coalesce(stddev_samp(price) OVER peers, 0) + 1e-9 * avg(price) OVER peers
)
SELECT symbol, hour_start, max(trades) AS trade_count, arg_min(mean, pass) AS plain_mean,
       min(trades) AS kept_count, arg_max(mean, pass) AS clipped_mean, (count(DISTINCT trades) - 1)::INT AS rounds
FROM (SELECT symbol, hour_start, pass, count(*) AS trades, avg(price) AS mean FROM remaining GROUP BY ALL)
GROUP BY ALL"""

CLOCK_HOUR_AVERAGES = f"""
SELECT symbol, minute, avg_price, avg(avg_price) OVER past_hour AS ma,
       sum(turnover) OVER past_hour / sum(volume) OVER past_hour AS vwap, (count(*) OVER past_hour)::INT AS minutes_used
FROM ({_MINUTE_MEANS})
WINDOW past_hour AS (PARTITION BY symbol ORDER BY minute RANGE INTERVAL 59 MINUTE PRECEDING)"""

EXPONENTIAL_AVERAGES = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT symbol, minute, avg_price, row_number() OVER (PARTITION BY symbol ORDER BY minute) AS step
    FROM ({_MINUTE_MEANS})
), averaged AS (
    SELECT *, avg_price AS ema FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.*, 2 / 61 * steps.avg_price + 59 / 61 * ema
    FROM averaged JOIN steps ON steps.symbol = averaged.symbol AND steps.step = averaged.step + 1
)
SELECT symbol, minute, avg_price, ema FROM averaged"""

CROSSOVERS = f"""
SELECT symbol, minute, side, avg_price, ma
FROM (SELECT *, avg(avg_price) OVER (PARTITION BY symbol ORDER BY minute ROWS 59 PRECEDING) AS ma,
             CASE WHEN avg_price > 1.001 * ma THEN 'above' WHEN avg_price < 0.999 * ma THEN 'below' END AS side
      FROM ({_MINUTE_MEANS}))
WHERE side IS NOT NULL
QUALIFY side != lag(side) OVER (PARTITION BY symbol ORDER BY minute)"""

DAILY_VOLATILITY = f"""
SELECT symbol, minute::DATE AS trade_date, count(*) AS return_count, sqrt(sum(log_return ** 2)) AS volatility,
       max(abs(log_return)) AS largest_move
FROM ({MINUTE_RETURNS}) GROUP BY ALL"""

MAX_DRAWDOWNS = f"""
WITH trades AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY trade_time) AS peak
    FROM ({VALID_TRADES}) WHERE year(trade_time) >= 2000
), troughs AS (
    FROM trades QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price / peak, trade_time, price) = 1
)
SELECT troughs.symbol, min(trades.trade_time) AS peak_time, troughs.peak AS peak_price,
       troughs.trade_time AS trough_time, troughs.price AS trough_price, 1 - troughs.price / troughs.peak AS drawdown
FROM troughs JOIN trades ON trades.symbol = troughs.symbol AND trades.price = troughs.peak
GROUP BY ALL"""

SPREAD_AT_EACH_TRADE = f"""
WITH btc AS (
    SELECT trade_time AS tick_time, max(price) AS tick_price FROM ({VALID_TRADES}) WHERE symbol = 'BTCUSDT' GROUP BY ALL
)
SELECT symbol, trade_time, price, if(tick_time >= trade_time - INTERVAL 60 SECOND, tick_time, NULL) AS btc_time,
       if(btc_time IS NULL, NULL, tick_price) AS btc_price, btc_price - price AS spread
FROM ({VALID_TRADES}) ASOF LEFT JOIN btc ON trade_time >= tick_time
WHERE symbol != 'BTCUSDT' AND {IS_USDT_MARKET}"""

DAILY_PAIR_SPREADS = f"""
WITH closes AS (FROM ({MINUTE_CLOSES}) WHERE {IS_USDT_MARKET})
SELECT symbol_a, symbol_b, minute::DATE AS trade_date, count(*) AS minute_count, avg(spread) AS avg_spread,
       min(spread) AS min_spread, max(spread) AS max_spread, arg_max(spread, minute) AS last_spread
FROM (SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, a.minute, a.close_price - b.close_price AS spread
      FROM closes a JOIN closes b ON a.minute = b.minute AND a.symbol < b.symbol)
GROUP BY ALL"""

CROSS_RATES = f"""
WITH closes AS ({MINUTE_CLOSES})
SELECT direct.symbol, direct.minute, direct.close_price AS direct_price,
       base.close_price / quote.close_price AS implied_price, direct_price / implied_price AS price_ratio
FROM closes direct
JOIN closes base ON base.minute = direct.minute AND base.symbol = left(direct.symbol, -3) || 'USDT'
JOIN closes quote ON quote.minute = direct.minute AND quote.symbol = right(direct.symbol, 3) || 'USDT'
WHERE length(direct.symbol) > 3 AND right(direct.symbol, 3) IN ('BTC', 'ETH')"""

BAND_ALERTS = f"""
WITH closes AS ({MINUTE_CLOSES}), spreads AS (
    SELECT 'BTC-' || other.symbol[:3] AS pair, minute, btc.close_price - other.close_price AS spread
    FROM closes btc JOIN closes other USING (minute)
    WHERE btc.symbol = 'BTCUSDT' AND other.symbol IN ('ETHUSDT', 'XRPUSDT')
)
SELECT *, avg(spread) OVER history AS band_mean, stddev_samp(spread) OVER history AS band_stddev,
       (spread - band_mean) / band_stddev AS z_score
FROM spreads
WINDOW history AS (PARTITION BY pair ORDER BY minute ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER history >= 5 AND min(spread) OVER history < max(spread) OVER history AND abs(z_score) > 2"""

RETURN_CORRELATIONS = f"""
WITH moves AS ({MINUTE_RETURNS})
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS minute_count,
       if(min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return),
          corr(a.log_return, b.log_return), NULL) AS correlation
FROM moves a JOIN moves b ON a.minute = b.minute AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 20"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS partner
    FROM ({RETURN_CORRELATIONS}) WHERE correlation >= 0.65
), reach AS (
    SELECT symbol, symbol AS reached FROM ({VALID_TRADES})
    UNION
    SELECT reach.symbol, partner FROM reach JOIN links ON links.symbol = reached
)
SELECT symbol, min(reached) AS cluster_symbol, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS link_count
FROM reach GROUP BY symbol"""

ROUND_TRIPS = f"""
WITH averaged AS (
    SELECT *, avg(price) OVER (PARTITION BY symbol ORDER BY minute ROWS 59 PRECEDING) AS ma
    FROM (SELECT symbol, minute, avg(price) AS price FROM ({VALID_TRADES}) GROUP BY ALL)
), positions AS (
    SELECT *, coalesce(last_value(CASE WHEN price > 1.001 * ma THEN true WHEN price < 0.999 * ma THEN false END
                                  IGNORE NULLS) OVER earlier, false) AS holds
    FROM averaged
    WINDOW earlier AS (PARTITION BY symbol ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), orders AS (
    FROM positions QUALIFY holds != lag(holds, 1, false) OVER (PARTITION BY symbol ORDER BY minute)
), trips AS (
    SELECT symbol, minute AS entry_minute, price AS entry_price, lead(minute) OVER in_turn AS exit_minute,
           lead(price) OVER in_turn AS exit_price, exit_price / entry_price * 0.999 * 0.999 AS growth
    FROM orders WINDOW in_turn AS (PARTITION BY symbol ORDER BY minute) QUALIFY holds
)
SELECT *, if(growth IS NOT NULL, product(growth) OVER (PARTITION BY symbol ORDER BY entry_minute), NULL) AS equity
FROM trips"""

ORDER_FLOW = f"""
WITH fills AS (
    SELECT DISTINCT symbol, trade_time, taker_sells, trade_number, price, quantity FROM ({FEED_TRADES})
    WHERE taker_sells IS NOT NULL AND trade_number IS NOT NULL AND price > 0 AND quantity > 0
), orders AS (
    SELECT symbol, trade_time, taker_sells, count(*) AS fills, count(DISTINCT price) AS prices, sum(quantity) AS size
    FROM fills GROUP BY ALL
), sides AS (
    SELECT symbol, date_trunc('hour', trade_time) AS hour_start, if(taker_sells, 'sell', 'buy') AS side,
           count(*) AS order_count, sum(fills)::BIGINT AS fill_count, count(*) FILTER (prices > 1) AS sweep_orders,
           sum(size) AS volume, max(size) AS largest_order
    FROM orders GROUP BY ALL
)
SELECT *, volume / sum(volume) OVER (PARTITION BY symbol, hour_start) AS volume_share FROM sides"""

VALUE_AT_RISK = f"""
WITH closes AS ({MINUTE_CLOSES}), losses AS (
    SELECT later.symbol, later.minute::DATE AS trade_date, 1 - later.close_price / earlier.close_price AS loss
    FROM closes later
    JOIN closes earlier ON later.symbol = earlier.symbol AND later.minute = earlier.minute + INTERVAL 1 MINUTE
), history AS (
    SELECT days.*, loss, count(*) OVER (PARTITION BY days) AS history_count,
           row_number() OVER (PARTITION BY days ORDER BY loss) AS position
    FROM (SELECT DISTINCT symbol, trade_date FROM losses) days
    JOIN losses ON days.symbol = losses.symbol AND days.trade_date - losses.trade_date BETWEEN 1 AND 7
), limits AS (
    SELECT symbol, trade_date, history_count, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
    FROM history WHERE history_count >= 20 AND 100 * position >= 95 * history_count GROUP BY ALL
)
SELECT limits.*, count(*) AS minute_count, count(*) FILTER (loss > value_at_risk) AS breach_count
FROM limits JOIN losses USING (symbol, trade_date) GROUP BY ALL"""
