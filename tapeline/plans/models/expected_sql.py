"""Reference DuckDB SQL for the least-squares fits, forecast baselines and hourly regime features on a snapshot."""

from tapeline.operators.expected_sql import (
    IS_USDT_MARKET,
    MINUTE_CLOSES,
    MINUTE_RETURNS,
    VALID_TRADES,
)

HEDGE_RATIOS = f"""
WITH moves AS ({MINUTE_RETURNS})
SELECT symbol, count(*) AS sample_count, regr_slope(y, x) AS beta, regr_intercept(y, x) AS alpha,
       if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM (SELECT symbol, minute, log_return AS y FROM moves WHERE symbol != 'BTCUSDT')
JOIN (SELECT minute, log_return AS x FROM moves WHERE symbol = 'BTCUSDT') USING (minute)
GROUP BY symbol HAVING count(*) >= 20 AND min(x) < max(x)"""

MEAN_REVERSION = f"""
WITH closes AS (FROM ({MINUTE_CLOSES}) WHERE {IS_USDT_MARKET}), gaps AS (
    SELECT other.symbol, minute, ln(other.close_price / btc.close_price) AS gap
    FROM closes other JOIN closes btc USING (minute) WHERE btc.symbol = 'BTCUSDT' AND other.symbol != 'BTCUSDT'
)
SELECT later.symbol, count(*) AS sample_count, regr_slope(later.gap, earlier.gap) AS persistence,
       if(persistence > 0 AND persistence < 1, ln(0.5) / ln(persistence), NULL) AS half_life_minutes
FROM gaps later JOIN gaps earlier ON later.symbol = earlier.symbol AND later.minute = earlier.minute + INTERVAL 1 MINUTE
GROUP BY later.symbol HAVING count(*) >= 20 AND min(earlier.gap) < max(earlier.gap)"""

PRICE_BASELINE = f"""
WITH closes AS ({MINUTE_CLOSES}), cases AS (
    SELECT own.symbol, own.minute, own.close_price, following.close_price AS next_close, coalesce(log_return, 0) AS x
    FROM closes own
    JOIN closes following ON following.symbol = own.symbol AND following.minute = own.minute + INTERVAL 1 MINUTE
    LEFT JOIN ({MINUTE_RETURNS}) btc ON btc.symbol = 'BTCUSDT' AND btc.minute = own.minute
)
SELECT * EXCLUDE x, close_price * exp(x * (
    SELECT coalesce(sum(x * ln(next_close / close_price)) / nullif(sum(x * x), 0), 0)
    FROM cases WHERE minute + INTERVAL 1 MINUTE < '2025-01-02'
)) AS predicted_close
FROM cases WHERE minute >= '2025-01-02'"""

LOAD_BASELINE = """
WITH recent AS (FROM crypto_trades WHERE trade_time >= '2024-12-24' AND trade_time < '2025-01-03')
SELECT grid.symbol, TIMESTAMP '2025-01-02' + to_hours(clock) AS hour_start,
       count(*) FILTER (trade_time >= '2025-01-02') AS actual_count,
       count(*) FILTER (trade_time < '2025-01-02') / 9 AS predicted_count
FROM (SELECT DISTINCT symbol, unnest(range(24)) AS clock FROM recent WHERE trade_time < '2025-01-02') grid
LEFT JOIN recent ON recent.symbol = grid.symbol AND hour(trade_time) = clock
GROUP BY ALL"""

TRADED_HOURS = f"""
SELECT symbol, date_trunc('hour', trade_time) AS hour_start,
       count(*) / avg(count(*)) OVER (PARTITION BY symbol) AS activity, max(price) / min(price) AS range_ratio
FROM ({VALID_TRADES}) GROUP BY symbol, hour_start"""
