"""Reference DuckDB SQL that computes the expected results of the store queries from a snapshot's tables."""

from tapeline.operators.expected_sql import AS_OF, TOPIC_TRADES, decimal_sql
from tapeline.plans.marts.expected_sql import minute_mart

_LAKE_ROWS = """
SELECT *, epoch_ms(trade_time_ns // 1000000 - (trade_time_ns % 1000000 < 0)::INT) AS trade_time,
       coalesce(strftime(trade_time, '%Y'), 'unknown_year') AS lake_year,
       coalesce(strftime(trade_time, '%m'), 'unknown_month') AS lake_month,
       NOT starts_with(object_name, lake_year || '/' || lake_month || '/') AS misfiled,
       symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND trade_time IS NOT NULL AS is_complete
FROM lake_trades"""

_COMPLETE_LAKE_TRADES = (
    f"SELECT symbol, price, quantity, trade_time FROM ({_LAKE_ROWS}) WHERE is_complete"
)

_SERVED_TRADES = "SELECT * REPLACE (time_bucket(INTERVAL 1 MILLISECOND, trade_time) AS trade_time) FROM crypto_trades"

DECEMBER_REPLAY = f"""
SELECT symbol, price, quantity, trade_time, misfiled
FROM ({_LAKE_ROWS}) WHERE (lake_year, lake_month) = ('2024', '12')"""

COMPACTED_FOLDERS = f"""
SELECT lake_year, lake_month, count(*) AS row_count, min(trade_time) AS first_time, max(trade_time) AS last_time,
       count(DISTINCT object_name) AS source_objects, count(*) FILTER (misfiled) AS moved_rows
FROM ({_LAKE_ROWS}) GROUP BY ALL"""

OBJECT_MANIFEST = f"""
SELECT object_name, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
       count(*) FILTER (NOT is_complete) AS incomplete_rows, min(trade_time) AS first_time,
       max(trade_time) AS last_time, count(trade_time) FILTER (misfiled) AS misfiled_rows
FROM ({_LAKE_ROWS}) GROUP BY ALL"""

REBUILT_MINUTE_MART = minute_mart(
    f"FROM ({_LAKE_ROWS}) WHERE price IS NOT NULL AND trade_time IS NOT NULL"
)

RECONCILIATION = f"""
WITH lake AS ({_COMPLETE_LAKE_TRADES}), served AS ({_SERVED_TRADES}), sides AS (
    SELECT 'lake' AS side, * FROM lake
    UNION ALL SELECT 'serving', * FROM served
    UNION ALL SELECT 'both', * FROM (FROM lake INTERSECT ALL FROM served)
)
SELECT symbol, date_trunc('hour', trade_time) AS hour_start, count(*) FILTER (side = 'lake') AS lake_rows,
       count(*) FILTER (side = 'serving') AS serving_rows, count(*) FILTER (side = 'both') AS matched_rows,
       lake_rows - matched_rows AS lake_only, serving_rows - matched_rows AS serving_only
FROM sides GROUP BY symbol, hour_start"""

BACKFILLED_TRADES = f"""
FROM crypto_trades
UNION ALL
FROM ({_COMPLETE_LAKE_TRADES}) ANTI JOIN ({_SERVED_TRADES}) USING (symbol, price, quantity, trade_time)"""

MIGRATED_TRADES = f"""
FROM (SELECT symbol, {decimal_sql("price")} AS price, {decimal_sql("quantity")} AS quantity, trade_time FROM stand_trades)
WHERE price IS NOT NULL AND quantity IS NOT NULL AND symbol NOT IN ('', 'TEST')"""

STAND_ROWS_BY_MONTH = (
    "SELECT *, strftime(trade_time, '%Y%m')::INT AS yyyymm FROM stand_trades"
)

MERGED_MINUTE_PRICES = f"""
SELECT symbol, date_trunc('minute', trade_time) AS minute, count(*) AS trade_count, avg(price) AS avg_price,
       CASE WHEN bool_and(is_message) THEN 'inserted' WHEN bool_or(is_message) THEN 'updated' ELSE 'unchanged' END
           AS merge_action
FROM (SELECT symbol, price, trade_time, false AS is_message FROM crypto_trades
      UNION ALL SELECT symbol, price, trade_time, true FROM ({TOPIC_TRADES}))
GROUP BY ALL"""

ROWS_BY_MONTH = f"""
SELECT store, coalesce(strftime(trade_time, '%Y%m')::INT, 0) AS yyyymm, count(*) AS row_count,
       min(trade_time) AS first_time, max(trade_time) AS last_time
FROM (SELECT 'serving' AS store, trade_time FROM crypto_trades
      UNION ALL SELECT 'stand', trade_time FROM stand_trades
      UNION ALL SELECT 'lake', trade_time FROM ({_LAKE_ROWS}))
GROUP BY ALL"""

SERVING_ROWS = "SELECT symbol, price, quantity, trade_time FROM crypto_trades"

RETENTION_REPORT = f"""
WITH lake AS ({_COMPLETE_LAKE_TRADES}), expired AS (
    FROM ({_SERVED_TRADES}) WHERE trade_time < {AS_OF} - INTERVAL 168 HOUR
), fates AS (
    SELECT 'expired' AS fate, symbol, trade_time FROM expired
    UNION ALL SELECT 'archived', symbol, trade_time FROM (FROM expired EXCEPT ALL FROM lake)
    UNION ALL SELECT 'kept', symbol, trade_time FROM crypto_trades WHERE trade_time >= {AS_OF} - INTERVAL 168 HOUR
    UNION ALL SELECT 'lake', symbol, trade_time FROM ({_LAKE_ROWS})
)
SELECT symbol, trade_time::DATE AS trade_date, count(*) FILTER (fate = 'expired') AS expired_rows,
       count(*) FILTER (fate = 'archived') AS archived_rows, count(*) FILTER (fate = 'kept') AS serving_rows,
       count(*) FILTER (fate IN ('lake', 'archived')) AS lake_rows
FROM fates GROUP BY ALL HAVING expired_rows + serving_rows > 0"""

CURATED_ROWS = rf"""
WITH repaired AS (
    SELECT translate(trim(symbol, e' \t\n\r\f' || chr(11)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS symbol, price, quantity, trade_time
    FROM ({_LAKE_ROWS})
), tested AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, trade_time) AS bucket,
           CASE WHEN symbol IS NULL OR price IS NULL OR quantity IS NULL OR trade_time IS NULL THEN 'incomplete'
                WHEN NOT regexp_full_match(symbol, '[A-Z0-9]+') THEN 'bad_symbol'
                WHEN NOT (isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0) THEN 'bad_number'
                WHEN year(trade_time) < 2000 THEN 'lost_time' END AS fault
    FROM repaired
), medians AS (
    SELECT symbol, bucket, quantile_disc(price, 0.5) AS middle
    FROM tested WHERE fault IS NULL GROUP BY ALL HAVING count(*) >= 5
)
SELECT symbol, price, quantity, trade_time,
       coalesce(fault, if(price / middle NOT BETWEEN 0.95 AND 1.05, 'wild_price', 'clean')) AS verdict
FROM tested LEFT JOIN medians USING (symbol, bucket)"""
