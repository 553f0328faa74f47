"""Expected streaming job outputs after all input is processed, as plain DuckDB SQL over the snapshot tables."""

from tapeline.operators.expected_sql import (
    AS_OF,
    DECODED_FRAMES,
    DECODED_MESSAGES,
    FEED_TEXT_ROWS,
    FEED_TRADES,
    IS_USDT_MARKET,
    VALIDATED_TEXT_FRAMES,
    TOPIC_TRADES,
)
from tapeline.plans.marts.expected_sql import minute_mart, ten_second_mart

PUBLISHED_MESSAGES = (
    f"SELECT symbol, price, quantity, trade_ms AS trade_time FROM ({FEED_TRADES})"
)

ARCHIVED_MESSAGES = f"""
SELECT symbol, price, quantity, trade_time, coalesce(strftime(trade_time, '%Y'), 'unknown_year') AS lake_year,
       coalesce(strftime(trade_time, '%m'), 'unknown_month') AS lake_month
FROM ({DECODED_MESSAGES}) WHERE body IS NOT NULL"""

SERVED_TRADES = f"SELECT symbol, price, quantity, trade_time FROM ({TOPIC_TRADES})"

MONTHLY_TABLE = f"""
SELECT *, strftime(trade_time, '%Y%m')::INT AS yyyymm
FROM ({FEED_TEXT_ROWS} UNION ALL SELECT 'TEST', '1234.56780000', '0.12340000', {AS_OF})"""

EXTRACTOR_COUNTS = f"""
SELECT total_rows, stored_rows, total_rows - stored_rows AS failed_rows
FROM (SELECT (SELECT count(*) FROM feed_frames) AS total_rows, count(*) AS stored_rows FROM ({FEED_TEXT_ROWS}))"""

FEED_MINUTE_MART = minute_mart(
    f"FROM ({FEED_TRADES}) WHERE trade_time >= {AS_OF} - INTERVAL 168 HOUR"
)

FEED_TEN_SECOND_MART = ten_second_mart(MONTHLY_TABLE)

ROWS_AFTER_EACH_RUN = f"""
WITH runs AS (
    SELECT unnest([1, 2, 3]) AS run_no, sink FROM (VALUES ('lake'), ('serving')) sinks(sink)
), stored AS (
    SELECT if(year(appended_at) < 2025, 1, 2) AS stored_in,
           unnest([if(body IS NOT NULL, 'lake', NULL), if(is_valid, 'serving', NULL)]) AS sink
    FROM ({DECODED_MESSAGES})
)
SELECT run_no, sink, count(*) FILTER (stored_in = run_no) AS added_rows,
       count(*) FILTER (stored_in <= run_no) AS total_rows
FROM runs LEFT JOIN stored USING (sink) GROUP BY ALL"""

TOPIC_MINUTE_PRICES = f"""
SELECT symbol, date_trunc('minute', trade_time) AS minute, avg(price) AS avg_price, count(*) AS trade_count
FROM ({TOPIC_TRADES}) GROUP BY ALL"""

COLLECTOR_COUNTERS = f"""
SELECT collector_id, count(*) AS total_frames, count(*) FILTER (reason IS NULL) AS accepted_frames,
       count(*) FILTER (reason = 'not_trade') AS ignored_frames,
       total_frames - accepted_frames - ignored_frames AS failed_frames, max(received_at) AS last_received_at
FROM ({DECODED_FRAMES}) GROUP BY collector_id"""

DISTINCT_TRADES = f"""
SELECT symbol, trade_number, price, quantity, trade_time
FROM ({FEED_TRADES})
GROUP BY symbol, trade_number, price, quantity, trade_time, if(trade_number IS NULL, frame_id, NULL)"""

LATEST_PRICES = f"""
SELECT symbol, price, quantity, trade_time, count(*) OVER (PARTITION BY symbol) AS trade_count
FROM ({TOPIC_TRADES})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_time DESC, topic_partition DESC, topic_offset DESC) = 1"""

SLIDING_HOUR_COUNTS = """
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, trade_time) - to_minutes(earlier) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS record_count
FROM (SELECT *, unnest(range(0, 60, 5)) AS earlier FROM stand_trades)
GROUP BY symbol, window_start"""

CLOSED_CANDLES = f"""
SELECT symbol, date_trunc('minute', trade_time) AS minute, first(price ORDER BY trade_time, price) AS open_price,
       max(price) AS high_price, min(price) AS low_price, last(price ORDER BY trade_time, price) AS close_price,
       sum(quantity) AS volume, count(*) AS trade_count
FROM ({TOPIC_TRADES})
WHERE price > 0 AND quantity > 0 AND appended_at < date_trunc('minute', trade_time) + INTERVAL 3 MINUTE
GROUP BY ALL"""

LIVE_SPREADS = f"""
WITH prices AS (
    SELECT symbol, time_bucket(INTERVAL 10 SECOND, trade_time) AS bucket_start, avg(price) AS avg_price
    FROM ({TOPIC_TRADES}) WHERE {IS_USDT_MARKET} GROUP BY ALL
)
SELECT other.symbol, bucket_start, other.avg_price, btc.avg_price AS btc_price, btc_price - other.avg_price AS spread
FROM prices other JOIN prices btc USING (bucket_start)
WHERE btc.symbol = 'BTCUSDT' AND other.symbol != 'BTCUSDT'"""

ACTIVITY_SESSIONS = """
WITH moments AS (
    SELECT symbol, trade_time, count(*) AS trades,
           trade_time - lag(trade_time) OVER (PARTITION BY symbol ORDER BY trade_time) > INTERVAL 5 MINUTE AS resumes
    FROM crypto_trades GROUP BY symbol, trade_time
)
SELECT symbol, min(trade_time) AS session_start, max(trade_time) AS session_end, sum(trades)::BIGINT AS trade_count
FROM (SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY symbol ORDER BY trade_time) AS session_no FROM moments)
GROUP BY symbol, session_no"""

RUNNING_FRAME_TOTALS = f"""
SELECT DISTINCT collector_id, report_time, count(*) OVER so_far AS total_frames,
       count(*) FILTER (is_stored) OVER so_far AS stored_frames,
       count(*) FILTER (NOT is_stored) OVER so_far AS failed_frames
FROM (SELECT *, time_bucket(INTERVAL 5 SECOND, received_at) + INTERVAL 5 SECOND AS report_time
      FROM ({VALIDATED_TEXT_FRAMES}))
WINDOW so_far AS (PARTITION BY collector_id ORDER BY report_time)"""

MARTS_AT_EACH_TICK = f"""
WITH ticks AS (
    SELECT {AS_OF} + to_hours(unnest([0, 1, 23, 25])) AS as_of
), minutes AS (
    SELECT as_of, date_trunc('minute', trade_time) AS minute
    FROM ticks JOIN crypto_trades ON trade_time < as_of AND trade_time >= as_of - INTERVAL 24 HOUR
    WHERE symbol IN ('BTCUSDT', 'ETHUSDT', 'XRPUSDT') GROUP BY ALL HAVING count(DISTINCT symbol) = 3
), seen AS (
    SELECT as_of, time_bucket(INTERVAL 10 SECOND, trade_time) + INTERVAL 3 HOUR AS minute,
           if(trade_time >= as_of - INTERVAL 1 HOUR, symbol, '') AS counted
    FROM ticks JOIN stand_trades ON trade_time < as_of AND trade_time >= as_of - INTERVAL 24 HOUR
)
SELECT as_of, '10s' AS mart, count(DISTINCT minute) AS mart_rows, min(minute) AS first_minute,
       max(minute) AS last_minute, sum((counted = 'BTCUSDT')::INT)::BIGINT AS btc_count,
       sum((counted = 'ETHUSDT')::INT)::BIGINT AS eth_count, sum((counted = 'XRPUSDT')::INT)::BIGINT AS xrp_count
FROM ticks LEFT JOIN seen USING (as_of) GROUP BY as_of
UNION ALL
SELECT as_of, 'minute', count(minute), min(minute), max(minute), NULL, NULL, NULL
FROM ticks LEFT JOIN minutes USING (as_of) GROUP BY as_of"""

ROWS_AT_EACH_STAGE = f"""
SELECT stage_no, symbol, count(*) AS row_count, min(trade_time) AS first_time, max(trade_time) AS last_time,
       count(*) AS followed_rows
FROM (SELECT *, unnest([1, 2, 3, 4]) AS stage_no FROM crypto_trades)
WHERE stage_no > 2 OR trade_time < {AS_OF} - INTERVAL 1 HOUR
GROUP BY ALL"""

SERVED_ROWS_BY_DAY = f"SELECT trade_time::DATE AS trade_date, count(*) AS row_count FROM ({TOPIC_TRADES}) GROUP BY ALL"
