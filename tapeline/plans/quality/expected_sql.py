"""Reference DuckDB SQL for the expected results of the quality queries over a snapshot's tables."""

import string

from tapeline.operators.expected_sql import (
    DECODED_FRAMES,
    DECODED_MESSAGES,
    FEED_TRADES,
    JSON_OBJECT,
    VALID_TRADES,
    TOPIC_TRADES,
    decimal_sql,
    decoded_frames_sql,
)


def _ascii_upper(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


_ENTRIES = """
SELECT collector_id, app_variant, entry_no::INT AS entry_no,
       if(app_variant = 'stand', raw, regexp_replace(raw, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS entry
FROM (SELECT *, unnest(entries) AS raw, generate_subscripts(entries, 1) AS entry_no
      FROM (SELECT *, split(coalesce(symbols, if(app_variant = 'stand', '', 'btcusdt')), ',') AS entries
            FROM subscriptions))"""

PARSED_TRADES = (
    f"SELECT frame_id, symbol, price, quantity, trade_time FROM ({FEED_TRADES})"
)

REJECTED_FRAMES = (
    f"SELECT frame_id, reason, payload FROM ({DECODED_FRAMES}) WHERE reason IS NOT NULL"
)

RECOVERED_TRADES = rf"""
WITH opened AS (
    SELECT frame_id, received_at, reason AS rejected_as,
           CASE WHEN reason = 'not_trade' THEN [json_extract_string(body, '$.data')]
                WHEN reason = 'malformed' THEN json_extract_string(if(json_valid(payload), payload, NULL), '$[*]')
                WHEN reason = 'bad_time' THEN [payload] END AS payloads
    FROM ({DECODED_FRAMES})
), items AS (
    SELECT * EXCLUDE payloads, unnest(payloads) AS payload, generate_subscripts(payloads, 1)::INT AS item_no FROM opened
)
SELECT frame_id, item_no, rejected_as, symbol, price, quantity, epoch_ms(repaired_ms::BIGINT) AS trade_time
FROM (SELECT *, try_cast(regexp_extract(json_extract_string(body, '$.T'), '^(\d+)(\.\d+)?$', 1) AS BIGINT) AS whole,
             coalesce(trade_ms, list_filter([whole::HUGEINT * 1000, whole, whole // 1000, whole // 1000000],
                                            lambda ms: abs(ms - epoch_ms(received_at)) <= 86400000)[1]) AS repaired_ms
      FROM ({decoded_frames_sql("items")}) WHERE reason IS NULL OR reason = 'bad_time')
WHERE repaired_ms IS NOT NULL"""

MISSING_TRADE_NUMBERS = f"""
SELECT symbol, previous + 1 AS first_missing, trade_number - 1 AS last_missing,
       trade_number - previous - 1 AS missing_count, noticed_at
FROM (SELECT symbol, trade_number, min(received_at) AS noticed_at,
             lag(trade_number) OVER (PARTITION BY symbol ORDER BY trade_number) AS previous
      FROM ({DECODED_FRAMES}) WHERE is_trade_event AND symbol IS NOT NULL AND trade_number >= 0
      GROUP BY symbol, trade_number)
WHERE trade_number - previous > 1"""

STREAM_NAMES = f"""
SELECT collector_id, entry_no, lower(entry) AS symbol, symbol || '@trade' AS stream_name FROM ({_ENTRIES})"""

SUBSCRIBED_TRADES = f"""
FROM crypto_trades
WHERE {_ascii_upper("symbol")} IN (
    SELECT {_ascii_upper("entry")} FROM ({_ENTRIES}) WHERE app_variant = 'main' AND entry != ''
)"""

SUBSCRIPTION_COVERAGE = f"""
SELECT collector_id, symbol, count(frame_id) AS trade_frames, max(received_at) AS last_received_at
FROM (SELECT DISTINCT collector_id, {_ascii_upper("entry")} AS symbol FROM ({_ENTRIES}) WHERE entry != '')
LEFT JOIN (FROM ({DECODED_FRAMES}) WHERE is_trade_event) USING (collector_id, symbol)
GROUP BY ALL"""

PARTITION_AUDIT = f"""
SELECT topic_partition, count(*) AS message_count, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       last_offset - first_offset - message_count + 1 AS missing_offsets,
       count(*) FILTER (NOT is_valid) AS invalid_messages, count(*) FILTER (lateness > 0) AS late_messages,
       greatest(max(lateness), 0) AS max_lateness_ms
FROM (SELECT topic_partition, topic_offset, is_valid, if(is_valid, trade_ms, NULL) AS valid_ms,
             max(valid_ms) OVER (PARTITION BY topic_partition ORDER BY topic_offset) - valid_ms AS lateness
      FROM ({DECODED_MESSAGES}))
GROUP BY topic_partition"""

LATENESS_PROFILE = f"""
WITH trades AS (SELECT symbol, appended_at, date_trunc('minute', trade_time) AS minute FROM ({TOPIC_TRADES}))
SELECT grace_seconds, count(symbol) AS late_trades,
       count(symbol) / (SELECT nullif(count(*), 0) FROM trades) AS late_share,
       count(DISTINCT (symbol, minute)) FILTER (symbol IS NOT NULL) AS incomplete_candles
FROM (SELECT unnest([0, 5, 30, 120, 600, 3600, 21600, 86400]) AS grace_seconds)
LEFT JOIN trades ON appended_at - minute >= to_seconds(60 + grace_seconds)
GROUP BY grace_seconds"""

JSON_KEY_PROFILE = f"""
WITH objects AS (
    SELECT 'feed' AS origin, [frame_id] AS row_id, received_at AS seen_at, {JSON_OBJECT} AS body FROM feed_frames
    UNION ALL SELECT 'topic', [topic_partition, topic_offset], appended_at, {JSON_OBJECT} FROM topic_messages
)
SELECT origin, field.key AS json_key,
       CASE WHEN field.type = 'VARCHAR' THEN 'string' WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(DISTINCT row_id) AS payload_count, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM objects, LATERAL json_each(body) field
GROUP BY ALL"""

DAILY_QUALITY_REPORT = """
SELECT symbol, trade_time::DATE AS trade_date, count(*) AS row_count,
       count(*) FILTER (NOT isfinite(price) OR price <= 0) AS bad_price_rows,
       count(*) FILTER (NOT isfinite(quantity) OR quantity <= 0) AS bad_quantity_rows,
       count(*) - count(DISTINCT (price, quantity, trade_time)) AS repeated_rows,
       regexp_full_match(symbol, '[A-Z0-9]+') AS symbol_ok
FROM crypto_trades GROUP BY ALL"""

OUTAGES = """
SELECT lag(trade_time) OVER (ORDER BY trade_time) AS last_trade_time, trade_time AS next_trade_time,
       (epoch_us(next_trade_time) - epoch_us(last_trade_time)) / 1e6 AS silent_seconds
FROM (SELECT DISTINCT trade_time FROM crypto_trades WHERE year(trade_time) >= 2000)
QUALIFY silent_seconds > 30"""

PRICE_SPIKES = f"""
WITH trades AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, trade_time) AS bucket FROM ({VALID_TRADES})),
medians AS (
    SELECT symbol, bucket, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM trades GROUP BY ALL HAVING count(*) >= 5
)
SELECT symbol, price, quantity, trade_time, median_price, price / median_price AS price_ratio
FROM trades JOIN medians USING (symbol, bucket)
WHERE price_ratio NOT BETWEEN 0.95 AND 1.05"""

VARIANT_COMPARISON = f"""
WITH main AS (
    SELECT symbol, date_trunc('minute', trade_time) AS minute, count(*) AS trades, avg(price) AS main_price
    FROM crypto_trades WHERE isfinite(price) AND price > 0 GROUP BY ALL
), stand AS (
    SELECT symbol, date_trunc('minute', trade_time) AS minute, count(*) AS trades, avg(amount) AS stand_price
    FROM (SELECT *, {decimal_sql("price")} AS amount FROM stand_trades) WHERE amount > 0 GROUP BY ALL
)
SELECT symbol, minute, coalesce(main.trades, 0) AS main_count, coalesce(stand.trades, 0) AS stand_count,
       main_price, stand_price, stand_price / main_price AS price_ratio
FROM main FULL JOIN stand USING (symbol, minute)"""
