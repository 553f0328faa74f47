"""DuckDB reference SQL for the shared operators. Each query's reference SQL builds on these fragments."""

AS_OF = "TIMESTAMP '2025-01-03 00:00:00'"

IS_USDT_MARKET = "regexp_full_match(symbol, '[A-Z0-9]*USDT')"


def decimal_sql(text_expr: str) -> str:
    """Return SQL that parses a string expression as a finite decimal number, or null if it is not one."""
    number = f"try_cast(trim({text_expr}) AS DOUBLE)"
    is_decimal = (
        rf"regexp_full_match({text_expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"if({is_decimal} AND isfinite({number}), {number}, NULL)"


def _text(key: str) -> str:
    return f"json_extract_string(body, '$.{key}')"


def _has_type(key: str, *types: str) -> str:
    return f"coalesce(json_type(body, '$.{key}'), 'NULL') IN {list(types)}"


def _string(key: str) -> str:
    return f"if({_has_type(key, 'VARCHAR')}, {_text(key)}, NULL)"


def _number(key: str) -> str:
    return f"if({_has_type(key, 'BIGINT', 'UBIGINT', 'DOUBLE')}, {decimal_sql(_text(key))}, NULL)"


def _integer(key: str) -> str:
    return f"if({_has_type(key, 'BIGINT', 'UBIGINT')}, try_cast({_text(key)} AS BIGINT), NULL)"


def _epoch_ms(key: str) -> str:
    return f"if({_integer(key)} BETWEEN 0 AND 3999999999999, {_integer(key)}, NULL)"


JSON_OBJECT = "CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END"


def decoded_frames_sql(frames_table: str) -> str:
    """Return SQL that adds the trade fields and rejection reason to each frame in ``frames_table``."""
    return f"""
SELECT *, epoch_ms(trade_ms) AS trade_time,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN NOT is_trade_event THEN 'not_trade'
            WHEN symbol IS NULL THEN 'bad_symbol'
            WHEN price IS NULL OR quantity IS NULL THEN 'bad_number'
            WHEN trade_ms IS NULL THEN 'bad_time' END AS reason
FROM (
    SELECT *, {_string("e")} IS NOT DISTINCT FROM 'trade' AS is_trade_event, {_string("s")} AS symbol,
           {decimal_sql(_text("p"))} AS price, {decimal_sql(_text("q"))} AS quantity,
           {_epoch_ms("T")} AS trade_ms, {_integer("t")} AS trade_number,
           if({_has_type("m", "BOOLEAN")}, {_text("m")} = 'true', NULL) AS taker_sells
    FROM (SELECT *, {JSON_OBJECT} AS body FROM {frames_table})
)"""


DECODED_FRAMES = decoded_frames_sql("feed_frames")

FEED_TRADES = f"SELECT * FROM ({DECODED_FRAMES}) WHERE reason IS NULL"

FEED_TEXT_ROWS = f"""
SELECT * FROM (
    SELECT if({_has_type("s", "NULL")}, '', {_string("s")}) AS symbol,
           if({_has_type("p", "NULL")}, '', {_string("p")}) AS price,
           if({_has_type("q", "NULL")}, '', {_string("q")}) AS quantity,
           epoch_ms(if({_has_type("T", "NULL")}, 0, {_epoch_ms("T")})) AS trade_time
    FROM (SELECT {JSON_OBJECT} AS body FROM feed_frames)
    WHERE body IS NOT NULL
) WHERE COLUMNS(*) IS NOT NULL"""

VALIDATED_TEXT_FRAMES = f"""
SELECT *, body IS NOT NULL AND {" AND ".join(_has_type(key, "VARCHAR", "NULL") for key in "spq")}
          AND ({_has_type("T", "NULL")} OR {_epoch_ms("T")} IS NOT NULL) AS is_stored
FROM (SELECT *, {JSON_OBJECT} AS body FROM feed_frames)"""

DECODED_MESSAGES = f"""
SELECT *, epoch_ms(trade_ms) AS trade_time,
       symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND trade_ms IS NOT NULL AS is_valid
FROM (
    SELECT *, {_string("symbol")} AS symbol, {_number("price")} AS price, {_number("quantity")} AS quantity,
           {_epoch_ms("trade_time")} AS trade_ms
    FROM (SELECT *, {JSON_OBJECT} AS body FROM topic_messages)
)"""

TOPIC_TRADES = f"SELECT * FROM ({DECODED_MESSAGES}) WHERE is_valid"

VALID_TRADES = """
SELECT *, date_trunc('minute', trade_time) AS minute
FROM crypto_trades
WHERE isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0"""

MINUTE_CLOSES = f"""
SELECT symbol, minute, last(price ORDER BY trade_time, price) AS close_price FROM ({VALID_TRADES}) GROUP BY ALL"""

MINUTE_RETURNS = f"""
WITH closes AS ({MINUTE_CLOSES})
SELECT later.symbol, later.minute, ln(later.close_price / earlier.close_price) AS log_return
FROM closes later
JOIN closes earlier ON later.symbol = earlier.symbol AND later.minute = earlier.minute + INTERVAL 1 MINUTE"""
