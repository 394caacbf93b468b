"""DuckDB statements of what the feed jobs return, over tables registered as views by name.

They restate each job's result independently of Spark (DuckDB's JSON functions
instead of VARIANT) and serve as test oracles; they are not used by the jobs.
"""

from __future__ import annotations


def _number(m: str) -> str:
    return f"""CASE json_type(e, '$.{m}')
      WHEN 'VARCHAR' THEN coalesce(TRY_CAST(trim(json_extract_string(e, '$.{m}')) AS DOUBLE), 0.0)
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(e, '$.{m}') = 'true' THEN 1.0 ELSE 0.0 END
      WHEN 'NULL' THEN 0.0 WHEN 'OBJECT' THEN 0.0 WHEN 'ARRAY' THEN 0.0
      ELSE coalesce(TRY_CAST(json_extract_string(e, '$.{m}') AS DOUBLE), 0.0) END"""


def _integer(m: str) -> str:
    s = f"json_extract_string(e, '$.{m}')"
    whole = f"TRY_CAST(trunc(TRY_CAST(trim({s}) AS DOUBLE)) AS BIGINT)"
    return f"""CASE json_type(e, '$.{m}')
      WHEN 'VARCHAR' THEN coalesce(CASE WHEN regexp_full_match(trim({s}), '[+-]?[0-9]+') THEN TRY_CAST(trim({s}) AS BIGINT) END,
                                   {whole}, 0)
      WHEN 'BOOLEAN' THEN CASE WHEN {s} = 'true' THEN 1 ELSE 0 END
      WHEN 'UBIGINT' THEN TRY_CAST({s} AS BIGINT)
      WHEN 'BIGINT' THEN TRY_CAST({s} AS BIGINT)
      WHEN 'DOUBLE' THEN coalesce({whole}, 0)
      ELSE 0 END"""


# Lenient trades of every record (CTE chain ending in compat_trades).
COMPAT_TRADES_CTE = f"""
recs AS (
  SELECT "partition" AS part, "offset" AS off, CAST("timestamp" AS TIMESTAMP) AS arrival,
         TRY(decode(value)) AS txt
  FROM tick_messages
), msgs AS (
  SELECT part, off, arrival, CAST(txt AS JSON) AS j FROM recs
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT'
), tm AS (
  SELECT part, off, arrival, json_extract(j, '$.data') AS data FROM msgs
  WHERE json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'trade'
    AND json_type(j, '$.data') = 'ARRAY'
), el AS (
  SELECT part, off, arrival, CAST(p.pos AS INTEGER) AS pos, json_extract(data, '$[' || p.pos || ']') AS e
  FROM tm, LATERAL (SELECT unnest(range(CAST(json_array_length(data) AS BIGINT))) AS pos) p
), flag AS (
  SELECT *, (json_type(e) <> 'OBJECT' OR json_extract(e, '$.s') IS NULL OR json_extract(e, '$.p') IS NULL
             OR json_extract(e, '$.v') IS NULL OR json_extract(e, '$.t') IS NULL) AS bad
  FROM el
), cut AS (
  SELECT *, min(CASE WHEN bad THEN pos END) OVER (PARTITION BY part, off) AS first_bad FROM flag
), compat_trades AS (
  SELECT part AS "partition", off AS "offset", pos,
    CASE json_type(e, '$.s') WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN '' WHEN 'ARRAY' THEN ''
         ELSE json_extract_string(e, '$.s') END AS symbol,
    {_number('p')} AS price,
    {_number('v')} AS volume,
    {_integer('t')} AS trade_ms,
    arrival
  FROM cut WHERE first_bad IS NULL OR pos < first_bad
)"""

PARSE_TRADES_COMPAT_SQL = f"WITH {COMPAT_TRADES_CTE} SELECT * FROM compat_trades"

SYMBOL_SUMS_SQL = f"""WITH {COMPAT_TRADES_CTE}
SELECT symbol, sum(price) AS sum_price, sum(volume) AS sum_volume, count(*) AS n FROM compat_trades GROUP BY symbol"""

SYMBOL_AVERAGES_SQL = f"""WITH {COMPAT_TRADES_CTE}
SELECT symbol, avg(price) AS avg_price, avg(volume) AS avg_volume FROM compat_trades GROUP BY symbol"""

SYMBOL_TOTALS_SQL = f"""WITH {COMPAT_TRADES_CTE}
SELECT symbol, sum(price) AS total_price, sum(volume) AS total_volume FROM compat_trades GROUP BY symbol"""

TUMBLING_AVERAGES_10S_SQL = f"""WITH {COMPAT_TRADES_CTE}, b AS (
  SELECT *, trade_ms - (((trade_ms % 10000) + 10000) % 10000) AS b FROM compat_trades
)
SELECT symbol, make_timestamp(b * 1000) AS window_start, make_timestamp((b + 10000) * 1000) AS window_end,
       count(*) AS n, avg(price) AS avg_price, avg(volume) AS avg_volume
FROM b GROUP BY symbol, b"""

OHLC_BARS_1M_SQL = f"""WITH {COMPAT_TRADES_CTE}, b AS (
  SELECT *, trade_ms - (((trade_ms % 60000) + 60000) % 60000) AS b FROM compat_trades
)
SELECT symbol, make_timestamp(b * 1000) AS bar_start,
       arg_min(price, (trade_ms, "partition", "offset", pos)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (trade_ms, "partition", "offset", pos)) AS close,
       sum(price) AS total_price, sum(volume) AS total_volume, count(*) AS n, max(trade_ms) AS latest_ms
FROM b GROUP BY symbol, b"""

VWAP_MINUTE_SQL = f"""WITH {COMPAT_TRADES_CTE}, b AS (
  SELECT *, trade_ms - (((trade_ms % 60000) + 60000) % 60000) AS b FROM compat_trades
)
SELECT symbol, make_timestamp(b * 1000) AS minute, count(*) AS n, sum(volume) AS total_volume,
       CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap
FROM b GROUP BY symbol, b"""

DAILY_SYMBOL_SUMMARY_SQL = f"""WITH {COMPAT_TRADES_CTE}
SELECT symbol, CAST(make_timestamp(trade_ms * 1000) AS DATE) AS trade_date, count(*) AS n,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price, sum(volume) AS total_volume,
       min(trade_ms) AS first_ms, max(trade_ms) AS last_ms
FROM compat_trades GROUP BY ALL"""

VENUE_SUMMARY_SQL = f"""WITH {COMPAT_TRADES_CTE}
SELECT CASE WHEN strpos(symbol, ':') > 0 THEN split_part(symbol, ':', 1) ELSE '' END AS venue,
       count(DISTINCT symbol) AS n_symbols, count(*) AS n, sum(volume) AS total_volume
FROM compat_trades GROUP BY 1"""

LATE_TRADE_REPORT_SQL = f"""WITH {COMPAT_TRADES_CTE}, l AS (
  SELECT symbol, epoch_us(arrival) // 1000 - trade_ms AS lag_ms FROM compat_trades
)
SELECT symbol, count(*) AS n, count(*) FILTER (WHERE lag_ms > 60000) AS n_late,
       max(lag_ms) AS max_lag_ms, min(lag_ms) AS min_lag_ms
FROM l GROUP BY symbol"""

TOP_SYMBOLS_DAILY_SQL = f"""WITH {COMPAT_TRADES_CTE}, c AS (
  SELECT CAST(make_timestamp(trade_ms * 1000) AS DATE) AS trade_date, symbol, count(*) AS n
  FROM compat_trades GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY n DESC, symbol) AS INTEGER) AS rank FROM c
)
SELECT trade_date, rank, symbol, n FROM r WHERE rank <= 5"""

TOP_MOVERS_DAILY_SQL = f"""WITH {COMPAT_TRADES_CTE}, d AS (
  SELECT symbol, CAST(make_timestamp(trade_ms * 1000) AS DATE) AS trade_date,
         arg_min(price, (trade_ms, "partition", "offset", pos)) AS open,
         arg_max(price, (trade_ms, "partition", "offset", pos)) AS close
  FROM compat_trades GROUP BY ALL
), m AS (
  SELECT *, CASE WHEN open <> 0 THEN (close - open) / open * 100 END AS change_pct FROM d
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY trade_date ORDER BY abs(change_pct) DESC, symbol) AS INTEGER) AS rank
  FROM m WHERE change_pct IS NOT NULL AND NOT isnan(change_pct)
)
SELECT trade_date, rank, symbol, open, close, change_pct FROM r WHERE rank <= 10"""

WATCHLIST_TRADES_SQL = f"""WITH {COMPAT_TRADES_CTE}
SELECT * FROM compat_trades t
WHERE EXISTS (SELECT 1 FROM watchlist w WHERE w.symbol = t.symbol AND w.active)"""

WATCHLIST_COVERAGE_SQL = f"""WITH {COMPAT_TRADES_CTE}, w AS (
  SELECT symbol, coalesce(bool_or(active), false) AS active FROM watchlist GROUP BY symbol
), t AS (
  SELECT symbol, count(*) AS n, max(trade_ms) AS last_trade_ms FROM compat_trades GROUP BY symbol
)
SELECT w.symbol, w.active, coalesce(t.n, 0) AS n, t.last_trade_ms FROM w LEFT JOIN t ON w.symbol = t.symbol"""

TRADE_MESSAGES_ONLY_SQL = """
SELECT "partition", "offset" FROM tick_messages
WHERE TRY(decode(value)) IS NOT NULL AND json_valid(decode(value))
  AND json_type(CAST(decode(value) AS JSON)) = 'OBJECT'
  AND json_type(CAST(decode(value) AS JSON), '$.type') = 'VARCHAR'
  AND json_extract_string(CAST(decode(value) AS JSON), '$.type') = 'trade'"""

DUPLICATE_MESSAGE_GROUPS_SQL = f"""WITH t AS ({TRADE_MESSAGES_ONLY_SQL.replace('SELECT "partition", "offset"', 'SELECT "partition", "offset", value')})
SELECT decode(value) AS value, count(*) AS n, min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "partition") AS n_partitions
FROM t GROUP BY t.value HAVING count(*) >= 2"""

INGEST_RATE_PER_PARTITION_SQL = """
SELECT "partition", date_trunc('minute', CAST("timestamp" AS TIMESTAMP)) AS minute, count(*) AS n_records,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS n_bytes, count(*) FILTER (WHERE key IS NULL) AS n_keyless
FROM tick_messages GROUP BY ALL"""

OFFSET_CONTINUITY_CHECK_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS n_records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing
FROM tick_messages GROUP BY ALL"""

TRADE_GAPS_SQL = f"""WITH {COMPAT_TRADES_CTE}, d AS (
  SELECT DISTINCT symbol, trade_ms FROM compat_trades
), g AS (
  SELECT symbol, lag(trade_ms) OVER (PARTITION BY symbol ORDER BY trade_ms) AS gap_start, trade_ms AS gap_end FROM d
)
SELECT symbol, gap_start, gap_end, gap_end - gap_start AS gap_ms FROM g WHERE gap_end - gap_start > 300000"""

SYMBOL_SESSIONS_SQL = f"""WITH {COMPAT_TRADES_CTE}, o AS (
  SELECT symbol, trade_ms, price,
         CASE WHEN lag(trade_ms) OVER w IS NULL OR trade_ms - lag(trade_ms) OVER w >= 300000 THEN 1 ELSE 0 END AS new
  FROM compat_trades WINDOW w AS (PARTITION BY symbol ORDER BY trade_ms)
), s AS (
  SELECT *, sum(new) OVER (PARTITION BY symbol ORDER BY trade_ms, new DESC ROWS UNBOUNDED PRECEDING) AS sid FROM o
)
SELECT symbol, make_timestamp(min(trade_ms) * 1000) AS session_start,
       make_timestamp((max(trade_ms) + 300000) * 1000) AS session_end, count(*) AS n, avg(price) AS avg_price
FROM s GROUP BY symbol, sid"""

PRICE_SPIKE_TRADES_SQL = f"""WITH {COMPAT_TRADES_CTE}, r AS (
  SELECT t."partition", t."offset", t.pos, t.symbol, t.trade_ms, t.price,
         (SELECT avg(u.price) FROM compat_trades u
          WHERE u.symbol = t.symbol AND u.trade_ms >= t.trade_ms - 60000 AND u.trade_ms < t.trade_ms) AS ref_mean
  FROM compat_trades t
)
SELECT *, (price - ref_mean) / ref_mean AS deviation FROM r
WHERE ref_mean IS NOT NULL AND ref_mean <> 0 AND abs((price - ref_mean) / ref_mean) > 0.05"""

SLIDING_WINDOW_AVERAGES_SQL = f"""WITH {COMPAT_TRADES_CTE}, s AS (
  SELECT symbol, price, volume,
         unnest(range(trade_ms - (((trade_ms % 10000) + 10000) % 10000) - 50000,
                      trade_ms - (((trade_ms % 10000) + 10000) % 10000) + 1, 10000)) AS w
  FROM compat_trades
)
SELECT symbol, make_timestamp(w * 1000) AS window_start, make_timestamp((w + 60000) * 1000) AS window_end,
       count(*) AS n, avg(price) AS avg_price, avg(volume) AS avg_volume
FROM s GROUP BY symbol, w"""

MINUTE_RETURN_VOLATILITY_SQL = f"""WITH bars AS ({OHLC_BARS_1M_SQL}), r AS (
  SELECT symbol, CAST(bar_start AS DATE) AS trade_date,
         CASE WHEN close > 0 AND lag(close) OVER w > 0 THEN ln(close / lag(close) OVER w) END AS ret
  FROM bars WINDOW w AS (PARTITION BY symbol, CAST(bar_start AS DATE) ORDER BY bar_start)
)
SELECT symbol, trade_date, count(ret) AS n_returns, CASE WHEN count(ret) >= 2 THEN stddev_samp(ret) END AS volatility
FROM r GROUP BY ALL"""

PRICE_MOVING_AVERAGE_SQL = f"""WITH bars AS ({OHLC_BARS_1M_SQL})
SELECT symbol, bar_start, close,
       count(*) OVER w AS n_bars, avg(close) OVER w AS ma_60
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_start
                       RANGE BETWEEN INTERVAL 3599999 MILLISECONDS PRECEDING AND CURRENT ROW)"""

FEED_SYMBOL_DRIFT_SQL = f"""WITH {COMPAT_TRADES_CTE}, d AS (
  SELECT DISTINCT symbol, CAST(make_timestamp(trade_ms * 1000) AS DATE) AS trade_date FROM compat_trades
), span AS (SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM d), c AS (
  SELECT coalesce(t.trade_date, CAST(b.trade_date + INTERVAL 1 DAY AS DATE)) AS trade_date,
         coalesce(t.symbol, b.symbol) AS symbol,
         CASE WHEN b.symbol IS NULL THEN 'appeared' WHEN t.symbol IS NULL THEN 'disappeared' END AS change
  FROM d t FULL OUTER JOIN d b ON t.symbol = b.symbol AND t.trade_date = CAST(b.trade_date + INTERVAL 1 DAY AS DATE)
)
SELECT trade_date, symbol, change FROM c, span
WHERE change IS NOT NULL AND trade_date > span.lo AND trade_date <= span.hi"""

def _kind(expr: str) -> str:
    return f"""CASE json_type({expr}) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
      WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END"""


MESSAGE_SCHEMA_CENSUS_SQL = f"""WITH objs AS (
  SELECT CAST(decode(value) AS JSON) AS j FROM tick_messages
  WHERE TRY(decode(value)) IS NOT NULL AND json_valid(decode(value)) AND json_type(CAST(decode(value) AS JSON)) = 'OBJECT'
), members AS (
  SELECT j, unnest(json_keys(j)) AS member FROM objs
), msg AS (
  SELECT 'message' AS level, member, {_kind("json_extract(j, '$.\"' || member || '\"')")} AS json_type FROM members
), arr AS (
  SELECT json_extract(j, '$.data') AS data FROM objs WHERE json_type(j, '$.data') = 'ARRAY'
), els AS (
  SELECT json_extract(data, '$[' || p.i || ']') AS e
  FROM arr, LATERAL (SELECT unnest(range(CAST(json_array_length(data) AS BIGINT))) AS i) p
), el_members AS (
  SELECT e, unnest(json_keys(e)) AS member FROM els WHERE json_type(e) = 'OBJECT'
), el AS (
  SELECT 'element' AS level, member, {_kind("json_extract(e, '$.\"' || member || '\"')")} AS json_type FROM el_members
)
SELECT level, member, json_type, count(*) AS n FROM (SELECT * FROM msg UNION ALL SELECT * FROM el) GROUP BY ALL"""

# Strict element rule: s a string, p and v numbers or decimal text, t an integer or integer text.
_WS = r"[ \t\n\x0B\f\r]"
_DECIMAL_TEXT = f"^{_WS}*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}*$"
_INTEGER_TEXT = f"^{_WS}*[+-]?[0-9]+{_WS}*$"


def _strict_number_ok(m: str) -> str:
    return f"""(json_type(e, '$.{m}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
        OR (json_type(e, '$.{m}') = 'VARCHAR' AND regexp_matches(json_extract_string(e, '$.{m}'), '{_DECIMAL_TEXT}')))"""


STRICT_ELEMENT_OK = f"""(json_type(e) = 'OBJECT' AND json_type(e, '$.s') = 'VARCHAR'
  AND {_strict_number_ok('p')} AND {_strict_number_ok('v')}
  AND ((json_type(e, '$.t') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$.t') AS BIGINT) IS NOT NULL)
       OR (json_type(e, '$.t') = 'VARCHAR' AND regexp_matches(json_extract_string(e, '$.t'), '{_INTEGER_TEXT}')
           AND TRY_CAST(trim(json_extract_string(e, '$.t'), ' \t\n\r') AS BIGINT) IS NOT NULL)))"""

PARSE_TRADES_STRICT_SQL = f"""WITH {COMPAT_TRADES_CTE.split(", flag AS (")[0]}
SELECT part AS "partition", off AS "offset", pos, json_extract_string(e, '$.s') AS symbol,
       TRY_CAST(trim(json_extract_string(e, '$.p')) AS DOUBLE) AS price,
       TRY_CAST(trim(json_extract_string(e, '$.v')) AS DOUBLE) AS volume,
       TRY_CAST(trim(json_extract_string(e, '$.t'), ' \t\n\r') AS BIGINT) AS trade_ms, arrival
FROM el WHERE {STRICT_ELEMENT_OK}"""

QUARANTINE_BAD_MESSAGES_SQL = f"""WITH r AS (
  SELECT "partition" AS part, "offset" AS off, TRY(decode(value)) AS txt FROM tick_messages
), o AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT'
                 THEN CAST(txt AS JSON) END AS j FROM r
), t AS (
  SELECT *, CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS typ,
         CASE WHEN json_type(j, '$.data') = 'ARRAY' THEN json_extract(j, '$.data') END AS data FROM o
), bad AS (
  SELECT part, off, bool_or(NOT coalesce({STRICT_ELEMENT_OK}, false)) AS any_bad
  FROM (SELECT part, off, json_extract(data, '$[' || p.i || ']') AS e
        FROM t, LATERAL (SELECT unnest(range(CAST(json_array_length(data) AS BIGINT))) AS i) p
        WHERE typ = 'trade') x
  GROUP BY part, off
), reasons AS (
  SELECT t.part, t.off, t.txt,
    CASE WHEN j IS NULL THEN 'not_json'
         WHEN typ IS NULL THEN 'no_type'
         WHEN typ <> 'trade' AND lower(typ) = 'trade' THEN 'type_case'
         WHEN typ = 'trade' AND (data IS NULL OR json_array_length(data) = 0) THEN 'bad_data'
         WHEN typ = 'trade' AND coalesce(bad.any_bad, false) THEN 'bad_element' END AS reason
  FROM t LEFT JOIN bad ON t.part = bad.part AND t.off = bad.off
)
SELECT part AS "partition", off AS "offset", reason, txt AS value FROM reasons WHERE reason IS NOT NULL"""

DEDUP_TRADES_SQL = f"""WITH firsts AS (
  SELECT value, arg_min("offset", ("partition", "offset")) AS off, arg_min("partition", ("partition", "offset")) AS part
  FROM tick_messages WHERE value IS NOT NULL GROUP BY value
), {COMPAT_TRADES_CTE.replace("FROM tick_messages", "FROM tick_messages m WHERE EXISTS (SELECT 1 FROM firsts f WHERE f.part = m.\"partition\" AND f.off = m.\"offset\")")}
SELECT * FROM compat_trades"""

WATCHLIST_MISMATCHES_SQL = f"""WITH {COMPAT_TRADES_CTE}, feed AS (SELECT DISTINCT symbol FROM compat_trades),
w AS (SELECT DISTINCT symbol FROM watchlist WHERE symbol NOT IN (SELECT symbol FROM feed WHERE symbol IS NOT NULL))
SELECT w.symbol, min(f.symbol) AS suggestion
FROM w LEFT JOIN feed f ON lower(trim(w.symbol)) = lower(trim(f.symbol))
GROUP BY w.symbol"""

RETURN_CORRELATION_TOP_SYMBOLS_SQL = f"""WITH bars AS ({OHLC_BARS_1M_SQL}), {COMPAT_TRADES_CTE}, top AS (
  SELECT symbol FROM compat_trades GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 10
), r AS (
  SELECT c.symbol, epoch_ms(c.bar_start) AS t, ln(c.close / p.close) AS ret
  FROM bars c JOIN bars p ON c.symbol = p.symbol AND epoch_ms(p.bar_start) = epoch_ms(c.bar_start) - 60000
  WHERE c.symbol IN (SELECT symbol FROM top) AND c.close > 0 AND p.close > 0
), pairs AS (
  SELECT a.symbol AS sym_a, b.symbol AS sym_b FROM top a JOIN top b ON a.symbol < b.symbol
), s AS (
  SELECT a.symbol AS sa, b.symbol AS sb, count(*) AS n,
         CASE WHEN count(*) >= 2 AND var_pop(a.ret) > 0 AND var_pop(b.ret) > 0 THEN corr(a.ret, b.ret) END AS corr
  FROM r a JOIN r b ON a.t = b.t AND a.symbol < b.symbol GROUP BY a.symbol, b.symbol
)
SELECT sym_a, sym_b, coalesce(s.n, 0) AS n, s.corr FROM pairs LEFT JOIN s ON s.sa = sym_a AND s.sb = sym_b"""

BATCH_LOAD_PROFILE_SQL = f"""WITH {COMPAT_TRADES_CTE}, r AS (
  SELECT epoch_us("timestamp") // 1000 - ((epoch_us("timestamp") // 1000) % 10000) AS b, count(*) AS n_records,
         CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS n_bytes
  FROM tick_messages GROUP BY 1
), t AS (
  SELECT epoch_us(arrival) // 1000 - ((epoch_us(arrival) // 1000) % 10000) AS b, count(*) AS n_trades,
         count(DISTINCT symbol) AS n_symbols
  FROM compat_trades GROUP BY 1
)
SELECT make_timestamp(r.b * 1000) AS interval_start, n_records, n_bytes, coalesce(n_trades, 0) AS n_trades,
       coalesce(n_symbols, 0) AS n_symbols
FROM r LEFT JOIN t ON r.b = t.b"""

FEED_PUBLISH_SQL = "SELECT CAST(NULL AS BLOB) AS key, value FROM tick_messages"

MESSAGE_STREAM_SQL = """SELECT "partition", "offset", "timestamp", TRY(decode(value)) AS value FROM tick_messages"""

TRADE_LANDING_STREAM_SQL = f"""WITH {COMPAT_TRADES_CTE}
SELECT "partition", "offset", pos, symbol, price, volume, trade_ms, CAST(make_timestamp(trade_ms * 1000) AS DATE) AS trade_date
FROM compat_trades"""

RUNNING_SYMBOL_AVERAGES_STREAM_SQL = f"""WITH {COMPAT_TRADES_CTE}
SELECT symbol, count(*) AS n, avg(price) AS avg_price, avg(volume) AS avg_volume FROM compat_trades GROUP BY symbol"""

OHLC_BARS_STREAM_UPSERT_SQL = OHLC_BARS_1M_SQL

STREAM_DISTINCT_MESSAGES_SQL = f"SELECT DISTINCT decode(value) AS value FROM ({TRADE_MESSAGES_ONLY_SQL.replace('SELECT \"partition\", \"offset\"', 'SELECT value')})"

EWMA_PRICE_SQL = f"""WITH RECURSIVE bars AS ({OHLC_BARS_1M_SQL}), o AS (
  SELECT symbol, bar_start, close, row_number() OVER (PARTITION BY symbol ORDER BY bar_start) AS i FROM bars
), e(symbol, i, bar_start, close, ewma) AS (
  SELECT symbol, i, bar_start, close, close FROM o WHERE i = 1
  UNION ALL
  SELECT o.symbol, o.i, o.bar_start, o.close, 0.1 * o.close + 0.9 * e.ewma
  FROM e JOIN o ON o.symbol = e.symbol AND o.i = e.i + 1
)
SELECT symbol, bar_start, close, ewma FROM e"""

QUARANTINE_REASONS_PER_MINUTE_SQL = f"""WITH q AS ({QUARANTINE_BAD_MESSAGES_SQL}), t AS (
  SELECT "partition", "offset", date_trunc('minute', CAST("timestamp" AS TIMESTAMP)) AS minute FROM tick_messages
)
SELECT t.minute, q.reason, count(*) AS n FROM q JOIN t USING ("partition", "offset") GROUP BY ALL"""

FILLED_MINUTE_PRICES_SQL = f"""WITH t AS ({PARSE_TRADES_STRICT_SQL}), bars AS (
  SELECT symbol, trade_ms - trade_ms % 60000 AS b, last(price ORDER BY trade_ms, "partition", "offset", pos) AS close, count(*) AS n
  FROM t WHERE trade_ms BETWEEN 0 AND 253402300799999 GROUP BY ALL
), grid AS (
  SELECT symbol, unnest(range(min(b), max(b) + 1, 60000)) AS m FROM bars GROUP BY symbol, b // 86400000
)
SELECT g.symbol, epoch_ms(m) AS minute, close, CASE WHEN m = b THEN n ELSE 0 END AS n, (m - b) // 60000 AS age_min
FROM grid g ASOF JOIN bars ON g.symbol = bars.symbol AND m >= b"""

BREAKOUT_BACKTEST_SQL = f"""WITH t AS ({PARSE_TRADES_STRICT_SQL}), bars AS (
  SELECT symbol, trade_ms - trade_ms % 60000 AS b, last(price ORDER BY trade_ms, "partition", "offset", pos) AS close
  FROM t WHERE trade_ms BETWEEN 0 AND 253402300799999 GROUP BY ALL HAVING close > 0
), o AS (
  SELECT symbol, b, close, lead(close) OVER w / close AS growth, row_number() OVER w AS i,
         max(close) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS hi, min(close) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS lo
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY b)
), s AS (SELECT *, CASE WHEN i > 20 AND close > hi THEN 1 WHEN i > 20 AND close < lo THEN 0 END AS signal FROM o
), h AS (SELECT *, coalesce(last_value(signal IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY b), 0) AS held FROM s
), r AS (SELECT *, lag(held, 1, 0) OVER (PARTITION BY symbol ORDER BY b) AS was FROM h)
SELECT symbol, count(*) AS n_bars, count(*) FILTER (WHERE held > was) AS n_buys,
       coalesce(product(growth) FILTER (WHERE held = 1), 1) AS rule_growth, arg_max(close, b) / arg_min(close, b) AS hold_growth
FROM r GROUP BY symbol"""

ORACLES = {
    "breakout_backtest": BREAKOUT_BACKTEST_SQL,
    "filled_minute_prices": FILLED_MINUTE_PRICES_SQL,
    "quarantine_reasons_per_minute": QUARANTINE_REASONS_PER_MINUTE_SQL,
    "ewma_price": EWMA_PRICE_SQL,
    "feed_publish": FEED_PUBLISH_SQL,
    "message_stream": MESSAGE_STREAM_SQL,
    "trade_landing_stream": TRADE_LANDING_STREAM_SQL,
    "running_symbol_averages_stream": RUNNING_SYMBOL_AVERAGES_STREAM_SQL,
    "ohlc_bars_stream_upsert": OHLC_BARS_STREAM_UPSERT_SQL,
    "stream_distinct_messages": STREAM_DISTINCT_MESSAGES_SQL,
    "batch_load_profile": BATCH_LOAD_PROFILE_SQL,
    "watchlist_mismatches": WATCHLIST_MISMATCHES_SQL,
    "return_correlation_top_symbols": RETURN_CORRELATION_TOP_SYMBOLS_SQL,
    "parse_trades_strict": PARSE_TRADES_STRICT_SQL,
    "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES_SQL,
    "dedup_trades": DEDUP_TRADES_SQL,
    "message_schema_census": MESSAGE_SCHEMA_CENSUS_SQL,
    "feed_symbol_drift": FEED_SYMBOL_DRIFT_SQL,
    "parse_trades_compat": PARSE_TRADES_COMPAT_SQL,
    "symbol_sums": SYMBOL_SUMS_SQL,
    "symbol_averages": SYMBOL_AVERAGES_SQL,
    "symbol_totals": SYMBOL_TOTALS_SQL,
    "tumbling_averages_10s": TUMBLING_AVERAGES_10S_SQL,
    "ohlc_bars_1m": OHLC_BARS_1M_SQL,
    "vwap_minute": VWAP_MINUTE_SQL,
    "daily_symbol_summary": DAILY_SYMBOL_SUMMARY_SQL,
    "venue_summary": VENUE_SUMMARY_SQL,
    "late_trade_report": LATE_TRADE_REPORT_SQL,
    "top_symbols_daily": TOP_SYMBOLS_DAILY_SQL,
    "top_movers_daily": TOP_MOVERS_DAILY_SQL,
    "watchlist_trades": WATCHLIST_TRADES_SQL,
    "watchlist_coverage": WATCHLIST_COVERAGE_SQL,
    "trade_messages_only": TRADE_MESSAGES_ONLY_SQL,
    "duplicate_message_groups": DUPLICATE_MESSAGE_GROUPS_SQL,
    "ingest_rate_per_partition": INGEST_RATE_PER_PARTITION_SQL,
    "offset_continuity_check": OFFSET_CONTINUITY_CHECK_SQL,
    "trade_gaps": TRADE_GAPS_SQL,
    "symbol_sessions": SYMBOL_SESSIONS_SQL,
    "price_spike_trades": PRICE_SPIKE_TRADES_SQL,
    "sliding_window_averages": SLIDING_WINDOW_AVERAGES_SQL,
    "minute_return_volatility": MINUTE_RETURN_VOLATILITY_SQL,
    "price_moving_average": PRICE_MOVING_AVERAGE_SQL,
}
