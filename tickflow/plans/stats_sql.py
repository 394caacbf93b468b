"""DuckDB statements of what the statistics-table jobs return (test oracles, not used by the jobs)."""

from __future__ import annotations

from tickflow.plans import feed_sql

# Visible table: per key and cell, the value of the newest put that wrote it.
STATS_LATEST_CTE = """
visible AS (
  SELECT rowkey,
         arg_max(totalPrice, cell_ts) FILTER (WHERE totalPrice IS NOT NULL) AS totalPrice,
         arg_max(totalVolume, cell_ts) FILTER (WHERE totalVolume IS NOT NULL) AS totalVolume,
         arg_max(timeStamp, cell_ts) FILTER (WHERE timeStamp IS NOT NULL) AS timeStamp,
         max(cell_ts) AS cell_ts
  FROM stock_stats GROUP BY rowkey
)"""

CLEAN_VIEW_CTE = STATS_LATEST_CTE + """, clean AS (
  SELECT rowkey, TRY_CAST(trim(totalPrice) AS DOUBLE) AS totalprice, TRY_CAST(trim(totalVolume) AS DOUBLE) AS totalvolume,
         timeStamp AS timestamp
  FROM visible
  WHERE rowkey IS NOT NULL AND timeStamp IS NOT NULL AND timeStamp > '2025-11-03T12:00:00.000'
    AND rowkey NOT IN (SELECT rowkey FROM stats_denylist WHERE rowkey IS NOT NULL)
)"""

STATS_LATEST_SQL = f"WITH {STATS_LATEST_CTE} SELECT * FROM visible"

STATS_CORRECTION_LOG_SQL = """
WITH written AS (
  SELECT DISTINCT rowkey, 'totalPrice' AS cell, cell_ts, totalPrice AS v FROM stock_stats
  UNION ALL SELECT DISTINCT rowkey, 'totalVolume', cell_ts, totalVolume FROM stock_stats
  UNION ALL SELECT DISTINCT rowkey, 'timeStamp', cell_ts, timeStamp FROM stock_stats
), o AS (
  SELECT *, lag(v) OVER (PARTITION BY rowkey, cell ORDER BY cell_ts) AS old FROM written WHERE v IS NOT NULL
)
SELECT rowkey, cell, cell_ts, old AS old_value, v AS new_value FROM o WHERE old <> v"""

STATS_SCAN_SQL = f"""WITH {STATS_LATEST_CTE}
SELECT rowkey AS key, totalPrice AS price, totalVolume AS volume, timeStamp AS timestamp FROM visible"""

STATS_SQL_PREVIEW_SQL = f"""WITH {STATS_LATEST_CTE}
SELECT rowkey AS key, totalPrice AS price, totalVolume AS volume, timeStamp AS timestamp FROM visible
ORDER BY rowkey LIMIT 20"""

STATS_DENYLIST_FILTER_SQL = f"""WITH {STATS_LATEST_CTE}
SELECT rowkey, totalPrice, totalVolume, timeStamp FROM visible
WHERE rowkey IS NOT NULL AND rowkey NOT IN (SELECT rowkey FROM stats_denylist WHERE rowkey IS NOT NULL)"""

STATS_AFTER_CUTOFF_SQL = f"""WITH {STATS_LATEST_CTE}
SELECT rowkey, totalPrice, totalVolume, timeStamp FROM visible
WHERE timeStamp IS NOT NULL AND timeStamp > '2025-11-03T12:00:00.000'"""

CLEAN_STATS_VIEW_SQL = f"WITH {CLEAN_VIEW_CTE} SELECT * FROM clean"

MARKET_ROWS_SQL = f"WITH {CLEAN_VIEW_CTE} SELECT * FROM clean WHERE rowkey LIKE 'ORVANE M' || '%'"

REPORT_PRICE_TOTAL_SQL = f"""WITH {CLEAN_VIEW_CTE}
SELECT sum(totalprice) AS total_price FROM clean WHERE rowkey LIKE 'ORVANE M' || '%'"""

REPORT_BY_TIMESTAMP_SQL = f"""WITH {CLEAN_VIEW_CTE}
SELECT timestamp, sum(totalprice) AS sum_price, sum(totalvolume) AS sum_volume
FROM clean WHERE rowkey LIKE 'ORVANE M' || '%' GROUP BY timestamp ORDER BY timestamp"""

REPORT_PRICE_SERIES_SQL = f"""WITH {CLEAN_VIEW_CTE}
SELECT DISTINCT timestamp, totalprice, 'ORVANE M' AS market
FROM clean WHERE rowkey LIKE 'ORVANE M' || '%' ORDER BY timestamp"""

STATS_KEY_PARTS_SQL = f"""WITH {STATS_LATEST_CTE}
SELECT rowkey,
  CASE WHEN strpos(rowkey, '|') > 0 THEN 'pipe' WHEN regexp_matches(rowkey, '^(?s:.*)-[0-9]+$') THEN 'legacy' ELSE 'other' END AS shape,
  CASE WHEN strpos(rowkey, '|') > 0 THEN split_part(rowkey, '|', 1)
       WHEN regexp_matches(rowkey, '^(?s:.*)-[0-9]+$') THEN regexp_extract(rowkey, '^((?s:.*))-[0-9]+$', 1)
       ELSE rowkey END AS symbol,
  CASE WHEN strpos(rowkey, '|') > 0 THEN substr(rowkey, strpos(rowkey, '|') + 1) END AS stamp,
  CASE WHEN strpos(rowkey, '|') = 0 AND regexp_matches(rowkey, '^(?s:.*)-[0-9]+$')
       THEN TRY_CAST(regexp_extract(rowkey, '-([0-9]+)$', 1) AS BIGINT) END AS epoch_ms
FROM visible"""

STATS_UPSERT_MERGE_SQL = STATS_LATEST_SQL


def _stamp(col: str) -> str:
    """DuckDB reading of a write stamp as a UTC timestamp (null for any other form or an invalid time)."""
    pat = r"'^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.([0-9]{1,9}))?)?$'"

    def g(i: int) -> str:
        return f"regexp_extract({col}, {pat}, {i})"

    sec = f"coalesce(nullif({g(5)}, ''), '00')"
    micros = f"CAST(rpad(substr({g(7)}, 1, 6), 6, '0') AS BIGINT)"
    return (
        f"CASE WHEN regexp_matches({col}, {pat}) AND CAST({g(2)} AS INT) < 24 AND CAST({g(3)} AS INT) < 60 "
        f"AND CAST({sec} AS INT) < 60 THEN "
        f"TRY_CAST({g(1)} || ' ' || {g(2)} || ':' || {g(3)} || ':' || {sec} AS TIMESTAMP) "
        f"+ to_microseconds({micros}) END"
    )


STATS_STAMP_NORMALIZE_SQL = f"""WITH {STATS_LATEST_CTE}
SELECT rowkey, timeStamp, {_stamp('timeStamp')} AS ts FROM visible"""

STATS_COMPACTION_SQL = f"""WITH {STATS_LATEST_CTE}
SELECT rowkey, totalPrice, totalVolume, timeStamp, CAST({_stamp('timeStamp')} AS DATE) AS stat_date FROM visible"""

STATS_SYMBOL_LATEST_SQL = f"""WITH {STATS_LATEST_CTE}, r AS (
  SELECT split_part(rowkey, '|', 1) AS symbol, rowkey, {_stamp('timeStamp')} AS ts, totalPrice, totalVolume
  FROM visible WHERE strpos(rowkey, '|') > 0
)
SELECT symbol, arg_max(rowkey, (ts, rowkey)) AS rowkey, max(ts) AS ts,
       arg_max(totalPrice, (ts, rowkey)) AS totalPrice, arg_max(totalVolume, (ts, rowkey)) AS totalVolume
FROM r WHERE ts IS NOT NULL GROUP BY symbol"""

STATS_DAILY_ROLLUP_SQL = f"""WITH {CLEAN_VIEW_CTE}, r AS (
  SELECT split_part(rowkey, '|', 1) AS symbol, CAST({_stamp('timestamp')} AS DATE) AS stat_date,
         CASE WHEN isfinite(totalprice) THEN totalprice END AS p, CASE WHEN isfinite(totalvolume) THEN totalvolume END AS v
  FROM clean WHERE strpos(rowkey, '|') > 0 AND {_stamp('timestamp')} IS NOT NULL
)
SELECT symbol, stat_date, count(*) AS n_rows, avg(p) AS avg_price, min(p) AS min_price, max(p) AS max_price,
       avg(v) AS avg_volume
FROM r GROUP BY ALL"""

STATS_QUALITY_REPORT_SQL = f"""WITH {STATS_LATEST_CTE}, m AS (
  SELECT totalPrice, totalVolume, timeStamp, TRY_CAST(trim(totalPrice) AS DOUBLE) AS p,
         TRY_CAST(trim(totalVolume) AS DOUBLE) AS v, {_stamp('timeStamp')} AS ts
  FROM visible
)
SELECT 'totalPrice' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE totalPrice IS NULL) AS n_null,
       count(*) FILTER (WHERE totalPrice IS NOT NULL AND p IS NULL) AS n_bad,
       count(*) FILTER (WHERE p IS NOT NULL AND NOT isfinite(p)) AS n_nonfinite FROM m
UNION ALL
SELECT 'totalVolume', count(*), count(*) FILTER (WHERE totalVolume IS NULL),
       count(*) FILTER (WHERE totalVolume IS NOT NULL AND v IS NULL),
       count(*) FILTER (WHERE v IS NOT NULL AND NOT isfinite(v)) FROM m
UNION ALL
SELECT 'timeStamp', count(*), count(*) FILTER (WHERE timeStamp IS NULL),
       count(*) FILTER (WHERE timeStamp IS NOT NULL AND ts IS NULL), 0 FROM m"""

STATS_RECONCILE_SQL = f"""WITH {STATS_LATEST_CTE}, {feed_sql.COMPAT_TRADES_CTE}, b AS (
  SELECT symbol, epoch_us(arrival) // 1000 - ((epoch_us(arrival) // 1000) % 10000) + 10000 AS end_ms,
         avg(price) AS ap, avg(volume) AS av
  FROM compat_trades GROUP BY ALL
), recomputed AS (
  SELECT symbol || '|' || strftime(make_timestamp(end_ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') AS rowkey, ap, av FROM b
), stored AS (
  SELECT rowkey, TRY_CAST(trim(totalPrice) AS DOUBLE) AS sp, TRY_CAST(trim(totalVolume) AS DOUBLE) AS sv
  FROM visible WHERE strpos(rowkey, '|') > 0
)
SELECT coalesce(r.rowkey, s.rowkey) AS rowkey,
  CASE WHEN s.rowkey IS NULL THEN 'missing' WHEN r.rowkey IS NULL THEN 'extra'
       WHEN sp IS NOT NULL AND sv IS NOT NULL AND abs(ap - sp) <= 1e-9 * greatest(abs(ap), abs(sp))
            AND abs(av - sv) <= 1e-9 * greatest(abs(av), abs(sv)) THEN 'match'
       ELSE 'differ' END AS status
FROM recomputed r FULL OUTER JOIN stored s ON r.rowkey = s.rowkey"""

STATS_INTERVAL_COMPLETENESS_SQL = f"""WITH {STATS_LATEST_CTE}, {feed_sql.COMPAT_TRADES_CTE}, b AS (
  SELECT DISTINCT symbol, epoch_us(arrival) // 1000 - ((epoch_us(arrival) // 1000) % 10000) + 10000 AS end_ms
  FROM compat_trades
), r AS (
  SELECT strftime(make_timestamp(end_ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') AS interval_end,
         symbol || '|' || strftime(make_timestamp(end_ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') AS rowkey FROM b
)
SELECT interval_end, count(*) AS n_symbols, count(v.rowkey) AS n_stored, count(*) - count(v.rowkey) AS n_missing
FROM r LEFT JOIN visible v USING (rowkey) GROUP BY interval_end"""

STATS_KEY_MIGRATION_SQL = f"""WITH {STATS_LATEST_CTE}, k AS (
  SELECT *, TRY_CAST(regexp_extract(rowkey, '-([1-9][0-9]*)$', 1) AS BIGINT) AS ms FROM visible
  WHERE strpos(rowkey, '|') = 0 AND rowkey NOT IN (SELECT rowkey FROM stats_denylist WHERE rowkey IS NOT NULL)
), m AS (
  SELECT rowkey AS moved_from, totalPrice AS p, totalVolume AS v, timeStamp AS t, regexp_replace(rowkey, '-[0-9]+$', '') AS symbol,
         left(strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S.%g'), CASE WHEN ms % 60000 = 0 THEN 16 WHEN ms % 1000 = 0 THEN 19 ELSE 23 END) AS stamp
  FROM k WHERE ms <= 253402300799999
), stay AS (SELECT * FROM visible WHERE rowkey NOT IN (SELECT moved_from FROM m))
SELECT coalesce(s.rowkey, symbol || '|' || stamp) AS rowkey, coalesce(s.totalPrice, p) AS totalPrice, coalesce(s.totalVolume, v) AS totalVolume,
       coalesce(s.timeStamp, t, stamp) AS timeStamp, moved_from
FROM stay s FULL JOIN m ON s.rowkey = symbol || '|' || stamp"""

STATS_KNOWN_AT_BAR_SQL = f"""WITH t AS ({feed_sql.PARSE_TRADES_STRICT_SQL}), bars AS (
  SELECT symbol, trade_ms - trade_ms % 60000 AS b, last(price ORDER BY trade_ms, "partition", "offset", pos) AS close
  FROM t WHERE trade_ms BETWEEN 0 AND 253402300799999 GROUP BY ALL
), puts AS (SELECT DISTINCT split_part(rowkey, '|', 1) AS symbol, * FROM stock_stats WHERE strpos(rowkey, '|') > 0
), states AS (
  SELECT symbol, rowkey, cell_ts, lead(cell_ts, 1, 9223372036854775807) OVER w AS until, last_value(totalPrice IGNORE NULLS) OVER w AS p,
         last_value(totalVolume IGNORE NULLS) OVER w AS v, last_value(timeStamp IGNORE NULLS) OVER w AS s
  FROM puts WINDOW w AS (PARTITION BY rowkey ORDER BY cell_ts)
), stamped AS (SELECT *, {_stamp('s')} AS ts FROM states
), found AS (
  SELECT bars.symbol, b, arg_max(st, (ts, rowkey)) AS k FROM bars JOIN stamped st ON st.symbol = bars.symbol AND cell_ts <= b AND b < until
  WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT bars.symbol, epoch_ms(bars.b) AS bar_start, close, k.rowkey AS known_key, k.ts AS known_at, TRY_CAST(trim(k.p) AS DOUBLE) AS known_price,
       TRY_CAST(trim(k.v) AS DOUBLE) AS known_volume
FROM bars LEFT JOIN found ON found.symbol = bars.symbol AND found.b = bars.b"""

ORACLES = {
    "stats_key_migration": STATS_KEY_MIGRATION_SQL,
    "stats_known_at_bar": STATS_KNOWN_AT_BAR_SQL,
    "stats_correction_log": STATS_CORRECTION_LOG_SQL,
    "stats_interval_completeness": STATS_INTERVAL_COMPLETENESS_SQL,
    "stats_reconcile": STATS_RECONCILE_SQL,
    "stats_latest": STATS_LATEST_SQL,
    "stats_scan": STATS_SCAN_SQL,
    "stats_sql_preview": STATS_SQL_PREVIEW_SQL,
    "stats_denylist_filter": STATS_DENYLIST_FILTER_SQL,
    "stats_after_cutoff": STATS_AFTER_CUTOFF_SQL,
    "clean_stats_view": CLEAN_STATS_VIEW_SQL,
    "market_rows": MARKET_ROWS_SQL,
    "report_price_total": REPORT_PRICE_TOTAL_SQL,
    "report_by_timestamp": REPORT_BY_TIMESTAMP_SQL,
    "report_price_series": REPORT_PRICE_SERIES_SQL,
    "stats_key_parts": STATS_KEY_PARTS_SQL,
    "stats_upsert_merge": STATS_UPSERT_MERGE_SQL,
    "stats_stamp_normalize": STATS_STAMP_NORMALIZE_SQL,
    "stats_compaction": STATS_COMPACTION_SQL,
    "stats_symbol_latest": STATS_SYMBOL_LATEST_SQL,
    "stats_daily_rollup": STATS_DAILY_ROLLUP_SQL,
    "stats_quality_report": STATS_QUALITY_REPORT_SQL,
}
