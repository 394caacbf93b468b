"""Named jobs over the keyed statistics table and its cleaned view."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.cells import measure
from tickflow.operators import stats as S
from tickflow.operators.known_stats import known_at_bars
from tickflow.plans.common import prepare, table, trades
from tickflow.plans.feed import stored_bars
from tickflow.sources import stats_store
from tickflow.session import fresh_folder
from tickflow.sources.files import read_written
from tickflow.tables import CATALOG_PREFIX, table_path

# Parameters of the cleaned view and reports.
CUTOFF = "2025-11-03T12:00:00.000"
MARKET = "ORVANE M"
CLEAN_VIEW = "stock_stats_clean"
STATS_TABLE = "stock_stats_external"
MERGE_VERSION_MARK = 1_762_387_200_000


def visible(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible stats table of a data folder's put log."""
    return S.stats_latest(table(spark, data_dir, "stock_stats"))


def stats_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible stats table: per key and cell, the newest written value."""
    return visible(spark, data_dir)


def stats_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole visible stats table as four strings: key, price, volume, timestamp."""
    return S.stats_scan(visible(spark, data_dir))


def stats_sql_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 rows in key order of the stats scan, queried through SQL."""
    return S.stats_preview(spark, visible(spark, data_dir), view="stats_scan", n=20)


def stats_denylist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible stats rows whose key is not denylisted (and not null)."""
    v = visible(spark, data_dir)
    return S.without_denylisted(v, table(spark, data_dir, "stats_denylist")).select(
        "rowkey", "totalPrice", "totalVolume", "timeStamp"
    )


def stats_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored statistics that a later put changed, with old and new value, to correct published reports."""
    return S.correction_log(table(spark, data_dir, "stock_stats"))


def stats_after_cutoff(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Visible stats rows whose timestamp text sorts after the cutoff."""
    return S.after_cutoff(visible(spark, data_dir), cutoff).select("rowkey", "totalPrice", "totalVolume", "timeStamp")


def clean_stats_view(spark: SparkSession, data_dir: str, view: str = CLEAN_VIEW, cutoff: str = CUTOFF) -> DataFrame:
    """Register the puts as an external table, define the cleaned view over it and return the view."""
    prepare(spark)
    if data_dir.startswith(CATALOG_PREFIX):
        # The put log is already a catalog table; the view is defined over it.
        puts = table(spark, data_dir, "stock_stats")
    else:
        puts = stats_store.register_external_table(spark, STATS_TABLE, table_path(data_dir, "stock_stats"))
    clean = S.clean_stats(S.stats_latest(puts), table(spark, data_dir, "stats_denylist"), cutoff)
    clean.createOrReplaceTempView(view)
    return spark.table(view)


def _clean_rows(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """The cleaned view's rows, built without catalog DDL."""
    puts = table(spark, data_dir, "stock_stats")
    return S.clean_stats(S.stats_latest(puts), table(spark, data_dir, "stats_denylist"), cutoff)


def _report(spark: SparkSession, data_dir: str, sql: str, market: str, cutoff: str) -> DataFrame:
    """Run a report over the cleaned rows, registered under a view name of this call only.

    No catalog DDL runs here, so reports started together in one session
    cannot race on the shared external table definition.
    """
    view = f"{CLEAN_VIEW}_{uuid.uuid4().hex[:8]}"
    _clean_rows(spark, data_dir, cutoff).createOrReplaceTempView(view)
    return S.report(spark, sql, view, market)


def market_rows(spark: SparkSession, data_dir: str, market: str = MARKET, cutoff: str = CUTOFF) -> DataFrame:
    """Cleaned-view rows whose key starts with the market pattern (the query behind every report sheet)."""
    return _report(spark, data_dir, S.MARKET_ROWS_SQL, market, cutoff)


def report_price_total(spark: SparkSession, data_dir: str, market: str = MARKET, cutoff: str = CUTOFF) -> DataFrame:
    """Report sheet 1: total of totalprice over the market's cleaned-view rows."""
    return _report(spark, data_dir, S.PRICE_TOTAL_SQL, market, cutoff)


def report_by_timestamp(spark: SparkSession, data_dir: str, market: str = MARKET, cutoff: str = CUTOFF) -> DataFrame:
    """Report sheet 2: price and volume sums per timestamp over the market's rows, in time order."""
    return _report(spark, data_dir, S.BY_TIMESTAMP_SQL, market, cutoff)


def report_price_series(spark: SparkSession, data_dir: str, market: str = MARKET, cutoff: str = CUTOFF) -> DataFrame:
    """Report sheet 3: distinct (timestamp, price) points of the market's rows, in time order."""
    return _report(spark, data_dir, S.PRICE_SERIES_SQL, market, cutoff)


def stats_key_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stats key split into symbol and time part, telling current keys from legacy ones."""
    return S.key_parts(visible(spark, data_dir))


def stats_stamp_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's variable-width write stamp read as a UTC timestamp."""
    return S.stamp_normalize(visible(spark, data_dir))


def stats_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unreadable and non-finite cells per stats column."""
    return S.quality_report(visible(spark, data_dir))


def stats_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and day, statistics of the stored batch averages in the cleaned view."""
    return S.daily_rollup(_clean_rows(spark, data_dir))


def stats_symbol_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent stored statistics row of each symbol."""
    return S.symbol_latest(visible(spark, data_dir))


def stats_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the visible rows into day partitions sorted by key, then switch the table to them."""
    root = fresh_folder(spark, "stats_compacted")
    location = stats_store.write_compacted(S.with_stat_date(visible(spark, data_dir)), root, "v1")
    stats_store.publish_version(spark, "stock_stats_compacted", location)
    return stats_store.read_compacted(spark, location)


def stats_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the puts above the version mark into the table resolved from the puts at or below it.

    The stored table is kept in key-hash buckets; the merge reads only the new
    puts (filter on the version reaches the scan) and rewrites only the
    buckets they touch.
    """
    puts = table(spark, data_dir, "stock_stats")
    root = fresh_folder(spark, "stats_merge")
    stats_store.write_bucketed(S.stats_latest(puts.where(F.col("cell_ts") <= MERGE_VERSION_MARK)), root + "/table")
    new_puts = table(spark, data_dir, "stock_stats").where(F.col("cell_ts") > MERGE_VERSION_MARK)
    stats_store.merge_into_bucketed(spark, root + "/table", new_puts, root + "/staging-1")
    schema = S.stats_latest(puts).withColumn("bucket", F.lit(0)).schema
    return read_written(spark, root + "/table", schema).select(
        "rowkey", "totalPrice", "totalVolume", "timeStamp", "cell_ts"
    )


def stats_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored stats rows checked key by key against averages recomputed from the feed."""
    recomputed = S.batch_averages(trades(spark, data_dir), 10_000)
    return S.reconcile(recomputed, visible(spark, data_dir))


def stats_put_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the delay between an interval's end and the first write of its stats row."""
    return S.put_latency(table(spark, data_dir, "stock_stats"))


def stats_interval_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 10-second arrival interval with trades: symbols traded and how many got a stored stats row."""
    recomputed = S.batch_averages(trades(spark, data_dir), 10_000)
    return S.interval_completeness(recomputed, visible(spark, data_dir))


def stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps that a stream outage left in the stats table from the retained topic; stored rows stay as they are."""
    table_path = fresh_folder(spark, "stats_backfill")
    visible(spark, data_dir).write.parquet(table_path + "/origin=stored")
    backfill_table(spark, table_path, trades(spark, data_dir))
    rows = spark.read.schema(f"{stats_store.STATS_DDL_COLUMNS}, origin string").parquet(table_path)
    return rows.select("rowkey", "origin", measure(F.col("totalPrice")).alias("totalprice"), measure(F.col("totalVolume")).alias("totalvolume"), "timeStamp")


def backfill_table(spark: SparkSession, table_path: str, feed: DataFrame) -> None:
    """Append the batch averages of the trades in ``feed`` that the stats table lacks.  A second run appends nothing."""
    stored = S.stats_latest(stats_store.read_puts(spark, table_path))
    S.missing_stats(feed, stored).write.mode("append").parquet(table_path + "/origin=backfilled")


def stats_key_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move statistics stored under the older key shape to the current one, so a symbol's history has one kind of key."""
    table_path = fresh_folder(spark, "stats_key_migration")
    visible(spark, data_dir).write.parquet(table_path + "/origin=stored")
    migrate_keys(spark, table_path, table(spark, data_dir, "stats_denylist"))
    puts, moves = stats_store.read_puts(spark, table_path), moved_keys(spark, table_path)
    sources = moves.groupBy("rowkey").agg(F.max("moved_from").alias("moved_from"))
    rows = S.stats_latest(S.without_moved(puts, moves)).join(sources, "rowkey", "left")
    return rows.select("rowkey", "totalPrice", "totalVolume", "timeStamp", "moved_from")


def moved_keys(spark: SparkSession, table_path: str) -> DataFrame:
    """moved_from, rowkey and cell_ts of the rows of a stats table that have got another key.  Puts under the older key no longer count."""
    return read_written(spark, table_path + "_moved_keys", "moved_from string, rowkey string, cell_ts bigint")


def migrate_keys(spark: SparkSession, table_path: str, denylist: DataFrame) -> None:
    """Give rows with older keys current ones.  A second run moves nothing, and one that broke off can be repeated.

    The new rows are stored first.  Only then are the older keys marked as moved, so a reader always finds a row.
    """
    current = S.stats_latest(S.without_moved(stats_store.read_puts(spark, table_path), moved_keys(spark, table_path)))
    moves = S.key_moves(current, denylist)
    folder = f"{table_path}/origin=moved-{uuid.uuid4().hex[:12]}"
    moves.write.parquet(folder)
    stored = read_written(spark, folder, moves.schema).select("moved_from", "rowkey", "cell_ts")
    stored.write.mode("append").parquet(table_path + "_moved_keys")


def stats_known_at_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each one-minute bar with the stored statistics known when it began: training data that never sees the future."""
    return known_at_bars(stored_bars(spark, data_dir), table(spark, data_dir, "stock_stats"))
