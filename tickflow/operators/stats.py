"""The keyed statistics table: resolving puts, the cleaned view and its reports.

The table is stored as a log of puts (``rowkey``, three string cells and the
put's version ``cell_ts``; a null cell was not written by that put).  The
visible table keeps, per key and cell, the newest written value - resolved
with one partially aggregated ``max_by`` per cell, never a window over a key's
puts.  Reports run as Spark SQL over a named view with the market pattern
bound as a parameter, never spliced into SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions import cells as C

CELLS = ["totalPrice", "totalVolume", "timeStamp"]


def _newest(cell: str) -> Column:
    return F.max_by(F.col(cell), F.when(F.col(cell).isNotNull(), F.col("cell_ts"))).alias(cell)


def stats_latest(puts: DataFrame) -> DataFrame:
    """One row per rowkey: each cell from the newest put that wrote it, and the newest version."""
    return puts.groupBy("rowkey").agg(*[_newest(c) for c in CELLS], F.max("cell_ts").alias("cell_ts"))


def correction_log(puts: DataFrame) -> DataFrame:
    """Every written cell value that differs from the one written just before it, with the old value.

    A null cell was not written.  Copies of a put follow one another and hold
    equal values, so they give no row of their own.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("cell"), F.col(c).alias("new_value")) for c in CELLS])).alias("c")
    written = puts.select("rowkey", "cell_ts", cells).select("rowkey", "c.cell", "cell_ts", "c.new_value").where("new_value IS NOT NULL")
    before = F.lag("new_value").over(Window.partitionBy("rowkey", "cell").orderBy("cell_ts"))
    changed = written.withColumn("old_value", before).where("old_value != new_value")
    return changed.select("rowkey", "cell", "cell_ts", "old_value", "new_value")


def stats_scan(visible: DataFrame) -> DataFrame:
    """The visible table as four strings: key, price, volume, timestamp."""
    return visible.select(
        F.col("rowkey").alias("key"),
        F.col("totalPrice").alias("price"),
        F.col("totalVolume").alias("volume"),
        F.col("timeStamp").alias("timestamp"),
    )


def without_denylisted(visible: DataFrame, denylist: DataFrame) -> DataFrame:
    """Rows with a non-null key equal to no listed key (a left anti join; the list is deduplicated first)."""
    deny = denylist.where(F.col("rowkey").isNotNull()).select("rowkey").distinct()
    return visible.where(F.col("rowkey").isNotNull()).join(deny, on="rowkey", how="left_anti")


def after_cutoff(visible: DataFrame, cutoff: str) -> DataFrame:
    """Rows whose timeStamp text sorts strictly after ``cutoff`` in binary order (never parsed as a time)."""
    return visible.where(F.col("timeStamp").isNotNull() & (F.col("timeStamp") > F.lit(cutoff)))


def clean_stats(visible: DataFrame, denylist: DataFrame, cutoff: str) -> DataFrame:
    """The cleaned view: measures as doubles, denylisted and null keys removed, rows after the cutoff."""
    kept = after_cutoff(without_denylisted(visible, denylist), cutoff)
    return kept.select(
        "rowkey",
        C.measure(F.col("totalPrice")).alias("totalprice"),
        C.measure(F.col("totalVolume")).alias("totalvolume"),
        F.col("timeStamp").alias("timestamp"),
    )


# Report queries over the cleaned view.  The view name and market pattern are bound parameters.
MARKET_ROWS_SQL = """
SELECT rowkey, totalprice, totalvolume, timestamp
FROM IDENTIFIER(:view)
WHERE rowkey LIKE concat(:market, '%')
"""

PRICE_TOTAL_SQL = """
SELECT sum(totalprice) AS total_price
FROM IDENTIFIER(:view)
WHERE rowkey LIKE concat(:market, '%')
"""

BY_TIMESTAMP_SQL = """
SELECT timestamp, sum(totalprice) AS sum_price, sum(totalvolume) AS sum_volume
FROM IDENTIFIER(:view)
WHERE rowkey LIKE concat(:market, '%')
GROUP BY timestamp
ORDER BY timestamp
"""

PRICE_SERIES_SQL = """
SELECT DISTINCT timestamp, totalprice, :market AS market
FROM IDENTIFIER(:view)
WHERE rowkey LIKE concat(:market, '%')
ORDER BY timestamp
"""

PREVIEW_SQL = "SELECT * FROM IDENTIFIER(:view) ORDER BY key LIMIT :n"


def report(spark: SparkSession, sql: str, view: str, market: str = "IC") -> DataFrame:
    """Run one report statement over a cleaned view with the market pattern bound as a parameter."""
    return spark.sql(sql, args={"view": view, "market": market})


def stats_preview(spark: SparkSession, visible: DataFrame, view: str = "stats_scan", n: int = 20) -> DataFrame:
    """Register the scan as a SQL view and return its first ``n`` rows in key order (a distributed top-n)."""
    stats_scan(visible).createOrReplaceTempView(view)
    return spark.sql(PREVIEW_SQL, args={"view": view, "n": n})


def key_parts(visible: DataFrame) -> DataFrame:
    """Each row key split into shape, symbol, stamp and legacy epoch milliseconds."""
    rk = F.col("rowkey")
    return visible.select(
        "rowkey",
        C.key_shape(rk).alias("shape"),
        C.key_symbol(rk).alias("symbol"),
        C.key_stamp(rk).alias("stamp"),
        C.key_epoch_ms(rk).alias("epoch_ms"),
    )


def stamp_normalize(visible: DataFrame) -> DataFrame:
    """Each row's write stamp read as a UTC timestamp (null when it does not read)."""
    return visible.select("rowkey", "timeStamp", C.stamp_to_timestamp(F.col("timeStamp")).alias("ts"))


def quality_report(visible: DataFrame) -> DataFrame:
    """Per cell column: rows, null cells, unreadable cells and non-finite measures (one pass, then unpivot)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in ["totalPrice", "totalVolume"]:
        m = C.measure(F.col(c))
        aggs += [
            F.count(F.when(F.col(c).isNull(), True)).alias(f"{c}_null"),
            F.count(F.when(F.col(c).isNotNull() & m.isNull(), True)).alias(f"{c}_bad"),
            F.count(F.when(m.isNotNull() & ~C.is_finite(m), True)).alias(f"{c}_nonfinite"),
        ]
    ts = C.stamp_to_timestamp(F.col("timeStamp"))
    aggs += [
        F.count(F.when(F.col("timeStamp").isNull(), True)).alias("timeStamp_null"),
        F.count(F.when(F.col("timeStamp").isNotNull() & ts.isNull(), True)).alias("timeStamp_bad"),
        F.lit(0).cast("bigint").alias("timeStamp_nonfinite"),
    ]
    one = visible.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col("n_rows").alias("n_rows"),
                    F.col(f"{c}_null").alias("n_null"),
                    F.col(f"{c}_bad").alias("n_bad"),
                    F.col(f"{c}_nonfinite").alias("n_nonfinite"),
                )
                for c in CELLS
            ]
        )
    )
    return one.select(rows.alias("r")).select("r.*")


def daily_rollup(clean: DataFrame) -> DataFrame:
    """Per symbol and UTC day: rows and finite-value price/volume statistics of the cleaned view."""
    rk = F.col("rowkey")
    ts = C.stamp_to_timestamp(F.col("timestamp"))
    rows = clean.where(C.key_shape(rk) == "pipe").select(
        C.key_symbol(rk).alias("symbol"), ts.alias("ts"), "totalprice", "totalvolume"
    ).where(F.col("ts").isNotNull())
    rows = rows.withColumn("stat_date", C.epoch_ms_to_date(F.unix_millis("ts")))
    fp = F.when(C.is_finite(F.col("totalprice")), F.col("totalprice"))
    fv = F.when(C.is_finite(F.col("totalvolume")), F.col("totalvolume"))
    return rows.groupBy("symbol", "stat_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(fp).alias("avg_price"),
        F.min(fp).alias("min_price"),
        F.max(fp).alias("max_price"),
        F.avg(fv).alias("avg_volume"),
    )


def symbol_latest(visible: DataFrame) -> DataFrame:
    """Per symbol, the visible row with the greatest readable stamp (ties: greatest rowkey)."""
    rk = F.col("rowkey")
    rows = visible.where(C.key_shape(rk) == "pipe").select(
        C.key_symbol(rk).alias("symbol"),
        "rowkey",
        C.stamp_to_timestamp(F.col("timeStamp")).alias("ts"),
        "totalPrice",
        "totalVolume",
    ).where(F.col("ts").isNotNull())
    best = rows.groupBy("symbol").agg(
        F.max_by(F.struct("rowkey", "ts", "totalPrice", "totalVolume"), F.struct("ts", "rowkey")).alias("r")
    )
    return best.select("symbol", "r.rowkey", "r.ts", "r.totalPrice", "r.totalVolume")


def with_stat_date(visible: DataFrame) -> DataFrame:
    """Visible rows with the UTC date of their write stamp (null when it does not read)."""
    ts = C.stamp_to_timestamp(F.col("timeStamp"))
    return visible.select(
        "rowkey", "totalPrice", "totalVolume", "timeStamp", C.epoch_ms_to_date(F.unix_millis(ts)).alias("stat_date")
    )


def merge_puts(stored: DataFrame, new_puts: DataFrame) -> DataFrame:
    """Merge new puts into a resolved table: per key and cell the highest written version wins.

    The stored rows take part as puts carrying their own version, so merging
    the same new puts again yields the same table.
    """
    cols = ["rowkey", *CELLS, "cell_ts"]
    return stats_latest(stored.select(*cols).unionByName(new_puts.select(*cols)))


def batch_averages(trades: DataFrame, interval_ms: int = 10_000, *more: str) -> DataFrame:
    """Stats rows of the micro-batch job: per arrival interval and symbol, mean price and volume as text.

    The interval end, written ``yyyy-MM-ddTHH:mm:ss.SSS`` in UTC, is both the
    ``timeStamp`` cell and the time part of ``rowkey``.  ``more`` may name ``symbol`` and ``end_ms``, to keep them as columns.
    """
    arrival_ms = F.unix_millis(F.col("arrival"))
    start = arrival_ms - F.pmod(arrival_ms, F.lit(interval_ms).cast("bigint"))
    agg = trades.groupBy((start + interval_ms).alias("end_ms"), "symbol").agg(
        F.avg("price").alias("avg_price"), F.avg("volume").alias("avg_volume")
    )
    return stats_rows(agg, F.col("end_ms"), *more)


def stats_rows(averages: DataFrame, end_ms: Column, *more: str) -> DataFrame:
    """Averages (symbol, avg_price, avg_volume) to stats cells stamped with an epoch-ms interval end; columns named in ``more`` pass through."""
    stamp = F.date_format(F.timestamp_millis(end_ms), C.STAMP_FORMAT)
    return averages.select(
        C.row_key(F.col("symbol"), stamp).alias("rowkey"),
        C.double_text(F.col("avg_price")).alias("totalPrice"),
        C.double_text(F.col("avg_volume")).alias("totalVolume"),
        stamp.alias("timeStamp"),
        *more,
    )


def reconcile(recomputed: DataFrame, visible: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Compare recomputed stats rows with stored pipe-shaped rows key by key.

    ``missing``: only recomputed; ``extra``: only stored; ``match``: both
    measures read as numbers and agree within ``rel_tol``; ``differ`` otherwise.
    """
    stored = visible.where(C.key_shape(F.col("rowkey")) == "pipe").select(
        "rowkey", C.measure(F.col("totalPrice")).alias("sp"), C.measure(F.col("totalVolume")).alias("sv"), F.lit(True).alias("in_s")
    )
    fresh = recomputed.select(
        "rowkey", C.measure(F.col("totalPrice")).alias("rp"), C.measure(F.col("totalVolume")).alias("rv"), F.lit(True).alias("in_r")
    )
    j = fresh.join(stored, on="rowkey", how="full_outer")

    def close(a: str, b: str) -> Column:
        return (
            F.col(a).isNotNull()
            & F.col(b).isNotNull()
            & (F.abs(F.col(a) - F.col(b)) <= F.lit(rel_tol) * F.greatest(F.abs(F.col(a)), F.abs(F.col(b))))
        )

    status = (
        F.when(F.col("in_s").isNull(), F.lit("missing"))
        .when(F.col("in_r").isNull(), F.lit("extra"))
        .when(F.coalesce(close("rp", "sp") & close("rv", "sv"), F.lit(False)), F.lit("match"))
        .otherwise(F.lit("differ"))
    )
    return j.select("rowkey", status.alias("status"))


def put_latency(puts: DataFrame, late_ms: int = 10_000) -> DataFrame:
    """Per symbol: how long after the stamped interval end each key was first written.

    The lag of a key is its first put's version (cell_ts) minus the time its
    stamp names; keys whose stamp does not read are skipped.
    """
    first = puts.where(C.key_shape(F.col("rowkey")) == "pipe").groupBy("rowkey").agg(
        F.min("cell_ts").alias("first_ms")
    )
    stamp_ms = F.unix_millis(C.stamp_to_timestamp(C.key_stamp(F.col("rowkey"))))
    lags = first.select(C.key_symbol(F.col("rowkey")).alias("symbol"), (F.col("first_ms") - stamp_ms).alias("lag_ms"))
    lags = lags.where(F.col("lag_ms").isNotNull())
    return lags.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("lag_ms", 0.5, 1_000).alias("p50_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count(F.when(F.col("lag_ms") > late_ms, True)).alias("n_late"),
    )


def interval_completeness(recomputed: DataFrame, visible: DataFrame) -> DataFrame:
    """Per stamped interval of the recomputed batch rows: symbols traded, and how many have a stored row."""
    stored = visible.select("rowkey", F.lit(True).alias("stored"))
    j = recomputed.select("rowkey", "timeStamp").join(stored, "rowkey", "left")
    return j.groupBy(F.col("timeStamp").alias("interval_end")).agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.count("stored").alias("n_stored"),
        (F.count(F.lit(1)) - F.count("stored")).alias("n_missing"),
    )


def missing_stats(trades: DataFrame, visible: DataFrame, interval_ms: int = 10_000) -> DataFrame:
    """Puts for the batch averages of ``trades`` that the table of ``visible`` rows lacks.

    A batch is there if its key is stored, or if a row of its symbol is stamped
    less than an interval after the batch's end, as rows stamped when written are.  Batches end at multiples of
    the interval, so such a stamp rounded down is the batch's end, and both tests are joins on equal values.
    """
    batches = batch_averages(trades, interval_ms, "symbol", "end_ms")
    stamp = F.unix_millis(C.stamp_to_timestamp(C.key_stamp(F.col("rowkey"))))
    stamped = visible.where(C.key_shape(F.col("rowkey")) == "pipe").select(
        C.key_symbol(F.col("rowkey")).alias("symbol"), (stamp - F.pmod(stamp, F.lit(interval_ms).cast("bigint"))).alias("end_ms")
    )
    missing = batches.join(visible.select("rowkey"), "rowkey", "left_anti").join(stamped, ["symbol", "end_ms"], "left_anti")
    return missing.select("rowkey", *CELLS, F.col("end_ms").alias("cell_ts"))


def key_moves(visible: DataFrame, denylist: DataFrame) -> DataFrame:
    """Puts that store the rows with older keys under keys of the current shape, each with its older key as ``moved_from``.

    Cells that the current key already has aren't written again, and a row without a stamp gets that of its key.
    Denylisted rows stay where they are, as do those whose number starts with 0 or is no time before the year 10000.
    """
    key = F.col("rowkey")
    ms = C.dated_ms(C.key_epoch_ms(key))
    older = without_denylisted(visible, denylist).where((C.key_shape(key) == "legacy") & key.rlike(r"-[1-9][0-9]*\z") & ms.isNotNull())
    stamp = C.shortest_stamp(ms)
    moving = older.withColumn("timeStamp", F.coalesce("timeStamp", stamp)).select(
        C.row_key(C.key_symbol(key), stamp).alias("rowkey"), F.struct(*CELLS).alias("moved"), "cell_ts", key.alias("moved_from")
    )
    both = moving.join(visible.select("rowkey", F.struct(*CELLS).alias("stored")), "rowkey", "left")
    unwritten = [F.when(F.col(f"stored.{c}").isNull(), F.col(f"moved.{c}")).alias(c) for c in CELLS]
    return both.select("rowkey", *unwritten, "cell_ts", "moved_from")


def without_moved(puts: DataFrame, moves: DataFrame) -> DataFrame:
    """Puts but for those that ``moves`` (moved_from, cell_ts) has taken to another key."""
    gone = moves.select("moved_from", F.col("cell_ts").alias("moved_ts"))
    return puts.join(gone, (F.col("rowkey") == F.col("moved_from")) & (F.col("cell_ts") <= F.col("moved_ts")), "left_anti")
