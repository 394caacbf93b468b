"""Stored statistics as they were known at an earlier time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import cells as C


def _steps(start: str, end: str) -> str:
    """SQL for the numbers from ``start`` up to, but without, ``end``."""
    return f"if({start} < {end}, sequence({start}, {end} - 1), cast(array() AS array<bigint>))"


def row_versions(puts: DataFrame) -> DataFrame:
    """Every state a row has had: its symbol, its stamp ``ts`` and both measure cells, known from minute ``since`` up to minute ``until`` (null: still).

    A put counts from the first full minute at or after its version.
    """
    rows = puts.where(C.key_shape(F.col("rowkey")) == "pipe").withColumn("since", F.expr("(greatest(cell_ts, 0L) + 59999) div 60000"))
    newest = {c: F.max_by(c, F.when(F.col(c).isNotNull(), F.col("cell_ts"))) for c in ("totalPrice", "totalVolume", "timeStamp")}
    rows = rows.groupBy("rowkey", "since").agg(*(value.alias(c) for c, value in newest.items()))
    history = Window.partitionBy("rowkey").orderBy("since")
    states = {c: F.last(c, ignorenulls=True).over(history) for c in newest}
    return rows.select("rowkey", "since", F.lead("since").over(history).alias("until"), *(value.alias(c) for c, value in states.items())).select(
        C.key_symbol(F.col("rowkey")).alias("symbol"), "rowkey", "since", "until", "totalPrice", "totalVolume", C.stamp_to_timestamp(F.col("timeStamp")).alias("ts")
    )


def known_at_bars(bars: DataFrame, puts: DataFrame) -> DataFrame:
    """Each bar (symbol, bar_start, close) with the symbol's latest statistics row among those known when it began.

    The latest row is the one with the greatest stamp, then the greatest key, by the cells written until then.
    Rows whose stamp still stands are found by a running maximum, first inside a day and then over the
    maxima of the days before.  A stamp that a later put changed counts only for a time.  It is
    written out for the single minutes and the whole days of that time, so it meets bars on equal values.  No symbol's whole history is in one task.
    """
    versions = row_versions(puts)
    history = Window.partitionBy("rowkey").orderBy("since")
    changed = versions.withColumn("same", F.col("ts").eqNullSafe(F.lag("ts").over(history)) & (F.row_number().over(history) > 1)).where("NOT same")
    stamps = changed.withColumn("until", F.lead("since").over(history)).where("ts IS NOT NULL")
    latest = F.struct("ts", "rowkey").alias("latest")

    standing = stamps.where("until IS NULL").groupBy("symbol", F.col("since").alias("minute")).agg(F.max(latest).alias("latest"))
    asked = bars.select("symbol", "bar_start", "close", F.expr("unix_millis(bar_start) div 60000").alias("minute")).where(F.unix_millis("bar_start") >= 0)
    rows = asked.withColumn("latest", F.lit(None).cast(standing.schema["latest"].dataType)).unionByName(
        standing.withColumns({"bar_start": F.lit(None).cast("timestamp"), "close": F.lit(None).cast("double")})
    )
    rows = rows.withColumn("day", F.expr("minute div 1440"))
    today = F.max("latest").over(Window.partitionBy("symbol", "day").orderBy("minute"))
    days = rows.groupBy("symbol", "day").agg(F.max("latest").alias("latest"))
    before = F.max("latest").over(Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    found = rows.withColumn("today", today).where("bar_start IS NOT NULL").drop("latest").join(days.select("symbol", "day", before.alias("before")), ["symbol", "day"])

    passing = stamps.where("until > since").withColumns({"first_day": F.expr("(since + 1439) div 1440"), "end_day": F.expr("until div 1440")})
    minutes = F.expr(f"if(first_day < end_day, concat({_steps('since', 'first_day * 1440')}, {_steps('end_day * 1440', 'until')}), {_steps('since', 'until')})")

    def at(times: Column, unit: str) -> DataFrame:
        return passing.select("symbol", "rowkey", "ts", F.explode(times).alias(unit)).groupBy("symbol", unit).agg(F.max(latest).alias(f"in_{unit}"))

    found = found.join(at(minutes, "minute"), ["symbol", "minute"], "left").join(at(F.expr(_steps("first_day", "end_day")), "day"), ["symbol", "day"], "left")
    best = found.select("symbol", "bar_start", "close", "minute", F.greatest("today", "before", "in_minute", "in_day").alias("best"))
    cells = versions.select(F.col("rowkey").alias("known_key"), "since", "until", "totalPrice", "totalVolume")
    then = (F.col("best.rowkey") == F.col("known_key")) & (F.col("minute") >= F.col("since")) & (F.col("until").isNull() | (F.col("minute") < F.col("until")))
    return best.join(cells, then, "left").select(
        "symbol", "bar_start", "close", "known_key", F.col("best.ts").alias("known_at"),
        C.measure(F.col("totalPrice")).alias("known_price"), C.measure(F.col("totalVolume")).alias("known_volume"),
    )
