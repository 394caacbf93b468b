"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target number of words.  Whole passes over a source come
first; what is left of its target is filled with a random selection in which
a document's chance follows its quality weight.  The selection gives every
document the exponential key ``-ln(u) / weight`` and takes documents in key
order until the budget is used up, which equals successive weighted draws
without replacement.

``u`` comes from a hash of the document's id, so runs agree.  A source's keys
are cut into ranges of about ``RANGE_ROWS`` documents.  Sums per range decide
which range the budget ends in, and only that one is sorted, so a source
holding most of the corpus never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_ROWS = 2000
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than the six ASCII white-space ones; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target size per source from ``sizes`` (source, source_size), one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share ``share`` times the total size.  No target exceeds ``most`` times its
    source's size; the excess is shared by weight among the others, until none
    is above.  The sources that reach their limit are the first ones in the
    order of limit / weight, so one pass over the sorted sources finds them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    weighed = weighed.withColumn("limit", F.col("source_size") * most)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    others = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rate = weighed.withColumn("rate", left / others)  # words per unit of weight if all earlier sources are at their limit
    free = F.col("rate") * F.col("weight") < F.col("limit")
    return (
        rate.withColumn("first_free_rate", F.first(F.when(free, F.col("rate")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("target", F.coalesce(F.col("first_free_rate") * F.col("weight"), F.col("limit")))
        .select(*sizes.columns, "target")
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document, from ``docs`` (doc_id, source, size, quality).

    Returns doc_id, source, size, source_size, target and ``times``.  Documents are
    taken whole.  When the next document in key order no longer fits a
    source's budget, the last one taken is the remaining document of that key
    range whose size comes closest to what is left.  Qualities are held between
    0.01 and 1, and a null counts as 1.  Rows that repeat a doc_id share one key and are
    taken in order of size.  ``docs`` is read several times and should be stored.
    """
    quality = F.least(F.greatest(F.coalesce(F.col("quality").cast("double"), F.lit(1.0)), F.lit(0.01)), F.lit(1.0))
    u = (F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = docs.select("doc_id", "source", "size", (-F.log(u) / quality).alias("key"))
    mean_quality = F.avg(quality).alias("mean_quality")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"), mean_quality)
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "of")

    size, target = F.col("source_size"), F.col("target")
    passes = F.when(size > 0, F.floor(target / size)).otherwise(0)
    cut = F.ceil(F.col("n_docs") / RANGE_ROWS)
    ranged = (
        keyed.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("passes", passes)
        .withColumn("budget", target - passes * size)
        .withColumn("range", F.floor((1 - F.exp(-F.col("key") * F.col("mean_quality"))) * cut))
        .drop("of", "n_docs", "mean_quality")
    )
    along = Window.partitionBy("source").orderBy("range")
    ranges = (
        ranged.groupBy("source", "range")
        .agg(F.sum("size").alias("range_size"))
        .withColumn("before", F.sum("range_size").over(along) - F.col("range_size"))
        .withColumnsRenamed({"source": "of", "range": "at"})
    )
    placed = ranged.join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at"))).drop("of", "at")
    whole = (F.col("budget") > 0) & (F.col("before") + F.col("range_size") <= F.col("budget"))
    last = ~whole & (F.col("before") < F.col("budget"))

    group = Window.partitionBy("source", "range")
    order = group.orderBy("key", "size", "doc_id")
    left = F.col("budget") - F.col("before")
    ending = (
        placed.where(last)
        .withColumn("upto", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("fits", F.col("upto") <= left)
        .withColumn("rest", left - F.max(F.when(F.col("fits"), F.col("upto")).otherwise(0)).over(group))
        .withColumn("miss", F.when(~F.col("fits"), F.abs(F.col("size") - F.col("rest"))))
        .withColumn("nearest", F.row_number().over(group.orderBy(F.col("miss").asc_nulls_last(), "key", "doc_id")))
        .withColumn("extra", F.col("fits") | ((F.col("nearest") == 1) & (F.col("miss") < F.col("rest"))))
    )
    columns = ["doc_id", "source", "size", "source_size", "target"]
    return (
        placed.where(~last)
        .select(*columns, (F.col("passes") + whole.cast("long")).alias("times"))
        .unionByName(ending.select(*columns, (F.col("passes") + F.coalesce("extra", F.lit(False)).cast("long")).alias("times")))
    )
