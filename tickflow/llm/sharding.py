"""Contiguous shards of nearly equal byte size.

Documents are sorted by a hash of their text, so that equal texts are
neighbours, and cut where the running total of their sizes passes equal
targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.running_totals import with_running_total


def shard_by_bytes(docs: DataFrame, shards: int, overhead: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs`` (doc_id, text).

    A document's size is the UTF-8 bytes of its text plus ``overhead``; a null
    text has none and counts as empty.  It goes to the shard that its middle
    byte falls in, so a shard misses its target by no more than the largest
    document.  Copies of a text go by their common middle and share a shard,
    unless together they are larger than the largest document; such a group
    is cut like other documents.  ``slot`` counts a shard's rows from 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("copies"),
    )
    placed = with_running_total(sizes, ["copies", "doc_id", "size"], "size")
    total = placed.agg(F.sum("size").alias("total"), F.max("size").alias("largest"))
    groups = (
        placed.groupBy("copies")
        .agg(F.count(F.lit(1)).alias("n"), F.min("before").alias("from"), F.max(F.col("before") + F.col("size")).alias("to"))
        .where("n > 1")
        .join(total)
        .where(F.col("to") - F.col("from") <= F.col("largest"))
        .select("copies", ((F.col("from") + F.col("to")) / 2).alias("middle"))
    )
    middle = F.coalesce(F.col("middle"), F.col("before") + F.col("size") / 2)
    cut = (
        placed.join(groups, "copies", "left")
        .join(total)
        .withColumn("shard", F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int"))
    )
    starts = cut.groupBy("shard").agg(F.min("position").alias("start"))
    return cut.join(starts, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("start")).cast("long").alias("slot")
    )
