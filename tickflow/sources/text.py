"""Text collections in and word counts out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_files(spark: SparkSession, uri: str) -> DataFrame:
    """Lines of text files (one row per line) with the file path; ``line_id`` is unique, not ordered."""
    return spark.read.text(uri).select(
        F.monotonically_increasing_id().alias("line_id"), F.input_file_name().alias("path"), "value"
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a single-column text DataFrame, replacing any earlier output at ``path``."""
    lines.write.mode("overwrite").text(path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>count`` lines back (a word never contains white space, so the first tab splits)."""
    raw = spark.read.text(path)
    return raw.select(
        F.substring_index("value", "\t", 1).alias("word"),
        F.substring_index("value", "\t", -1).cast("bigint").alias("n"),
    )


def _shelf(word: Column, shelves: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(shelves)).cast("int")


def write_word_index(index: DataFrame, path: str, shelves: int = 64) -> None:
    """Write an index by word so that a look-up reads little of it, in place of an earlier one at ``path``.

    Words are dealt over ``shelves`` folders by a hash.  Files within a folder hold ranges of words in order, in small
    row groups, so Spark skips all but those that can hold the word.
    """
    shelved = index.withColumn("shelf", _shelf(F.col("word"), shelves)).repartitionByRange("shelf", "word").sortWithinPartitions("shelf", "word", "path")
    shelved.write.mode("overwrite").option("parquet.block.size", 4 << 20).partitionBy("shelf").parquet(path)


def look_up(spark: SparkSession, path: str, word: str, shelves: int = 64) -> DataFrame:
    """The index rows of one word."""
    shelf = spark.range(1).select(_shelf(F.lit(word), shelves)).first()[0]
    return spark.read.schema(f"{WORD_INDEX}, shelf int").parquet(path).where((F.col("shelf") == shelf) & (F.col("word") == word)).drop("shelf")


WORD_INDEX = "word string, path string, n long, line_nos array<long>"
