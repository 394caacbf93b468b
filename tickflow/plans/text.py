"""Named jobs over text collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import words as W
from tickflow.plans.common import table
from tickflow.session import fresh_folder
from tickflow.sources.text import WORD_INDEX, read_counts, read_text_files, write_lines, write_word_index


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines of a data folder."""
    return table(spark, data_dir, "text_lines")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every token, write sorted ``word<TAB>count`` lines (replacing earlier output), read them back."""
    out = fresh_folder(spark, "word_count")
    write_lines(W.counts_as_lines(W.word_counts(lines(spark, data_dir))), out)
    return read_counts(spark, out).orderBy("word")


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every line with its position, split by the word-count white-space rules."""
    return W.line_tokens(lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent words with their rank."""
    return W.top_words(W.word_counts(lines(spark, data_dir)), 20)


def word_doc_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: number of files holding it and total occurrences."""
    return W.word_doc_frequency(lines(spark, data_dir))


def word_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search index of the text collection, written for fast look-ups: the files and lines that hold each word."""
    out = fresh_folder(spark, "word_line_index")
    write_word_index(W.word_line_index(lines(spark, data_dir)), out)
    return spark.read.schema(WORD_INDEX).parquet(out).select("word", "path", "n", "line_nos")


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most characteristic words of each text file: frequent in it, but found in few others."""
    return W.file_keywords(lines(spark, data_dir), 10)


def word_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-word expressions: neighbouring words that occur together more often than chance would have it."""
    return W.word_phrases(lines(spark, data_dir), 5)


def case_folded_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts with upper and lower case counted as one word."""
    return W.case_folded_word_counts(lines(spark, data_dir))


def frequent_word_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter counts over lower-cased words that occur at least four times."""
    return W.frequent_word_letters(lines(spark, data_dir), 4)


def approx_distinct_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and approximate distinct-word count per text file."""
    return W.approx_distinct_words_per_file(lines(spark, data_dir))


def heavy_hitter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up more than 0.1% of all tokens, with their counts."""
    return W.heavy_hitter_words(lines(spark, data_dir), 0.001)


def text_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text file: lines, empty, blank and overly long lines, and the longest line."""
    return W.text_line_quality(lines(spark, data_dir))


def word_count_files(spark: SparkSession, input_uri: str, output_path: str) -> DataFrame:
    """The word count over raw text files (one row per line) rather than a table of lines."""
    write_lines(W.counts_as_lines(W.word_counts(read_text_files(spark, input_uri))), output_path)
    return read_counts(spark, output_path)
