"""Word counts and text statistics over collections of text lines.

Lines arrive as ``path``, ``line_id`` and ``value``.  Tokens follow the
whitespace rules of :mod:`tickflow.functions.tokens`.  All counting is done
with partially aggregated group-bys, so frequent words (and a collection where
one word dominates) are combined inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.tokens import fold_case, letters, tokens


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per token: line_id, 0-based position idx and the token text."""
    return lines.select("line_id", F.posexplode(tokens(F.col("value"))).alias("idx", "token"))


def tokens_with_path(lines: DataFrame) -> DataFrame:
    """One row per token with the path of its file."""
    return lines.select("path", F.explode(tokens(F.col("value"))).alias("word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct token (byte-exact, case-sensitive, empty token included)."""
    return lines.select(F.explode(tokens(F.col("value"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )


def case_folded_word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every token after locale-independent lower-casing."""
    words = lines.select(F.explode(tokens(F.col("value"))).alias("w"))
    return words.groupBy(fold_case(F.col("w")).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def frequent_word_letters(lines: DataFrame, min_count: int = 4) -> DataFrame:
    """Letter counts over lower-cased words occurring at least ``min_count`` times.

    Each kept word adds its count to every Unicode letter code point it holds.
    """
    counts = case_folded_word_counts(lines).where(F.col("n") >= min_count)
    spread = counts.select(F.explode(letters(F.col("word"))).alias("letter"), "n")
    return spread.groupBy("letter").agg(F.sum("n").alias("n")).where(F.col("n") > 0)


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words, ties by word, with a 1-based rank.

    ``orderBy().limit()`` runs as a distributed top-k (each task keeps k rows);
    the rank is numbered over those k rows only.
    """
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select(F.row_number().over(w).alias("rank"), "word", "n")


def word_doc_frequency(lines: DataFrame) -> DataFrame:
    """Per word: number of files holding it and total occurrences."""
    per_file = tokens_with_path(lines).groupBy("word", "path").agg(F.count(F.lit(1)).alias("c"))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"), F.sum("c").alias("n"))


def word_line_index(lines: DataFrame) -> DataFrame:
    """Per word and file: occurrences, and the numbers of the lines that hold it, ascending.  The empty token is left out."""
    words = lines.select("path", "line_no", F.explode(tokens(F.col("value"))).alias("word")).where("word != ''")
    return words.groupBy("word", "path").agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("line_no")).alias("line_nos"))


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k words of each file that set it apart: lower-cased, scored by occurrences times ln(files / files with the word).

    Ties go to the smaller word.  A file with fewer distinct words gives fewer
    rows.  Each task ranks its own rows first, so at most k per file are shuffled for the ranking.
    """
    n_paths = lines.select("path").distinct().count()
    words = tokens_with_path(lines).select("path", fold_case(F.col("word")).alias("word")).where("word != ''")
    counts = words.groupBy("word", "path").agg(F.count(F.lit(1)).alias("n"))
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    scored = counts.join(files, "word").withColumn("score", F.col("n") * F.ln(F.lit(n_paths) / F.col("n_files")))
    best = Window.partitionBy("path").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("path", "rank", "word", "n", "n_files", "score")


def word_phrases(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Pairs of neighbouring words, lower-cased, that occur at least ``min_count`` times and more often than by chance.

    The score is n * ln(n * N / (a * b)), with N pairs in all, a that begin with the first word and b that end with the second.
    """
    words = lines.select(F.filter(F.transform(tokens(F.col("value")), fold_case), lambda w: w != "").alias("w"))
    neighbours = F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("first_word"), F.slice("w", F.lit(2), F.size("w") - 1).alias("second_word"))
    pairs = words.where(F.size("w") > 1).select(F.explode(neighbours).alias("pair")).select("pair.*")
    counts = pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n"))
    begun = counts.groupBy("first_word").agg(F.sum("n").alias("a"))
    ended = counts.groupBy("second_word").agg(F.sum("n").alias("b"))
    found = counts.where(F.col("n") >= min_count).join(begun, "first_word").join(ended, "second_word").withColumn("total", counts.agg(F.sum("n")).scalar())
    seen, expected = F.expr("cast(n AS decimal(19)) * cast(total AS decimal(19))"), F.expr("cast(a AS decimal(19)) * cast(b AS decimal(19))")
    score = F.col("n") * F.ln(seen.cast("double") / expected.cast("double"))
    return found.where(seen > expected).select("first_word", "second_word", "n", score.alias("score"))


def approx_distinct_words_per_file(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact token count and HyperLogLog++ estimate of distinct tokens per file."""
    return tokens_with_path(lines).groupBy("path").agg(
        F.count(F.lit(1)).alias("n_tokens"), F.approx_count_distinct("word", rsd).alias("approx_distinct")
    )


def heavy_hitter_words(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Words making up more than ``support`` of all tokens, with their counts.

    Counts come from the partially aggregated word count (Spark spills the
    aggregation to disk, so memory per task stays bounded); the total is a
    scalar subquery evaluated once, not a join.
    """
    counts = word_counts(lines)
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") > F.lit(support) * total).select("word", F.col("n").alias("n_est"))


# White space for the line checks: space, tab, newline, vertical tab, form feed, carriage return.
BLANK_LINE = r"^[ \t\n\x0B\f\r]+\z"


def text_line_quality(lines: DataFrame, long_chars: int = 10_000) -> DataFrame:
    """Per file: lines, empty lines, white-space-only lines, overly long lines and the longest line."""
    length = F.char_length("value")
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("value") == "", True)).alias("n_empty"),
        F.count(F.when(F.col("value").rlike(BLANK_LINE), True)).alias("n_blank"),
        F.count(F.when(length > long_chars, True)).alias("n_long"),
        F.max(length).cast("bigint").alias("max_chars"),
    )


def counts_as_lines(counts: DataFrame, single_file: bool = False) -> DataFrame:
    """``word<TAB>count`` text lines, unquoted, sorted by word in binary order.

    By default the sort is a distributed range sort (files in name order hold
    ascending key ranges).  ``single_file`` moves every line into one task to
    write one file; use it only for outputs known to be small.
    """
    line = F.concat_ws("\t", F.col("word"), F.col("n").cast("string")).alias("value")
    if single_file:
        return counts.repartition(1).sortWithinPartitions("word").select(line)
    return counts.orderBy("word").select(line)
