"""The operators of this package applied to the tables of a data folder.

Each function takes (spark, data_dir), reads a table whole and returns one
operator's result for it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import (
    hard_negatives,
    html_text,
    language_id,
    line_dedup,
    nearest_vectors,
    packing,
    sharding,
    shingle_join,
    source_mixing,
    suffix_tree_lm,
    token_counts,
    topk_search,
    whitening,
)
from tickflow.llm.tables import store, table

SHARDS = 40


def tokenizer_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from a checksum of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    guess = language_id.predicted(model, F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), guess.alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score")
    )


def sized_documents(docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, source, size in words, and quality of every document.

    The quality weight is 1 for documents labelled good, 0.25 for those
    labelled bad and 0.5 for those without a label.
    """
    labels = (
        table(docs.sparkSession, data_dir, "labels")
        .groupBy(F.col("doc_id").alias("labelled"))
        .agg(F.max(F.when(F.col("quality") == 1, 1.0).when(F.col("quality") == 0, 0.25)).alias("quality"))
    )
    sizes = docs.select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("size"))
    return sizes.join(labels, F.col("doc_id") == F.col("labelled"), "left").select(
        "doc_id", "source", "size", F.coalesce("quality", F.lit(0.5)).alias("quality")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    sizes = store(sized_documents(table(spark, data_dir, "documents"), data_dir), "sizes")
    mix = source_mixing.mix_sources(sizes)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "source")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, the shards nearly equal in bytes."""
    shards = sharding.shard_by_bytes(table(spark, data_dir, "documents"), SHARDS)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents, tokenized and packed into sequences of 2048 tokens."""
    pieces = packing.pack(table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", packing.ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings, by cosine, of every fiftieth one."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors.nearest(vectors, F.col("vec_id") % 50 == 0)


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth embedding with all others."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return topk_search.top_products(vectors, F.col("vec_id") % 50 == 0)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document, linked where four-word shingles overlap by 85% or more."""
    return shingle_join.similar_groups(table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat, or nearly repeat, an earlier line."""
    return line_dedup.without_repeated_lines(table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    held_out = F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(False))
    docs = table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return suffix_tree_lm.score_documents(docs, ~F.col("held_out"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = html_text.main_text(table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for the five nearest positives of every hundredth embedding; a seventh of the labels are moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, data_dir, "embeddings").select("vec_id", label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    found = whitening.whiten(table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
    return found.withColumn("deviation", F.col("deviation").cast("long"))


def counted_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    counts = token_counts.token_counts(table(spark, data_dir, "documents"), tokenizer_file())
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
