"""From raw documents to packed training sequences.

Documents in no known language go, repeated lines are taken out, one document
of each group of near copies stays, the sources are mixed to target weights,
and the mix is tokenized and packed.  Each stage takes (spark, docs, data_dir)
and returns the documents for the next one; the last returns the pieces of
the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import language_id, line_dedup, packing, shingle_join, source_mixing
from tickflow.llm.queries import sized_documents, tokenizer_file
from tickflow.llm.tables import store, table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; null texts and texts without letters go."""
    return language_id.in_known_language(docs, language_id.train(docs))


def single_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat, or nearly repeat, an earlier one; ``n_chars`` follows."""
    cut = line_dedup.without_repeated_lines(docs)
    n_chars = F.when(F.size("removed_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def single_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80% of its five-word shingles."""
    groups = shingle_join.similar_groups(docs, width=5, percent=80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of the sources takes them."""
    mix = source_mixing.mix_sources(store(sized_documents(docs, data_dir), "sizes"))
    times = mix.groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("times").cast("int").alias("times")).where("times > 0")
    taken = docs.select(F.struct("*").alias("doc")).join(times, F.col("doc.doc_id").eqNullSafe(F.col("taken_id")))
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("times")))).select("doc.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 2048 tokens, with their token ids."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("language ID", known_languages),
    ("line dedup", single_lines),
    ("n-gram Jaccard join", single_copies),
    ("mixing sources to target weights", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each stored before the next one reads it."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir), "stage-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
