"""Token counts of texts of any length, by splicing overlapping chunks.

A text of up to ``CHUNK`` bytes is encoded whole.  A longer one is cut into chunks
that overlap, so that the cluster shares its work and no task encodes more than a
chunk.  In an overlap, the later chunk starts out of step, since its first bytes lack
what stands before them, and then falls into step with the earlier one.

A seam is a token boundary at which both chunks have the same token on the left
and the same one on the right.  Byte pair encoding gives the only sequence in which each token and the
next are what encoding the two together gives.  Every pair of neighbours in the spliced sequence
comes from a chunk, so it is the encoding of the whole text.  If an overlap holds no seam, as in a
long run of one character, its text is cut again into chunks and overlaps four times as large.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import store
from tickflow.llm.token_pieces import BytePairs, added_tokens

CHUNK, OVERLAP = 1 << 15, 1 << 8  # bytes

CUT = "struct<at: long, left: int, right: int>"


def chunks(text: bytes, size: int, overlap: int) -> list[tuple[int, bytes]]:
    """Start and bytes of chunks that begin about every ``size`` bytes and reach ``overlap`` into the next one.

    No character of the UTF-8 text is cut.
    """

    def edge(at: int) -> int:
        while 0 < at < len(text) and text[at] & 0xC0 == 0x80:
            at -= 1
        return at

    starts = range(0, max(1, len(text) - overlap), size)
    return [(edge(at), text[edge(at) : edge(min(len(text), at + size + overlap))]) for at in starts]


def _cut(size: int, overlap: int):
    @F.arrow_udf("array<struct<at: long, part: binary>>")
    def cut(text: pa.Array) -> pa.Array:
        found = [[{"at": at, "part": part} for at, part in chunks(x.as_py().encode(), size, overlap)] for x in text]
        return pa.array(found, pa.list_(pa.struct([("at", pa.int64()), ("part", pa.binary())])))

    return cut


def _map(found: list[tuple[np.ndarray, ...]]) -> pa.Array:
    """One map for each chunk: from token boundaries to the number of tokens before them."""
    at, left, right, before = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ((),) * 4))
    keys = pa.StructArray.from_arrays([pa.array(at), pa.array(left.astype(np.int32)), pa.array(right.astype(np.int32))], ["at", "left", "right"])
    ends = np.cumsum([0, *(len(x[0]) for x in found)]).astype(np.int32)
    return pa.MapArray.from_arrays(pa.array(ends), keys, pa.array(before.astype(np.int32)))


def _coded(vocabulary, size: int, overlap: int):
    """Tokens of each chunk, and its token boundaries where it overlaps the one before and the one after."""

    @F.arrow_udf(f"n int, head map<{CUT}, int>, tail map<{CUT}, int>")
    def coded(at: pa.Array, part: pa.Array) -> pa.Array:
        encoder = BytePairs.of(*vocabulary.value)
        n, heads, tails = [], [], []
        for start, text in zip(at.to_pylist(), part.to_pylist()):
            ids = encoder.encode(text.decode()).astype(np.int64)
            ends = start + np.cumsum(encoder.sizes[ids])[:-1]  # of all tokens but the last
            cuts = (ends, ids[:-1], ids[1:], np.arange(1, len(ids)))
            n.append(len(ids))
            heads.append(tuple(x[ends < start + overlap + 4] for x in cuts))
            tails.append(tuple(x[ends >= start + size - 4] for x in cuts))
        return pa.StructArray.from_arrays([pa.array(n, pa.int32()), _map(heads), _map(tails)], ["n", "head", "tail"])

    return coded


def long_text_counts(texts: DataFrame, vocabulary, size: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """key and n_tokens for every distinct key of ``texts`` (key, text); equal keys mean equal texts.

    ``vocabulary`` is a broadcast pair of ranks file and added tokens.
    """
    found = None
    while True:
        parts = texts.select("key", F.explode(_cut(size, overlap)("text")).alias("c")).select("key", "c.at", "c.part")
        each = parts.dropDuplicates(["key", "at"]).select("key", "at", _coded(vocabulary, size, overlap)("at", "part").alias("c")).select("key", "at", "c.*")
        following = F.lead("head").over(Window.partitionBy("key").orderBy("at"))
        seam = F.array_max(F.array_intersect(F.map_keys("tail"), F.map_keys("following")))
        seams = each.withColumn("following", following).withColumn("seam", F.when(F.col("following").isNotNull(), seam))
        twice = F.when(F.col("seam").isNotNull(), F.col("n") - F.element_at("tail", F.col("seam")) + F.element_at("following", F.col("seam")))
        counts = store(
            seams.groupBy("key").agg(
                (F.sum("n") - F.sum(F.coalesce(twice, F.lit(0)))).alias("n_tokens"),
                F.bool_and(F.col("following").isNull() | F.col("seam").isNotNull()).alias("joined"),
            ),
            "chunk_counts",
        )
        whole = counts.where("joined").select("key", "n_tokens")
        found = whole if found is None else found.unionByName(whole)
        left = counts.where("NOT joined").select("key")
        if left.isEmpty():
            return found
        texts, size, overlap = texts.join(left, "key", "left_semi"), 4 * size, 4 * overlap


def token_counts(docs: DataFrame, vocabulary_file: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of the text of every row of ``docs`` (doc_id, text).

    ``vocabulary_file`` is a ``.tiktoken`` file of a byte-level vocabulary.  Tokens that the ``.json`` file
    beside it adds, such as an end-of-text mark, count as one wherever their text
    occurs.  A null text is an empty one and has no tokens.  Rows that repeat a doc_id or a text each
    keep their row, and other columns are not read.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast((Path(vocabulary_file).read_bytes(), added_tokens(vocabulary_file)))

    @F.arrow_udf("long")
    def counted(text: pa.Array) -> pa.Array:
        encoder = BytePairs.of(*vocabulary.value)
        return pa.array([len(encoder.encode(x.as_py() or "")) for x in text], pa.int64())

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    short = docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= chunk).select("doc_id", n_bytes, counted("text").alias("n_tokens"))
    long = docs.where(F.octet_length("text") > chunk).select("doc_id", n_bytes, "text", F.sha2("text", 256).alias("key"))
    counts = long_text_counts(long.select("key", "text"), vocabulary, chunk, overlap)
    return short.unionByName(long.drop("text").join(counts, "key").select("doc_id", "n_bytes", "n_tokens"))
