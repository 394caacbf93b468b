"""Packing documents into token sequences along a space-filling curve.

A document is tokenized once.  Its words, hashed to vectors and projected to
four dimensions, give a point; the Hilbert curve through these points puts
documents with similar words next to each other.  Documents are laid end to
end along the curve and cut every ``length`` tokens, so only the very last
sequence needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tickflow.llm.running_totals import with_running_total
from tickflow.llm.tables import store
from tickflow.llm.text_arrays import LOWER, slices, span_hashes, words
from tickflow.llm.token_pieces import BytePairs, added_tokens

END = 1
DIMENSIONS, BITS = 4, 15


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of non-negative integers below ``2**bits``.

    Follows J. Skilling, "Programming the Hilbert curve" (2004): undo the
    curve's rotations from the highest bit down, Gray-encode, interleave.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        low = bit - 1
        for i in range(n):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


def word_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each text, the sum of its words' hashed vectors, scaled to the grid of the curve.

    A word's coordinate is one 16-bit part of its hash.  Their sum over n words
    is nearly normal, and its standardized value is squeezed evenly into the
    grid by a logistic curve.  A text without words lies in the middle.
    """
    data = LOWER[data]
    start, end, first = words(data, at)
    hashes = span_hashes(data, start, end)
    n = np.maximum(np.diff(first), 1)
    out = np.empty((len(at) - 1, DIMENSIONS), np.int64)
    for d in range(DIMENSIONS):
        part = (hashes >> np.uint64(16 * d) & np.uint64(0xFFFF)).astype(np.float64) - 32767.5
        total = np.concatenate([[0.0], np.cumsum(part)])
        z = (total[first[1:]] - total[first[:-1]]) / (18918.0 * np.sqrt(n))
        out[:, d] = np.minimum((1 << BITS) / (1 + np.exp(-1.7 * z)), (1 << BITS) - 1)
    return out


def tokenized(docs: DataFrame, vocabulary: bytes, added: dict[str, int]) -> DataFrame:
    """doc_id, place (of its row), curve, doc_tokens and ids (16-bit, little-endian, with the end id) per row of ``docs``."""
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, added))

    @F.arrow_udf("curve long, doc_tokens long, ids binary")
    def tokens(text: pa.Array) -> pa.Array:
        encoder = BytePairs.of(*sent.value)
        end = np.array([END], "<u2").tobytes()
        curve = [hilbert_keys(word_points(data, at)) for _, data, at in slices(text)]
        ids = [encoder.encode(x.as_py() or "").astype("<u2").tobytes() + end for x in text]
        return pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate(curve) if curve else np.zeros(0, np.int64)),
                pa.array([len(x) // 2 for x in ids], pa.int64()),
                pa.array(ids, pa.binary()),
            ],
            ["curve", "doc_tokens", "ids"],
        )

    return docs.select("doc_id", F.monotonically_increasing_id().alias("place"), tokens("text").alias("t")).select("doc_id", "place", "t.*")


def pack(docs: DataFrame, vocabulary_file: str, length: int = 2048) -> DataFrame:
    """Pieces of the documents of ``docs`` (doc_id, text) and the sequences of at most ``length`` tokens they fill.

    Returns doc_id, start, length, ids (16-bit, little-endian), doc_tokens,
    sequence_id and offset.  Every document ends with the id ``END``, so one with a
    null or empty text has one token.  Rows that repeat a doc_id are packed
    as documents of their own.
    """
    coded = store(tokenized(docs, Path(vocabulary_file).read_bytes(), added_tokens(vocabulary_file)), "tokens")
    along = with_running_total(coded.select("curve", "doc_id", "place", "doc_tokens"), ["curve", "doc_id", "place"], "doc_tokens")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, tokens, before, ids = (batch.column(i) for i in range(4))
            tokens, before = tokens.to_numpy(), before.to_numpy()
            first = before // length
            pieces = (before + tokens - 1) // length - first + 1
            row = np.repeat(np.arange(len(tokens)), pieces)
            sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.maximum(sequence * length - before[row], 0)
            end = np.minimum((sequence + 1) * length - before[row], tokens[row])
            whole = [x.as_buffer() for x in ids]
            yield pa.RecordBatch.from_arrays(
                [
                    doc.take(pa.array(row)),
                    *map(pa.array, (start, end - start)),
                    pa.array([whole[r][2 * a : 2 * b].to_pybytes() for r, a, b in zip(row, start.tolist(), end.tolist())], pa.binary()),
                    *map(pa.array, (tokens[row], sequence, before[row] + start - sequence * length)),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    return (
        coded.select("place", "ids")
        .join(along, "place")
        .select("doc_id", "doc_tokens", "before", "ids")
        .mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    )


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of 16-bit ids written as unsigned 32-bit numbers, little-endian."""
    return pa.array([zlib.crc32(np.frombuffer(x.as_buffer(), "<u2").astype("<u4")) for x in ids], pa.int64())
