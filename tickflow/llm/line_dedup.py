"""Removing lines that repeat, or nearly repeat, a line elsewhere in the corpus.

A line is the set of its character shingles.  Lines whose MinHash signatures
agree in one of several bands are compared exactly, and lines with a Jaccard
index of 0.8 or more are joined into components.  Each line also has a sketch
that tells for each of 1024 bits whether an odd number of its shingles fall on it.
Where two sketches differ, so do the sets, which rules out most unlike pairs.  The first line of each
component stays.  Lines too short for a shingle are alike if they are equal.
Blank lines, which only set paragraphs apart, are left alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.linking import linked_components
from tickflow.llm.tables import store, stored_result
from tickflow.llm.text_arrays import mix, powers, slices, span_hashes, words

SHINGLE = 8  # characters
BANDS, ROWS = 8, 4  # a pair with index 0.8 shares a band with probability 0.985
BINS = BANDS * ROWS
SKETCH = 16  # 64-bit numbers
#: For each bin, the order in which others are tried if it is empty.
_OTHERS = np.random.default_rng(11).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def lines_of(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    r"""Start and end of every line of texts cut at ``\n``, and for each text the index of its first line."""
    breaks = np.flatnonzero(data == 0x0A)
    start = np.sort(np.concatenate([at[:-1], breaks + 1]), kind="stable")
    first = np.searchsorted(breaks, at) + np.arange(len(at))
    end = np.empty(len(start), np.int64)
    end[:-1] = start[1:] - 1
    end[first[1:] - 1] = at[1:]
    return start, end, first


def character_shingles(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the runs of ``SHINGLE`` characters of each ``data[start:end]``, and where each one's begin.

    Spans follow one another and have at least ``SHINGLE`` characters.
    """
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=begins[1:])
    runs = np.zeros(max(0, len(points) - SHINGLE + 1), np.uint64)
    for k, factor in enumerate(powers(0xD1342543DE82EF95, SHINGLE + 1)[1:]):
        runs += points[k : k + len(runs)] * factor
    runs = (mix(runs) >> np.uint64(32)).astype(np.uint32)
    a, n = begins[start], begins[end] - begins[start] - SHINGLE + 1
    first = np.concatenate([[0], np.cumsum(n)])
    return runs[np.arange(first[-1]) + np.repeat(a - first[:-1], n)], first


def distinct_shingles(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``character_shingles``, sorted and without repetitions."""
    runs, first = character_shingles(data, start, end)
    both = np.repeat(np.arange(len(start), dtype=np.uint64) << np.uint64(32), np.diff(first)) | runs
    both.sort()
    new = np.ones(len(both), bool)
    np.not_equal(both[1:], both[:-1], out=new[1:])
    both = both[new]
    return both.astype(np.uint32), np.searchsorted(both, np.arange(len(start) + 1, dtype=np.uint64) << np.uint64(32))


def smallest_in_bins(runs: np.ndarray, line: np.ndarray, lines: int) -> np.ndarray:
    """MinHash signatures by one permutation: the smallest shingle in each of ``BINS`` ranges of the hash.

    ``runs`` is sorted within each line.  An empty bin takes the value of the first filled one in an order of its own,
    so two signatures agree in a bin as often as the lines' shingles do.
    """
    cell = line * BINS + (runs.astype(np.uint64) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    new = np.ones(len(cell), bool)
    np.not_equal(cell[1:], cell[:-1], out=new[1:])
    found = np.zeros(lines * BINS, np.uint64)
    found[cell[new]] = runs[new].astype(np.uint64) + np.uint64(1)
    found = found.reshape(lines, BINS)
    filled, out = found > 0, found.copy()
    for b in range(BINS):
        row = np.flatnonzero(~filled[:, b])
        if len(row):
            out[row, b] = found[row, _OTHERS[b][filled[row][:, _OTHERS[b]].argmax(axis=1)]]
    return out


def signatures(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Band keys, number of shingles and sketch of each line.  A band's key comes from ``ROWS`` bins of the signature."""
    keys = np.zeros((len(start), BANDS), np.uint64)
    sizes = np.zeros(len(start), np.int32)
    sketches = np.zeros((len(start), SKETCH), np.int64)
    for low in range(0, len(start), 256):  # few enough shingles to stay in the processor's cache
        some = slice(low, low + 256)
        a, b = start[some], end[some]
        runs, first = distinct_shingles(data[a[0] : b[-1]], a - a[0], b - a[0])
        sizes[some] = np.diff(first)
        line = np.repeat(np.arange(len(a)), np.diff(first))
        bits = line * 64 * SKETCH + (runs & np.uint32(64 * SKETCH - 1))
        odd = (np.bincount(bits, minlength=len(a) * 64 * SKETCH) & 1).astype(np.uint8)
        sketches[some] = np.packbits(odd).view(np.int64).reshape(-1, SKETCH)
        smallest = smallest_in_bins(runs, line, len(a))
        for k in range(BINS):
            keys[some, k // ROWS] = mix(keys[some, k // ROWS] + smallest[:, k] + np.uint64(k // ROWS + 1))
    return keys, sizes, sketches


def _indexed(text: pa.Array) -> pa.Array:
    """Hash and number of each line that isn't blank; band keys and sketches of those with shingles that didn't occur earlier in the batch."""
    seen = np.zeros(0, np.uint64)
    hashes, numbers, counts, fresh_lines, fresh_counts = [], [], [], [], []
    for _, data, at in slices(text):
        start, end, first = lines_of(data, at)
        begin, _, _ = words(data, at)
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        filled = np.flatnonzero(np.searchsorted(begin, end) > np.searchsorted(begin, start))
        names = span_hashes(data, start[filled], end[filled])
        doc = np.searchsorted(first, filled, "right") - 1
        long = np.flatnonzero(points[end[filled]] - points[start[filled]] >= SHINGLE)
        fresh, where = np.unique(names[long], return_index=True)
        where = np.sort(long[where[~np.isin(fresh, seen)]])
        seen = np.union1d(seen, fresh)
        hashes.append(names)
        numbers.append(filled - first[doc])
        counts.append(np.bincount(doc, minlength=len(at) - 1))
        fresh_lines.append((names[where].view(np.int64), *signatures(data, start[filled[where]], end[filled[where]])))
        fresh_counts.append(np.bincount(doc[where], minlength=len(at) - 1))

    def lists(counts: list[np.ndarray], values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], *counts]).cumsum().astype(np.int32)), values)

    def joined(parts: list[np.ndarray], kind: type) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, kind), *parts]).astype(kind, copy=False))

    keys = joined([k.view(np.int64).ravel() for _, k, _, _ in fresh_lines], np.int64)
    sketches = joined([k.ravel() for *_, k in fresh_lines], np.int64)
    fresh = [
        joined([n for n, *_ in fresh_lines], np.int64),
        joined([n for _, _, n, _ in fresh_lines], np.int32),
        pa.FixedSizeListArray.from_arrays(keys, BANDS).cast(pa.list_(pa.int64())),
        pa.FixedSizeListArray.from_arrays(sketches, SKETCH).cast(pa.list_(pa.int64())),
    ]
    return pa.StructArray.from_arrays(
        [
            lists(counts, joined([h.view(np.int64) for h in hashes], np.int64)),
            lists(counts, joined(numbers, np.int32)),
            lists(fresh_counts, pa.StructArray.from_arrays(fresh, ["id", "n", "keys", "sketch"])),
        ],
        ["hashes", "numbers", "fresh"],
    )


def _shingle_sets(lines: pa.Array) -> pa.Array:
    out = []
    for _, data, at in slices(lines):
        runs, first = distinct_shingles(data, at[:-1], at[1:])
        out.extend(runs[a:b].tobytes() for a, b in zip(first[:-1], first[1:]))
    return pa.array(out, pa.binary())


def _alike(one: pa.Array, other: pa.Array) -> pa.Array:
    """Whether two sets of shingles have a Jaccard index of 0.8 or more."""
    out = []
    for x, y in zip(one, other):
        a, b = np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)
        both = len(np.intersect1d(a, b, assume_unique=True))
        out.append(10 * both >= 8 * (len(a) + len(b) - both))
    return pa.array(out, pa.bool_())


@stored_result
def repeated_lines(docs: DataFrame) -> DataFrame:
    """row (hash of doc_id and text) and removed: the numbers of lines that are like an earlier one, for all texts with such lines."""
    name = F.xxhash64("doc_id", "text")
    indexed = F.arrow_udf(_indexed, "hashes array<long>, numbers array<int>, fresh array<struct<id: long, n: int, keys: array<long>, sketch: array<long>>>")
    alike, shingle_sets = F.arrow_udf(_alike, "boolean"), F.arrow_udf(_shingle_sets, "binary")
    read = store(docs.select("doc_id", name.alias("row"), indexed("text").alias("i")).select("doc_id", "row", "i.*"), "lines")
    lines = read.select("doc_id", "row", F.explode(F.arrays_zip("hashes", "numbers")).alias("l")).select(
        "doc_id", "row", F.col("l.hashes").alias("line"), F.col("l.numbers").alias("number")
    )
    distinct = store(
        lines.groupBy("line").agg((-F.count(F.lit(1))).alias("oddness"), F.min("row").alias("row"), F.min_by("number", "row").alias("number")),
        "distinct_lines",
    )  # the more often a line occurs, the more typical it is

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = store(pairs, "line_pairs")
        ends = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct().join(distinct.select("line", "row", "number"), "line")
        wanted = ends.groupBy("row").agg(F.collect_list(F.struct("line", "number")).alias("wanted"))
        wanted = store(wanted, "wanted_lines")  # once its size is known, Spark can send it to the texts
        texts = docs.select(name.alias("row"), "text").join(wanted, "row")
        cut = texts.select(F.split("text", "\n", -1).alias("all"), F.explode("wanted").alias("w"))
        found = store(cut.select("w.line", shingle_sets(F.get("all", F.col("w.number"))).alias("set")), "line_sets").dropDuplicates(["line"])
        one, other = (found.select(F.col("line").alias(f"line_{s}"), F.col("set").alias(f"set_{s}")) for s in "ab")
        both = pairs.join(one, F.col("a") == F.col("line_a")).join(other, F.col("b") == F.col("line_b"))
        return both.where(alike("set_a", "set_b")).select("a", "b")

    fresh = read.select(F.explode("fresh").alias("f")).select("f.*")
    items = fresh.select("id", "n", "sketch").dropDuplicates(["id"]).join(distinct.select(F.col("line").alias("id"), "oddness"), "id")
    apart = " + ".join(f"bit_count(sketch_x[{k}] ^ sketch_y[{k}])" for k in range(SKETCH))
    groups = linked_components(fresh.select(F.explode("keys").alias("key"), "id"), items, similar, f"9 * ({apart}) <= n_x + n_y")
    named = lines.join(groups, F.col("line") == F.col("node"), "left").select("doc_id", "row", "number", F.coalesce("root", "line").alias("component"))
    place = F.struct("doc_id", "number")
    first = named.groupBy("component").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return named.join(first, "component").where(place != F.col("first")).groupBy("row").agg(F.sort_array(F.collect_set("number")).alias("removed"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; the last column, ``removed_lines``, lists their numbers.

    Lines are cut at line feeds and counted from 0.  Of lines that are alike, the one with
    the smallest (doc_id, number) stays.  Blank lines always stay,
    and a null text stays null.  A document whose lines all repeat others becomes empty.
    Rows that repeat both doc_id and text are treated alike.  Further columns pass through, whatever their names.
    """
    repeated = repeated_lines(docs.select("doc_id", "text"))
    rows = docs.select(F.xxhash64("doc_id", "text").alias("of"), F.struct("*").alias("doc")).join(repeated, F.col("of") == F.col("row"), "left")
    # Behind a generator the lines are cut once, not again for every line that is picked.
    lines = F.explode(F.array(F.when(F.col("removed").isNotNull(), F.split("doc.text", "\n", -1))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
    own = [text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    removed = F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines")
    return rows.select("doc", "removed", lines.alias("lines")).select(*own, removed)
