"""Exact similarity join of documents by the Jaccard index of their word shingles.

Two sets that overlap enough share a token among their first few, in any
order of the tokens common to all sets.  Rare shingles come first in that
order, each one a key of the index.  A set whose first tokens reach into the
frequent shingles takes one token more, and its pairs of frequent tokens are
keys instead: sets that overlap enough share two tokens in these longer
prefixes, and a pair is rarer than either token.  Sets of more than
``PAIRED`` shingles, which would have many pairs, use single tokens.

A key also tells how much of its set follows it in the common order.  The
first token that two sets share bounds their overlap by what follows, which
rules out most pairs of unlike sets before they are formed.

Which shingles are frequent is counted over all documents, but only the
size of the index depends on it, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.linking import linked_components
from tickflow.llm.tables import store, stored_result
from tickflow.llm.text_arrays import mix, shingles, slices

PAIRED = 100
#: So many shingles at most, the most frequent ones, are told apart from the rare ones.
FREQUENT = 1_000_000
WINDOW = 4_000_000  # shingles that a task counts at a time
BINS = 256


def frequent_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Frequent shingles, from the less to the more frequent one.

    A map task reports shingles that it meets more than once among ``WINDOW`` or so, and so holds
    no more than these at a time.  At most ``FREQUENT`` shingles reach the driver, whatever the corpus size.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            every, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *waiting]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(every[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

        for batch in batches:
            for _, data, at in slices(batch.column(0)):
                for tokens in shingles(data, at, width):
                    waiting.append(tokens)
                    size += len(tokens)
                if size > WINDOW:
                    yield counted()
                    waiting, size = [], 0
        yield counted()

    found = docs.select("text").mapInArrow(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = store(found, "shingle_counts")
    sizes = counts.groupBy("n").agg(F.count(F.lit(1)).alias("shingles")).orderBy(F.desc("n")).toArrow()
    fit = np.cumsum(sizes["shingles"].to_numpy()) <= FREQUENT
    least = sizes["n"].to_numpy()[fit].min() if fit.any() else 1 << 62
    rows = counts.where(F.col("n") >= int(least)).toArrow()
    tokens, n = rows["shingle"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    return tokens[np.lexsort((tokens, n))]


def index_keys(tokens: np.ndarray, rank: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys of a set, the most tokens it can share with a set whose first common key this is, and its rare tokens.

    ``rank`` is -1 for rare tokens and else the place among the frequent ones.
    Sets with a Jaccard index of ``percent`` or more that aren't equal share a key.
    """
    n = len(tokens)
    rare = tokens[rank < 0]
    prefix = n - -(-percent * n // 100) + 1 if n > 1 else 0
    keys = [rare[:prefix]]
    room = [n - np.arange(len(keys[0]))]
    if len(rare) < prefix:
        often = tokens[rank >= 0][np.argsort(rank[rank >= 0])]
        if n > PAIRED:
            keys.append(often[: prefix - len(rare)])
            room.append(n - len(rare) - np.arange(len(keys[-1])))
        if percent * n <= 100 * PAIRED:
            pair = often[: prefix - len(rare) + 1]
            a, b = np.triu_indices(len(pair), 1)
            keys.append(mix(pair[a] * np.uint64(0x9E3779B97F4A7C15) + mix(pair[b])))
            room.append(n - len(rare) - b + 1)
    return np.concatenate(keys), np.concatenate(room), len(rare)


@stored_result
def similar_groups(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Words are runs of characters other than the six ASCII white-space ones, A-Z
    lower-cased.  A document is the set of its runs of ``width`` words, or of its
    whole word sequence if that is shorter.  Documents link if the Jaccard index of
    their sets is at least ``percent`` / 100; a component bears its smallest doc_id.  A null text,
    or one without words, has an empty set and links with nothing.
    """
    spark = docs.sparkSession
    frequent = frequent_shingles(docs, width)
    order = np.argsort(frequent)
    sent = spark.sparkContext.broadcast((frequent[order], order))

    @F.arrow_udf("n long, set_key long, rare long, bins binary, keys array<struct<key: long, room: int>>")
    def indexed(text: pa.Array) -> pa.Array:
        known, place = sent.value
        out, sizes, entries = [], [0], [(np.zeros(0, np.int64), np.zeros(0, np.int32))]
        seen: set[int] = set()  # copies in one batch are indexed once
        for _, data, at in slices(text):
            for tokens in shingles(data, at, width):
                name = int(mix(tokens ^ np.uint64(len(tokens))).sum(dtype=np.uint64).view(np.int64)) if len(tokens) else None
                if name is None or name in seen:
                    out.append((len(tokens), name, None, None))
                    sizes.append(0)
                    continue
                seen.add(name)
                rank = np.full(len(tokens), -1)
                if len(known):
                    at_known = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                    rank = np.where(known[at_known] == tokens, place[at_known], -1)
                keys, room, rare = index_keys(tokens, rank, percent)
                bins = np.minimum(np.bincount((tokens & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS), 255).astype(np.uint8)
                out.append((len(tokens), name, rare, bins.tobytes()))
                sizes.append(len(keys))
                entries.append((keys.view(np.int64), room.astype(np.int32)))
        n, name, rare, bins = zip(*out) if out else ((),) * 4
        entry = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*entries)], ["key", "room"])
        keys = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), entry)
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(name, pa.int64()), pa.array(rare, pa.int64()), pa.array(bins, pa.binary()), keys],
            ["n", "set_key", "rare", "bins", "keys"],
        )

    read = store(docs.select("doc_id", F.xxhash64("text").alias("text_key"), indexed("text").alias("i")).select("doc_id", "text_key", "i.*"), "shingle_sets")
    sets = read.where(F.col("bins").isNotNull()).dropDuplicates(["set_key"]).select("set_key", "text_key", "n", "bins", "rare")

    @F.arrow_udf("boolean")
    def may_link(n: pa.Array, m: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        """Whether shingles fall into bins evenly enough for the overlap that is needed."""
        n, m = n.to_numpy(), m.to_numpy()
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, BINS) for x in (one, other))
        both = np.minimum(a, b)
        most = np.where((both == 255).any(axis=1), np.minimum(n, m), both.sum(axis=1, dtype=np.int64))
        return pa.array(100 * most >= percent * (n + m - most))

    @F.arrow_udf("binary")
    def shingle_set(text: pa.Array) -> pa.Array:
        return pa.array([tokens.tobytes() for _, data, at in slices(text) for tokens in shingles(data, at, width)], pa.binary())

    @F.arrow_udf("boolean")
    def links(one: pa.Array, other: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(one, other):
            a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    def with_both(pairs: DataFrame, values: DataFrame) -> DataFrame:
        one, other = (values.select(*(F.col(c).alias(f"{side}_{c}") for c in values.columns)) for side in "ab")
        return pairs.join(one, F.col("a") == F.col("a_set_key")).join(other, F.col("b") == F.col("b_set_key"))

    def similar(pairs: DataFrame) -> DataFrame:
        sized = with_both(pairs, sets).where("100 * least(a_n, b_n) >= %d * greatest(a_n, b_n)" % percent)
        close = store(sized.where(may_link("a_n", "b_n", "a_bins", "b_bins")).select("a", "a_text_key", "b", "b_text_key"), "candidates")
        ends = [close.select(F.col(side).alias("set_key"), F.col(f"{side}_text_key").alias("k")) for side in "ab"]
        needed = store(ends[0].union(ends[1]).distinct(), "candidate_texts")  # once its size is known, Spark can send it to the texts
        texts = docs.select("text", F.xxhash64("text").alias("text_key"))
        found = texts.join(needed, F.col("text_key") == F.col("k")).select("set_key", shingle_set("text").alias("tokens"))
        whole = store(found, "candidate_sets").dropDuplicates(["set_key"])
        return with_both(close.select("a", "b"), whole).where(links("a_tokens", "b_tokens")).select("a", "b")

    index = read.select(F.explode("keys").alias("k"), F.col("set_key").alias("id")).select("k.key", "id", "k.room")
    possible = f"{100 + percent}L * least(room_x, room_y) >= {percent}L * (n_x + n_y)"
    items = sets.select(F.col("set_key").alias("id"), F.col("rare").alias("oddness"), "n")
    groups = linked_components(index, items, similar, possible)
    named = read.select("doc_id", F.col("n").alias("n_shingles"), "set_key").join(groups, F.col("set_key") == F.col("node"), "left")
    named = named.withColumn("group", F.coalesce("root", "set_key"))
    smallest = named.where("group is not null").groupBy(F.col("group").alias("of")).agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, F.col("group") == F.col("of"), "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
