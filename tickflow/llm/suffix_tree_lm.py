"""Language model over a probabilistic suffix tree of byte contexts.

A text is its words, A-Z lower-cased, each followed by a space, and an end
mark.  The tree holds the contexts of up to ``DEPTH`` bytes that occur at least
``LEAST_COUNT`` times in the training text and whose next symbol is
distributed clearly unlike that of the next shorter context.  Distributions
are smoothed with those of shorter contexts and, at the root, with all 256
byte values, so every text has a probability.  Each symbol is scored after the
longest context in the tree.

Both limits are fixed, so the tree grows with the training text.  It is never
in one place: contexts that end alike form a branch, and branches are spread
over the cluster.  Texts are counted and scored in parts of a few megabytes.  Every part
lists its distinct grams, a gram being a symbol and the ``DEPTH`` symbols before it.
The branches grow from these lists and then answer them with probabilities.  They read
the lists as a stream, so their memory doesn't depend on how many parts there are.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from tickflow.llm.tables import store, stored_result
from tickflow.llm.text_arrays import LOWER, WHITE, mix, slices, span_hashes, utf8, words

DEPTH = 7  # with the next symbol, a context fills a 64-bit number
LEAST_COUNT = 10
LEAST_GAIN = 10.0  # nats that a context must save over the training text
END = 0x0A
TOP = 3  # contexts up to this length are known to all branches
BRANCHES = 1024
PART_BYTES = 8 << 20
ROUNDS = 2  # the parts are scored in so many rounds, which bounds the disk that their shuffles take
#: Words with at least this share of all tokens are counted in memory, at most 1 / FREQUENT of them.
FREQUENT = 2e-6
MOST_COUNTED = 4_000_000  # distinct words that a task counts before it passes them on
MOST_WAITING = 1_000_000  # grams of a branch that wait until they are added to its counts
LISTS = 64  # lists of grams that a branch answers at once

_SPACED = np.where(WHITE, np.uint8(0x20), LOWER)


def _summed(numbers: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers in order and the sums of their counts."""
    if not len(numbers):
        return numbers, n
    order = np.argsort(numbers, kind="stable")  # fast on the sorted runs that it gets here
    numbers, n = numbers[order], n[order]
    first = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1]))
    return numbers[first], np.add.reduceat(n, first)


def _merged(known: np.ndarray, n: np.ndarray, waiting: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers in order and their counts, after those in ``waiting`` are added."""
    new = np.concatenate([np.zeros(0, np.uint64), *waiting])
    if not len(new):
        return known, n
    new.sort()
    first = np.flatnonzero(np.append(True, new[1:] != new[:-1]))
    new, weight = new[first], np.diff(np.append(first, len(new)))
    return _summed(np.concatenate([known, new]), np.concatenate([n, weight])) if len(known) else (new, weight)


def count(training: DataFrame) -> DataFrame:
    """kind, code and n: of word hashes (``word``) and texts (``text``)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), []
        texts = 0

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"kind": pa.array(["word"] * len(known), pa.string()), "code": known.view(np.int64), "n": n})

        for batch in batches:
            texts += len(batch)
            for _, data, at in slices(batch.column(0)):
                start, end, _ = words(data, at)
                waiting.append(span_hashes(LOWER[data], start, end))
                if sum(map(len, waiting)) > MOST_COUNTED:
                    known, n = _merged(known, n, waiting)
                    waiting = []
                    if len(known) > MOST_COUNTED:
                        yield rows()
                        known, n = known[:0], n[:0]
        known, n = _merged(known, n, waiting)
        yield rows()
        yield pa.RecordBatch.from_pydict({"kind": ["text"], "code": [0], "n": [texts]})

    return training.select("text").mapInArrow(counted, "kind string, code long, n long").groupBy("kind", "code").agg(F.sum("n").alias("n"))


def _grams(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``grams_of`` for texts that are given as bytes and offsets."""
    # behind each text stand a space, its end mark and the DEPTH end marks before the next text
    line = np.insert(data, np.append(np.zeros(DEPTH, np.int64), np.repeat(at[1:], DEPTH + 2)), 0x20)
    end = at[1:] + np.arange(len(at) - 1) * (DEPTH + 2) + DEPTH + 1
    inside = ~WHITE[line]
    kept = inside.copy()
    kept[1:] |= inside[:-1]  # one space after each word
    line = _SPACED[line]
    ahead = np.append(np.arange(DEPTH), end[:, None] + np.arange(1, DEPTH + 1))
    line[end] = line[ahead] = END
    kept[end] = kept[ahead] = True
    predicted = np.ones(len(line), bool)
    predicted[ahead] = False
    is_end = np.zeros(len(line), bool)
    is_end[end] = True
    line, is_end, predicted = line[kept], is_end[kept], predicted[kept]
    runs = np.ndarray(len(line) - DEPTH, "<u8", line, strides=(1,))[predicted[DEPTH:]]
    sizes = np.diff(np.flatnonzero(is_end[predicted]), prepend=-1)
    return runs << np.uint64(8) | runs >> np.uint64(56), sizes


def grams_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every symbol of the texts with the ``DEPTH`` symbols before it as one number, and how many each text has.

    The lowest byte is the symbol, the highest the one just before it, so in order of
    these numbers contexts that end alike stand together.
    """
    grams, sizes, n = np.empty(len(utf8(texts)[0]) + 2 * len(texts), np.uint64), [np.zeros(0, np.int64)], 0
    for _, data, at in slices(texts):
        some, size = _grams(data, at)
        grams[n : n + len(some)] = some
        n += len(some)
        sizes.append(size)
    return grams[:n], np.concatenate(sizes)


def _distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams in order and how often each occurs; sorts ``grams`` in place."""
    grams.sort()
    first = _firsts(grams)
    return grams[first], np.diff(np.append(first, len(grams)))


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers begins."""
    begins = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def _after(grams: np.ndarray, n: int) -> np.ndarray:
    """The grams with only the last ``n`` symbols of their contexts."""
    return grams & np.uint64((1 << 64) - (1 << 64 - 8 * n) | 0xFF)


def branch_of(grams: np.ndarray) -> np.ndarray:
    """Branch of the tree that holds the contexts of each gram that are longer than ``TOP``."""
    return (mix(grams >> np.uint64(64 - 8 * (TOP + 1))) % np.uint64(BRANCHES)).astype(np.int16)


def by_branch(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of distinct grams by branch, the branches that occur, and where each begins and ends in that order."""
    branch = branch_of(grams)
    order = np.argsort(branch, kind="stable")
    names, begin = np.unique(branch[order], return_index=True)
    return order, names.astype(np.int32), np.append(begin, len(grams)).astype(np.int32)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Each branch of a batch that is sorted by branch, with its rows."""
    branch = batch["branch"].to_numpy()
    first = np.flatnonzero(np.append(True, branch[1:] != branch[:-1])) if len(branch) else []
    for a, b in zip(first, np.append(first[1:], len(branch)).astype(int)):
        yield int(branch[a]), batch.slice(a, b - a)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists that end at ``ends``."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(values))


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers, which take a fifth of the space when they are in order."""
    return len(values).to_bytes(8, "little") + pa.compress(np.ascontiguousarray(values).view(np.uint8), "zstd", asbytes=True)


def _unpacked(data: pa.Scalar, kind: type) -> np.ndarray:
    data = data.as_buffer()
    n = int.from_bytes(data[:8].to_pybytes(), "little")
    return np.frombuffer(pa.decompress(data[8:], n * np.dtype(kind).itemsize, "zstd"), kind)


def _short(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grams with contexts of only ``TOP`` symbols and their counts, from distinct grams in order."""
    first = _firsts(grams >> np.uint64(64 - 8 * TOP))
    first, names, counts = np.append(first, len(grams)), [], []
    for a in range(0, len(first) - 1, 4096):
        runs = first[a : a + 4097]
        own = np.repeat(np.arange(len(runs) - 1), np.diff(runs))
        symbol = (grams[runs[0] : runs[-1]] & np.uint64(0xFF)).view(np.int64)
        sums = np.bincount(own << 8 | symbol, n[runs[0] : runs[-1]])
        at = np.flatnonzero(sums)
        names.append(_after(grams[runs[at >> 8]], TOP) & ~np.uint64(0xFF) | (at & 0xFF).view(np.uint64))
        counts.append(sums[at].astype(np.int32))
    return np.concatenate(names), np.concatenate(counts)


def in_parts(texts: DataFrame) -> DataFrame:
    """``texts`` with a column part, which spreads them over parts of about ``PART_BYTES``."""
    n_parts = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // PART_BYTES)
    return texts.withColumn("part", F.pmod(F.xxhash64(*texts.columns), F.lit(n_parts)).cast("int"))


def count_grams(parts: DataFrame) -> DataFrame:
    """part, branch, grams and counts: the distinct grams of each part of ``parts`` (part, learned, text).

    ``counts`` says how often a gram occurs in the texts that are learned from.  Both lists are packed.
    Branch -1 has the counts of the grams with contexts of only ``TOP`` symbols.
    """

    def counted(part: pa.Table) -> pa.Table:
        text, learned = part["text"].combine_chunks(), part["learned"].combine_chunks()
        others, n_others = _distinct(grams_of(text.filter(pc.invert(learned)))[0])
        grams, n = _distinct(grams_of(text)[0])
        n = n.astype(np.int32)
        n[np.searchsorted(grams, others)] -= n_others.astype(np.int32)
        short = _short(grams, n)
        order, names, begin = by_branch(grams)
        grams, n = grams[order], n[order]
        lists = ([_packed(top), *(_packed(x[a:b]) for a, b in zip(begin, begin[1:]))] for top, x in zip(short, (grams, n)))
        number = np.full(len(names) + 1, part["part"][0].as_py(), np.int32)
        return pa.table([number, np.append(np.int32(-1), names), *(pa.array(x, pa.binary()) for x in lists)], ["part", "branch", "grams", "counts"])

    return parts.select("part", "learned", "text").groupBy("part").applyInArrow(counted, "part int, branch int, grams binary, counts binary")


class Contexts:
    """Contexts of ``shortest`` to ``longest`` symbols, from counts of grams; ``above`` has the shorter ones."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, shortest: int, longest: int, above: Contexts | None = None):
        self.above, self.levels, self.shortest = above, [], shortest
        chance = np.zeros(0)
        for k in range(shortest, longest + 1):
            if not len(grams):
                break
            names, place = np.unique(_after(grams, k), return_inverse=True)
            n = np.bincount(place, counts, len(names))
            first = _firsts(names >> np.uint64(8))
            contexts, kinds, total = names[first] >> np.uint64(8), np.diff(np.append(first, len(names))), np.add.reduceat(n, first)
            own = np.repeat(np.arange(len(first)), kinds)
            often = total >= LEAST_COUNT if k else total > 0  # what is rarer has no frequent longer contexts either
            if not often.any():
                break
            if self.levels:
                shorter = np.empty(len(names))
                shorter[place] = chance
            else:
                shorter = self.chances(names)[0]
            here = (n + kinds[own] * shorter) / (total + kinds)[own]
            stays = often[own]
            longer = stays[place]
            grams, counts, chance = grams[longer], counts[longer], here[place[longer]]
            names, n, own, here, shorter = names[stays], n[stays], (np.cumsum(often) - 1)[own[stays]], here[stays], shorter[stays]
            contexts, total, kinds = contexts[often], total[often], kinds[often]
            gain = np.bincount(own, n * np.log(here / shorter), len(contexts))
            self.levels.append((k, names, n, contexts, total, kinds, (gain >= LEAST_GAIN) | (k == 0)))

    def prune(self) -> None:
        """Leave out contexts that neither are in the tree nor end one that is; no probability in the tree needs them."""
        levels, longer = [], np.zeros(0, np.uint64)
        for k, names, n, contexts, total, kinds, kept in reversed(self.levels):
            needed = kept.copy()
            needed[np.searchsorted(contexts, _after(longer << np.uint64(8), k) >> np.uint64(8))] = True
            longer = contexts[needed]
            if len(longer):
                own = needed[np.searchsorted(contexts, names >> np.uint64(8))]
                n = n[own].astype(np.min_scalar_type(int(n.max())))
                levels.append((k, names[own], n, longer, total[needed], kinds[needed], kept[needed]))
        self.levels = levels[::-1]

    def chances(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each gram's last symbol after the longest context that was counted, and after the longest in the tree."""
        if self.above:
            short, place = np.unique(_after(grams, self.shortest - 1), return_inverse=True)
            chance, in_tree = (x[place] for x in self.above.chances(short))
        else:
            chance, in_tree = np.full(len(grams), 1 / 256), np.full(len(grams), 1 / 256)
        rest = np.arange(len(grams))
        for k, names, n, contexts, total, kinds, kept in self.levels:
            gram = _after(grams[rest], k)
            context = gram >> np.uint64(8)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            known = contexts[at] == context
            rest, gram, at = rest[known], gram[known], at[known]  # no longer context of the others is known either
            place = np.minimum(np.searchsorted(names, gram), len(names) - 1)
            seen = np.where(names[place] == gram, n[place], 0)
            chance[rest] = (seen + kinds[at] * chance[rest]) / (total[at] + kinds[at])
            in_tree[rest[kept[at]]] = chance[rest[kept[at]]]
        return chance, in_tree


def top_of_tree(counts: DataFrame) -> Contexts:
    """Contexts of up to ``TOP`` symbols, which all branches share."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams, n in zip(batch["grams"], batch["counts"]):
                yield pa.RecordBatch.from_pydict({"gram": _unpacked(grams, np.int64), "n": _unpacked(n, np.int32).astype(np.int64)})

    sums = counts.where("branch < 0").select("grams", "counts").mapInArrow(ends, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = store(sums, "short_grams").toArrow()
    return Contexts(rows["gram"].to_numpy().view(np.uint64), rows["n"].to_numpy(), 0, TOP)


def _logs(branch: Contexts, grams: np.ndarray) -> np.ndarray:
    return np.log10(branch.chances(grams)[1]).astype(np.float32)


def tree_of(counts: DataFrame) -> DataFrame:
    """branch and tree: the contexts of each branch, from ``count_grams``.  Branch -1 has those that all branches share."""
    top = top_of_tree(counts)
    sent = counts.sparkSession.sparkContext.broadcast(top)

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, grams, n, waiting, n_waiting = -1, np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

        def added() -> tuple[np.ndarray, np.ndarray]:
            more, weight = (np.concatenate(x) for x in zip((grams, n), *waiting))
            return _summed(more, weight)

        def row() -> pa.RecordBatch:
            branch = Contexts(*added(), TOP + 1, DEPTH, sent.value)
            branch.prune()
            return pa.RecordBatch.from_pydict({"branch": pa.array([at], pa.int32()), "tree": pa.array([pickle.dumps(branch.levels)], pa.binary())})

        for batch in batches:
            for branch, rows in _runs(batch):
                if branch != at:
                    if at >= 0:
                        yield row()
                    at, grams, n, waiting, n_waiting = branch, grams[:0], n[:0], [], 0
                for more, weight in zip(rows["grams"], rows["counts"]):
                    more, weight = _unpacked(more, np.uint64), _unpacked(weight, np.int32)
                    waiting.append((more[weight > 0], weight[weight > 0]))
                    n_waiting += len(more)
                    if n_waiting > max(MOST_WAITING, len(grams)):
                        grams, n = added()
                        waiting, n_waiting = [], 0
        if at >= 0:
            yield row()

    kind = "branch int, tree binary"
    shared = counts.sparkSession.createDataFrame([(-1, pickle.dumps(top))], kind)
    lists = counts.where("branch >= 0").select("branch", "grams", "counts").repartition("branch").sortWithinPartitions("branch")
    return store(lists.mapInArrow(grown, kind).unionByName(shared), "tree")


@stored_result
def grown_tree(training: DataFrame) -> DataFrame:
    """The tree of the texts in ``training``, as ``tree_of`` returns it."""
    return tree_of(store(count_grams(in_parts(training.select("text", F.lit(True).alias("learned")))), "gram_counts"))


class GramLogs:
    """Looks up the log10 probabilities of grams, given those of the distinct ``grams`` in order and their counts."""

    #: Least count, bits and factor of each hash table.  Frequent grams come first, in a table that fits a cache.
    TABLES = (8, 18, 0x9E3779B97F4A7C15), (1, 22, 0xD1342543DE82EF95), (1, 20, 0xBF58476D1CE4E5B9)

    def __init__(self, grams: np.ndarray, counts: np.ndarray, logs: np.ndarray):
        self.tables = []
        for least, bits, factor in self.TABLES:
            names, values = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.float32)
            names[0] = 1  # zero marks an empty slot, and a gram may be zero too
            often = np.flatnonzero(counts >= least)
            slot = self._slot(grams[often], bits, factor)
            names[slot], values[slot] = grams[often], logs[often]
            left = np.ones(len(grams), bool)
            left[often] = names[slot] != grams[often]
            grams, counts, logs = grams[left], counts[left], logs[left]
            self.tables.append((names, values))
        self.grams, self.logs = grams, logs

    def _slot(self, grams: np.ndarray, bits: int, factor: int) -> np.ndarray:
        return (grams * np.uint64(factor) >> np.uint64(64 - bits)).view(np.int64)

    def of(self, grams: np.ndarray) -> np.ndarray:
        out, rest = np.empty(len(grams), np.float32), np.arange(len(grams))
        for (names, values), (_, bits, factor) in zip(self.tables, self.TABLES):
            slot = self._slot(grams, bits, factor)
            out[rest] = values[slot]
            other = names[slot] != grams
            grams, rest = grams[other], rest[other]
        if len(rest):
            out[rest] = self.logs[np.searchsorted(self.grams, grams)]
        return out


def gram_logs(asked: DataFrame, tree: DataFrame) -> DataFrame:
    """part, branch and logs: log10 probabilities for the ``grams`` of each row of ``asked`` (part, branch, grams).

    ``grams`` are lists of numbers, or packed as ``count_grams`` returns them; ``logs`` have the same form.
    """
    is_packed = isinstance(asked.schema["grams"].dataType, BinaryType)
    sent = asked.sparkSession.sparkContext.broadcast(pickle.loads(tree.where("branch = -1").first()["tree"]))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [_packed(np.array(x.as_py(), np.int64)) for x in batch["grams"]]
            yield pa.RecordBatch.from_pydict({"part": batch["part"], "branch": batch["branch"], "grams": pa.array(lists, pa.binary())})

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, branch = -1, Contexts(np.zeros(0, np.uint64), np.zeros(0, np.int64), TOP + 1, DEPTH, sent.value)
        for batch in batches:
            for name, rows in _runs(batch):
                if name != at:
                    at, branch.levels = name, []
                if rows["tree"][0].is_valid:
                    branch.levels, rows = pickle.loads(rows["tree"][0].as_py()), rows.slice(1)
                for row in range(0, len(rows), LISTS):
                    some = rows.slice(row, LISTS)
                    lists = [_unpacked(x, np.uint64) for x in some["grams"]]
                    grams, place = np.unique(np.concatenate(lists), return_inverse=True)
                    logs, ends = _logs(branch, grams)[place], np.cumsum([len(x) for x in lists])
                    logs = pa.array([_packed(x) for x in np.split(logs, ends[:-1])], pa.binary()) if is_packed else _lists(logs, ends)
                    yield pa.RecordBatch.from_pydict({"part": some["part"], "branch": some["branch"], "logs": logs})

    asked = asked.select("part", "branch", "grams")
    if not is_packed:
        asked = asked.mapInArrow(packed, "part int, branch int, grams binary")
    branches = tree.where("branch >= 0").select(F.lit(-1).alias("part"), "branch", F.lit(None).cast("binary").alias("grams"), "tree")
    rows = branches.unionByName(asked.withColumn("tree", F.lit(None).cast("binary")))
    return rows.repartition("branch").sortWithinPartitions("branch", "part").mapInArrow(answered, f"part int, branch int, logs {'binary' if is_packed else 'array<float>'}")


@stored_result
def logs_of_parts(parts: DataFrame, training: DataFrame | None) -> DataFrame:
    """``gram_logs`` for the grams of ``parts``, by the tree of ``training`` or else of the learned texts of the parts."""
    asked = store(count_grams(parts), "gram_counts")
    return gram_logs(asked.where("branch >= 0"), tree_of(asked) if training is None else grown_tree(training))


def score_documents(docs: DataFrame, training: DataFrame | Column) -> DataFrame:
    """Scores of all rows of ``docs`` (with all their columns) by the model of the texts in ``training``.

    ``training`` may also be a condition for the rows of ``docs`` to learn from; their grams are then counted only once.
    Adds n_tokens (words and one end), n_known (those that occur in
    training), train_tokens, base_score and score.  ``base_score`` is the log10 probability
    under single-token frequencies with one added to each count, ``score`` that
    under the suffix tree.  A null text is an empty one.
    """
    spark = docs.sparkSession
    own = not isinstance(training, DataFrame)
    counts = store(count(docs.where(training) if own else training), "symbol_counts")
    tokens = counts.where("n > 0")
    n_all, n_kinds = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    texts = tokens.where("kind = 'text'").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    often = tokens.where(F.col("kind") == "word").where(F.col("n") >= n_all * FREQUENT).select("code", "n").toArrow()
    code, n = often["code"].to_numpy().view(np.uint64), often["n"].to_numpy()
    order = np.argsort(code)
    frequent = spark.sparkContext.broadcast((code[order], np.log10(n[order] + 1.0)))

    keep = [c for c in docs.columns if c != "text"]
    learned = F.coalesce(training, F.lit(False)) if own else F.lit(False)
    placed = in_parts(docs.select(F.struct(*keep).alias("doc"), learned.alias("learned"), "text"))

    def scored(part: pa.Table, found: pa.Table) -> pa.Table:
        text = part["text"].combine_chunks()
        grams, n = _distinct(grams_of(text)[0])
        logs_here = np.empty(len(grams), np.float32)
        logs_here[by_branch(grams)[0]] = np.concatenate([_unpacked(x, np.float32) for x in found.sort_by("branch")["logs"]])
        known_grams = GramLogs(grams, n, logs_here)
        scores = np.concatenate([np.add.reduceat(known_grams.of(g), np.cumsum(size) - size, dtype=np.float64) for g, size in (_grams(data, at) for _, data, at in slices(text))])
        known, logs = frequent.value
        parts: list[list[np.ndarray]] = [[] for _ in range(5)]
        for _, data, at in slices(text):
            start, end, first = words(data, at)
            names = span_hashes(LOWER[data], start, end)
            place = np.minimum(np.searchsorted(known, names), max(0, len(known) - 1))
            here = known[place] == names if len(known) else np.zeros(len(names), bool)
            sums = np.concatenate([[0.0], np.cumsum(np.where(here, logs[place], 0) if len(known) else np.zeros(len(names)))])
            upto = np.concatenate([[0], np.cumsum(here)])
            n_words, n_frequent = np.diff(first), np.diff(upto[first])
            for column, value in zip(parts, (n_words, n_frequent, np.diff(sums[first]), n_words - n_frequent, names[~here].view(np.int64))):
                column.append(value)
        n_words, n_frequent, log_counts, n_rare, rare = (np.concatenate(p) if p else np.zeros(0, np.int64) for p in parts)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_rare)]).astype(np.int32)), pa.array(rare, pa.int64()))
        return pa.table({"doc": part["doc"], "n_words": n_words, "n_frequent": n_frequent, "log_counts": log_counts, "score": scores, "rare": lists})

    logs = logs_of_parts(placed, None if own else training)
    kind = StructType([placed.schema["doc"]]).add("n_words", "long").add("n_frequent", "long").add("log_counts", "double").add("score", "double").add("rare", ArrayType(LongType()))
    rounds = []
    for k in range(ROUNDS):
        asking, answers = (x.where(F.col("part") % ROUNDS == k).groupBy("part") for x in (placed, logs))
        found = asking.cogroup(answers).applyInArrow(scored, kind)
        rounds.append(store(found.withColumn("row", F.monotonically_increasing_id() * ROUNDS + k), "scores"))
    read = reduce(DataFrame.unionByName, rounds)
    rare = read.select("row", F.explode("rare").alias("word")).join(tokens.where("kind = 'word'").select(F.col("code").alias("word"), "n"), "word")
    sums = rare.groupBy(F.col("row").alias("of")).agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + F.lit(1.0))).alias("rare_logs"))
    n_tokens = F.col("n_words") + 1
    logs = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0)) + F.log10(F.lit(texts + 1.0))
    return read.join(sums, F.col("row") == F.col("of"), "left").select(
        "doc.*",
        n_tokens.alias("n_tokens"),
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + F.lit(int(texts > 0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (logs - n_tokens * F.log10(F.lit(float(n_all + n_kinds + 1)))).alias("base_score"),
        F.col("score").alias("score"),
    )
