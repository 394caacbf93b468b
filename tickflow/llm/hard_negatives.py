"""Hard negatives for training embedding models, mined with a secondary sort.

For each anchor, the nearest vectors of its own label are positives.  A
negative has another label and scores at most as high as a positive, but not
much lower.  Scores are exact inner products of whole numbers.

Scored pairs are keyed by (anchor, descending score, id).  The shuffle brings
an anchor's pairs into one partition in this order, and one pass over
the partition finds all answers: a positive opens a window, and the negatives
that follow fall into the open windows until these are full.  The pass holds
a few windows and never an anchor's pairs.

Vectors meet anchors in blocks.  A block first gives each anchor's best positives.
Once the final positives are known, it only gives those negatives that can
be among the first in a window, so the sort takes a few pairs per anchor and
block instead of one for every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import store
from tickflow.llm.vector_classes import first_rows, matrix, usable

BLOCK_ANCHORS, BLOCK_ROWS = 1024, 8192


def _in_blocks(anchors: DataFrame, rows: DataFrame, pick: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``pick`` for blocks of anchors and blocks of rows, so that every anchor meets all rows of its width."""
    keys = ["width", "anchor_block", "row_block"]
    sizes = rows.groupBy("width").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("row_blocks"))
    sizes = sizes.join(anchors.groupBy("width").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ANCHORS).cast("int").alias("anchor_blocks")), "width")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))
        return df.join(sizes, "width").withColumns({f"{own}_block": mine, f"{other}_block": every}).drop("row_blocks", "anchor_blocks")

    def run(some: pa.Table, there: pa.Table) -> pa.Table:
        return pick(_single(some), _single(there))

    asked, there = dealt(anchors, "anchor", "row"), dealt(rows, "row", "anchor")
    return asked.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInArrow(run, schema)


def _single(rows: pa.Table) -> pa.Table:
    """Rows in the order of vec_id, one for each."""
    return rows.take(pa.array(np.unique(rows["vec_id"].to_numpy(), return_index=True)[1]))


def _found(anchors: pa.Table, rows: pa.Table, found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    """anchor_id, score and vec_id of the rows found for each anchor, given by number with their scores."""
    anchor = np.concatenate([np.zeros(0, np.int64), *(np.full(len(row), a) for a, row, _ in found)])
    row = np.concatenate([np.zeros(0, np.int64), *(row for _, row, _ in found)])
    score = np.concatenate([np.zeros(0), *(score for *_, score in found)]).astype(np.int64)
    return pa.table({"anchor_id": anchors["vec_id"].take(pa.array(anchor)), "score": score, "vec_id": rows["vec_id"].take(pa.array(row))})


def _scores(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor its number, its inner product with every row, and which rows share its label."""
    if len(anchors) and len(rows):
        labels, whole = rows["label"].to_numpy(), matrix(rows["vector"])
        for a, (label, products) in enumerate(zip(anchors["label"].to_numpy(), matrix(anchors["vector"]) @ whole.T)):
            yield a, products, labels == label


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """The first ``negatives`` hard negatives for each of the ``positives`` nearest positives of every anchor.

    ``vectors`` has vec_id, label and vector; ``is_anchor`` is a condition on its rows.  Each component x
    counts as floor(``scale`` * x).  A negative's score is at most the positive's
    and at least ``least_percent`` of it, so a positive with a negative score has none.
    Higher scores come first and ties go to the smaller id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Rows without a label, and vectors that are null, empty or hold a null or non-finite
    component, take no part.  Vectors of different lengths don't meet.  Rows that repeat
    a vec_id are taken for copies and count once.  Inner products must stay below 2**53.
    """
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    chosen = vectors.where(usable(F.col("vector")) & F.col("label").isNotNull())
    rows = store(chosen.select("vec_id", "label", whole.alias("vector"), F.size("vector").alias("width"), is_anchor.alias("asks")), "vectors")
    columns = ["vec_id", "label", "vector", "width"]
    anchors, rows = rows.where("asks").select(*(F.col(c).alias(c) for c in columns)), rows.select(*columns)
    kind = dict(vectors.dtypes)["vec_id"]
    pair = f"anchor_id {kind}, score long, vec_id {kind}"

    def nearest_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found, ids = [], rows["vec_id"].to_numpy()
        for a, products, alike in _scores(anchors, rows):
            row = np.flatnonzero(alike & (ids != anchors["vec_id"][a].as_py()))
            row = row[np.argsort(-products[row], kind="stable")[:positives]]
            found.append((a, row, products[row]))
        return _found(anchors, rows, found)

    def windows_filled(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        for a, products, alike in _scores(anchors, rows):
            windows = np.array(anchors["windows"][a].as_py())
            row = np.flatnonzero(~alike & (products <= windows.max()) & (100 * products >= least_percent * windows.min()))
            row = row[np.argsort(-products[row], kind="stable")]
            first = np.searchsorted(-products[row], -windows)  # of those that score no higher than the positive
            row = row[np.unique(np.concatenate([np.arange(x, min(x + negatives, len(row))) for x in first]))]
            found.append((a, row, products[row]))
        return _found(anchors, rows, found)

    near = _in_blocks(anchors, rows, nearest_positives, pair)
    near = store(first_rows(near, "anchor_id", [F.col("score").desc(), "vec_id"], positives), "positives")
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("windows"))
    below = _in_blocks(anchors.join(windows, "vec_id"), rows, windows_filled, pair)

    # Of equal scores positives come first, since a window takes negatives that score the same.
    pairs = near.withColumn("turn", F.lit(0)).unionByName(below.withColumn("turn", F.lit(1)))
    in_order = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.col("score").desc(), "turn", "vec_id")

    def emitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        anchor, windows = None, []
        for batch in batches:
            out = []
            for at, score, row, turn in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "score", "vec_id", "turn"))):
                if at != anchor:
                    anchor, windows = at, []
                if turn == 0:
                    windows.append([row, score, 0])
                    continue
                windows = [w for w in windows if w[2] < negatives and 100 * score >= least_percent * w[1]]
                for w in windows:
                    w[2] += 1
                    out.append((at, w[0], w[2], row, w[1], score))
            types = [batch.schema.field("vec_id").type if name.endswith("_id") else pa.int32() if name == "rank" else pa.int64() for name in names]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], types[k]) for k in range(len(names))], names)

    return in_order.mapInArrow(emitted, f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, positive_score long, negative_score long")
