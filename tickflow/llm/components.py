"""Connected components by distributed union-find.

Tasks first join the edges they hold, about ``TASK_EDGES`` each, by union-find.
What they find is rewired in rounds until every node hangs on the smallest one
it can reach (R. Kiveris et al., "Connected components in MapReduce and
beyond", 2014).  These steps are joins and minima by node.  Each round is
stored, so no plan grows and no state passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import store, stored_result


TASK_EDGES = 100_000


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of a task's edges with the smallest one that these edges connect it with."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (above := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[above]
        return x

    for batch in batches:
        for x, y in zip(*(column.to_pylist() for column in batch.columns)):
            x, y = top(x), top(y)
            parent[max(x, y)] = min(x, y)
    found = [(x, top(x)) for x in list(parent) if parent[x] != x]
    yield pa.RecordBatch.from_arrays([pa.array([pair[k] for pair in found], pa.int64()) for k in (0, 1)], ["node", "root"])


def _joined(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Edges (node, root) joined task by task, and whether one task held them all."""
    edges = store(edges, "links")
    tasks = edges.count() // TASK_EDGES + 1
    return store(edges.coalesce(tasks).mapInArrow(_forest, "node long, root long"), "links"), tasks == 1


def _is_settled(tree: DataFrame) -> bool:
    """Whether every node has one root and no root is itself a node."""
    roots = tree.groupBy("node").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    if not roots.where("low < high").isEmpty():
        return False
    return tree.join(tree.select(F.col("root").alias("other")), F.col("node") == F.col("other"), "left_semi").isEmpty()


@stored_result
def connected_components(edges: DataFrame) -> DataFrame:
    """node and root, the smallest id it is connected with, for every node of ``edges`` (a, b) that isn't a root."""
    tree, whole = _joined(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root"))
    while not (whole or _is_settled(tree)):
        both = tree.unionByName(tree.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select(F.col("node").alias("of"), F.least("of", "low").alias("low"))
        larger = (
            both.where("root > node").join(lowest, F.col("node") == F.col("of")).select(F.col("root").alias("node"), F.col("low").alias("root"))
        )
        larger = store(larger.unionByName(tree.join(lowest, F.col("node") == F.col("of")).select("node", F.col("low").alias("root"))).where("node > root").distinct(), "links")
        lowest = larger.groupBy("node").agg(F.min("root").alias("low")).withColumnRenamed("node", "of")
        smaller = larger.join(lowest, F.col("node") == F.col("of")).select(F.col("root").alias("node"), F.col("low").alias("root"))
        tree, whole = _joined(smaller.unionByName(lowest.select(F.col("of").alias("node"), F.col("low").alias("root"))).where("node > root").distinct())
    return tree
