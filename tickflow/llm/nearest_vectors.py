"""Approximate nearest neighbours by cosine, scanning dimensions adaptively.

Vectors of length one are put into the lists of their nearest centroids.  A
query looks into the nearest lists.  There, candidates are compared on a few
columns of randomly rotated vectors at a time.  After a rotation, the
distance over d of D columns, times D/d, estimates the whole distance with an
error that falls as 1/sqrt(d).  A candidate leaves as soon as a test finds
its distance to be above that of the k-th best so far.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tickflow.llm.tables import store
from tickflow.llm.vector_classes import answers, best, matrix, search_in_blocks, usable, vector_classes

COLUMNS = 16  # compared at a time
CERTAINTY = 2.1  # error bound of the test in units of 1/sqrt(d)
SAMPLE = 20_000  # vectors at most that centroids are fitted on
COMPARED = 1024  # vectors compared with all centroids at a time


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the largest component is divided out first, so none overflows."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def rotation(width: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every call."""
    q, r = np.linalg.qr(np.random.default_rng(7).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def centroids(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means from evenly spaced rows of the sample.

    Rows are compared with all centres some at a time, so memory doesn't grow with rows times lists.
    """
    centres = sample[np.linspace(0, len(sample) - 1, lists).astype(int)]
    for _ in range(rounds):
        total = np.zeros_like(centres)
        for row in range(0, len(sample), COMPARED):
            some = sample[row : row + COMPARED]
            np.add.at(total, (some @ centres.T).argmax(axis=1), some)
        full = np.abs(total).max(axis=1) > 0
        centres[full] = unit(total[full])
    return centres


def adaptive_scan(queries: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, row number and cosine of about the ``k`` nearest rows of every query."""
    width = rows.shape[1]
    turn = rotation(width)
    turned = unit(rows) @ turn
    blocks = [np.ascontiguousarray(turned[:, c : c + COLUMNS]) for c in range(0, width, COLUMNS)]
    size = np.sqrt((rows * rows).sum(axis=1))
    found = []
    for q, point in enumerate(unit(queries) @ turn):
        start = np.arange(min(len(rows), 8 * k))  # compared in full, for a first k-th distance
        far = np.partition(((turned[start] - point) ** 2).sum(axis=1), min(k, len(start)) - 1)[min(k, len(start)) - 1]
        far = far if len(start) >= k else np.inf
        left, distance = np.arange(len(rows)), np.zeros(len(rows))
        for c, block in enumerate(blocks):
            seen = min(width, (c + 1) * COLUMNS)
            part = (block if len(left) == len(rows) else block[left]) - point[c * COLUMNS : seen]
            distance = distance + np.einsum("ij,ij->i", part, part)
            slack = 1 if seen == width else (1 + CERTAINTY / math.sqrt(seen)) ** 2
            keep = distance * (width / seen) <= far * slack + 1e-9
            left, distance = left[keep], distance[keep]
        cosine = (rows[left] * queries[q]).sum(axis=1) / (size[left] * np.sqrt((queries[q] * queries[q]).sum()))
        found.append(best(np.full(len(left), q), left, cosine, k))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest(vectors: DataFrame, is_query, k: int = 5, probed: float = 0.7) -> DataFrame:
    """About the ``k`` other vectors with the largest cosine, for every query.

    ``vectors`` has vec_id and vector; ``is_query`` is a condition on its rows.  Every vector
    is indexed, by centroids fitted on at most ``SAMPLE`` of them.  A query looks
    into the share ``probed`` of the lists, and into all if there are few.  Returns
    query_id, rank, vec_id and score; ties go to the smaller id.  Vectors that are
    null, empty, all zero or hold a null or non-finite component take no
    part.  Those of one length are searched on their own.
    """
    zero = ~F.exists("vector", lambda x: x != 0)
    wide = F.transform("vector", lambda x: x.cast("double"))
    points = store(vectors.where(usable(F.col("vector")) & ~zero).select("vec_id", wide.alias("vector"), is_query.alias("asks")), "vectors")
    classes = store(vector_classes(points, k), "vector_classes")
    queries = store(
        points.where("asks").select(F.col("vec_id").alias("query_id"), "vector").distinct().join(classes, "vector").select("query_id", "class_id", "vector"),
        "queries",
    )
    widths = [r["width"] for r in classes.select(F.size("vector").alias("width")).distinct().collect()] or [0]
    found = [_nearest_of_width(*(df.where(F.size("vector") == width) for df in (queries, classes)), k, probed) for width in widths]
    return answers(reduce(DataFrame.unionByName, found), queries.select("query_id", "class_id"), k)


def _nearest_of_width(queries: DataFrame, classes: DataFrame, k: int, probed: float) -> DataFrame:
    """class_id (of the query), score and ids of the nearest among distinct vectors of one length."""
    n = classes.count()
    lists = max(1, min(1000, math.isqrt(n) // 2))
    sample = classes.orderBy(F.xxhash64("class_id")).limit(SAMPLE).select("vector").toArrow()
    centres = centroids(unit(matrix(sample["vector"])), lists) if n else np.zeros((1, 1))
    sent = SparkSession.active().sparkContext.broadcast(centres)
    probes = lists if lists < 8 else math.ceil(probed * lists)

    def closest(count: int):
        @F.arrow_udf(ArrayType(IntegerType()))
        def lists_of(vector: pa.Array) -> pa.Array:
            if not len(vector):
                return pa.array([], pa.list_(pa.int32()))
            points, found = unit(matrix(pa.chunked_array([vector]))), []
            for row in range(0, len(points), COMPARED):
                near = points[row : row + COMPARED] @ sent.value.T
                found.extend(np.argsort(-near, axis=1, kind="stable")[:, :count].astype(np.int32))
            return pa.array(found, pa.list_(pa.int32()))

        return lists_of

    rows = classes.withColumn("list", closest(1)("vector")[0])
    asked = queries.select("class_id", "vector").distinct().withColumn("list", F.explode(closest(probes)("vector")))
    return search_in_blocks(asked, rows, lambda q, x: adaptive_scan(q, x, k + 1), 2048, 8192)
