"""Exact top-k search by inner product over sorted lists, without random access.

Every dimension of a block of vectors is a list sorted by value.  A query
reads all lists in step, from the top where its own component is positive and
from the bottom where it is negative.  What has been read bounds each
vector's score from below and above.  A vector whose upper bound is under the
k-th best lower bound is out; reading stops when few are left or the lists
end, and the remaining scores are resolved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import store
from tickflow.llm.vector_classes import answers, best, search_in_blocks, usable, vector_classes


def sorted_list_search(queries: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, row number and inner product of the ``k`` best rows for every query.

    Exact for whole numbers whose products sum up to less than 2**53.  Bounds of all
    queries are matrix products, since a list is read to the same depth by all.
    """
    n = len(rows)
    lists = np.sort(rows, axis=0)
    place = np.argsort(np.argsort(rows, axis=0, kind="stable"), axis=0, kind="stable")
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    left = np.ones((len(queries), n), bool)
    reading = np.arange(len(queries))
    depth = n // 8
    while n > 4 * k and 0 < depth < n and len(reading):
        from_top, from_bottom = place >= n - depth, place < depth
        a, b = up[reading], down[reading]
        read = a @ np.where(from_top, rows, 0).T + b @ np.where(from_bottom, rows, 0).T
        unread_top, unread_bottom = (~from_top).T.astype(float), (~from_bottom).T.astype(float)
        upper = read + (a * lists[n - depth - 1]) @ unread_top + (b * lists[depth]) @ unread_bottom
        lower = read + (a * lists[0]) @ unread_top + (b * lists[-1]) @ unread_bottom
        bar = np.partition(lower, n - k, axis=1)[:, n - k]
        left[reading] &= upper >= bar[:, None]
        reading = reading[left[reading].sum(axis=1) > 4 * k]
        depth *= 2
    found = []
    for q in range(len(queries)):
        row = np.flatnonzero(left[q])
        found.append(best(np.full(len(row), q), row, rows[row] @ queries[q], k))
    return tuple(np.concatenate(x) for x in zip(*found))


def top_products(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` largest integer inner products of every query with all other vectors.

    ``vectors`` has vec_id and vector; ``is_query`` is a condition on its rows.  Each component x
    counts as floor(``scale`` * x).  Returns query_id, rank, vec_id and score;
    ties go to the smaller id.  Vectors that are null, empty or hold a null or
    non-finite component take no part, and vectors of different lengths don't
    meet.  Rows that repeat an id and vector count once.
    """
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    points = store(vectors.where(usable(F.col("vector"))).select("vec_id", whole.alias("vector"), is_query.alias("asks")), "vectors")
    classes = store(vector_classes(points, k).withColumn("list", F.size("vector")), "vector_classes")
    queries = store(
        points.where("asks").select(F.col("vec_id").alias("query_id"), "vector").distinct().join(classes, "vector").drop("ids"), "queries"
    )
    found = search_in_blocks(
        queries.select("list", "class_id", "vector").distinct(), classes, lambda q, x: sorted_list_search(q, x, k + 1), 2048, 8192
    )
    return answers(found, queries.select("query_id", "class_id"), k).withColumn("score", F.col("score").cast("long"))
