"""Vector searches against brute force; the vectors are random."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.llm import nearest_vectors, topk_search


@pytest.fixture(scope="module")
def vectors(spark):
    x = np.random.default_rng(5).standard_normal((600, 16)).round(3)
    x[100:160] = x[0]  # many copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1050, [float("nan")] * 16), (1100, []), (1150, [1.0, None] * 8)]
    return x, spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")


def brute(scores, q):
    order = np.lexsort((np.arange(len(scores)), -scores))
    return [(int(i), float(scores[i])) for i in order if i != q][:5]


def by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_largest_products_are_exact(vectors):
    x, df = vectors
    whole = np.floor(256 * x)
    got = by_query(topk_search.top_products(df, F.col("vec_id") % 50 == 0).collect())
    assert got == {q: brute(whole @ whole[q], q) for q in range(0, 600, 50)}


def test_nearest_vectors_are_found(vectors):
    x, df = vectors
    unit = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
    got = by_query(nearest_vectors.nearest(df, F.col("vec_id") % 50 == 0).collect())
    want = {q: brute(unit @ unit[q], q) for q in range(0, 600, 50)}
    assert got.keys() == want.keys()
    found = [score >= want[q][-1][1] - 1e-9 for q in want for _, score in got[q]]
    assert np.mean(found) >= 0.9 and len(found) == 60
    assert [i for i, _ in got[0]] == [100, 101, 102, 103, 104]


def test_no_usable_vectors(vectors):
    none = vectors[1].where("vec_id >= 1000")
    assert topk_search.top_products(none, F.lit(True)).count() == 0
    assert nearest_vectors.nearest(none, F.lit(True)).count() == 0


def test_vectors_of_every_length_are_searched(spark):
    x = np.random.default_rng(6).standard_normal((160, 8)).round(3)
    rows = [(i, v[: 8 if i < 100 else 4].tolist()) for i, v in enumerate(x)]
    got = by_query(nearest_vectors.nearest(spark.createDataFrame(rows, "vec_id long, vector array<double>"), F.col("vec_id") % 50 == 0).collect())
    for q, found in got.items():
        same = [i for i, v in rows if len(v) == len(rows[q][1]) and i != q]
        cosine = {i: np.dot(rows[i][1], rows[q][1]) / np.linalg.norm(rows[i][1]) / np.linalg.norm(rows[q][1]) for i in same}
        assert [i for i, _ in found] == sorted(same, key=lambda i: -cosine[i])[:5]
    assert got.keys() == {0, 50, 100, 150}


def test_fitting_centroids_needs_no_memory_for_all_pairs():
    sample = nearest_vectors.unit(np.random.default_rng(3).standard_normal((8_000, 8)))
    tracemalloc.start()
    try:
        centres = nearest_vectors.centroids(sample, 800, rounds=1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert centres.shape == (800, 8) and peak < 8_000 * 800 * 8 / 2
