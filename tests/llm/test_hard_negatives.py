"""Hard negatives against brute force; the vectors are random."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<float>, score string"


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 4)


def expected(rows, anchors, k=5):
    out = set()
    x = {i: [int(np.floor(256 * float(c))) for c in v] for i, _, v in rows}
    labels = {i: label for i, label, _ in rows}
    for a in anchors:
        if a not in x:
            continue
        score = {i: sum(p * q for p, q in zip(v, x[a])) for i, v in x.items() if i != a and len(v) == len(x[a])}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:k]:
            window = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, r + 1, i, score[p], score[i]) for r, i in enumerate(window[:k])}
    return out


def test_negatives_equal_brute_force(spark, small_blocks):
    rng = np.random.default_rng(2)
    x = np.round(rng.standard_normal((400, 6)), 1).astype(np.float32)  # rounded, so that scores tie
    x[50:120] = x[7]
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(x)]
    rows += [(400 + i, i % 3, [1.0, i / 8]) for i in range(20)]  # of another length
    odd = [(500, 1, None), (510, None, x[0].tolist()), (520, 1, [float("nan")] * 6), (530, 1, [None] * 6), (540, 1, [])]
    df = spark.createDataFrame([(*r, "extra") for r in rows + odd + rows[10:11]], SCHEMA)
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == expected(rows, range(0, 550, 10)) and len(got) == len({tuple(r) for r in got}) > 100


def test_no_rows_and_a_single_label(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    one = spark.createDataFrame([(i, 1, [1.0, float(i)], "") for i in range(5)], SCHEMA)
    assert hard_negatives.hard_negatives(one, F.lit(True)).count() == 0
