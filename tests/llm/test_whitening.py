"""Whitening against numpy's covariance; the vectors are random."""

import numpy as np
import pytest

from tickflow.llm import whitening

SCHEMA = "vec_id long, vector array<double>, width string"


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((3000, 10)) @ np.diag(np.arange(1, 11)) @ rng.standard_normal((10, 10)) + 5
    odd = [(9000, None, ""), (9001, [float("inf")] * 10, ""), (9002, [None] * 10, ""), (9003, [], "")]
    rows = spark.createDataFrame([(i, v.tolist(), "extra") for i, v in enumerate(x)] + odd, SCHEMA)
    got = whitening.whiten(rows).toPandas()
    whole = np.floor(1024 * x).astype(np.int64) + 100_000
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert len(got) == 8 * len(x) and set(got["n"]) == {len(x)}
    off = len(x) * whole.astype(object) - whole.astype(object).sum(axis=0)
    assert got[got.component == 1].set_index("vec_id")["deviation"].astype(object).to_dict() == dict(enumerate((off**2).sum(axis=1)))
    for k in range(8):
        mine = got[got.component == k + 1].sort_values("vec_id")
        want = (whole - whole.mean(axis=0)) @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.abs(mine["whitened"] * np.sign((mine["whitened"] * want).sum()) - want).max() < 1e-6
        assert mine["explained"].iloc[0] == pytest.approx(values[-1 - k] / values.sum())
    assert got["identity_error"].nunique() == 1 and got["identity_error"].max() < 1e-9


def test_widths_large_numbers_and_flat_directions(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist(), "") for i, v in enumerate(rng.standard_normal((50, 3)) * 1e10)]
    rows += [(100 + i, [float(i), 1.0], "") for i in range(10)]  # the second dimension never changes
    rows += [(200, [1.0], "")]
    got = whitening.whiten(spark.createDataFrame(rows + rows[:1], SCHEMA)).toPandas()
    assert got.groupby(got.vec_id // 100)["component"].max().to_dict() == {0: 3, 1: 1}
    assert got["identity_error"].max() < 1e-6 and set(got[got.vec_id < 100]["n"]) == {51}
    assert (got[got.vec_id == 0]["deviation"] > 1 << 63).all()
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
