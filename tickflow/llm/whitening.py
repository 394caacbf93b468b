"""Whitening of embeddings, with a covariance found from variances alone.

The variance of a sum of two dimensions is their variances plus twice their
covariance.  So the squares of every dimension and of every sum of two,
added up over all vectors, give the whole covariance matrix.  Components are
whole numbers and are taken relative to the nearest whole number to their mean, so
these totals are exact, however they are spread over tasks and
in whatever order they are added.  Only the matrix goes to the driver, whose size depends on the
vectors' width.  Its eigenvectors, scaled by the roots of their eigenvalues, whiten the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.tables import store
from tickflow.llm.vector_classes import usable

ROWS = 1024  # vectors worked on at a time
FLAT = 1e-12  # share of the largest eigenvalue below which a direction has no spread
EXACT = pa.decimal128(38, 0)


def by_width(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and whole numbers of up to ``ROWS`` vectors of one width."""
    sizes = vectors.value_lengths().to_numpy()
    for width in np.unique(sizes):
        row = np.flatnonzero(sizes == width)
        for low in range(0, len(row), ROWS):
            some = row[low : low + ROWS]
            yield some, vectors.take(pa.array(some)).flatten().to_numpy().reshape(-1, width)


def exact(x: np.ndarray, terms: int) -> np.ndarray:
    """``x`` in 64 bits if sums of ``terms`` of its squares fit, else as Python's unbounded numbers."""
    most = max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))
    return x.astype(np.int64 if terms * most * most < 1 << 63 else object)


def _totals(vectors: DataFrame, partial, keys: str) -> DataFrame:
    """Sums of what ``partial`` gives for the vectors of each task: arrays of ``keys`` and of exact totals by width."""
    names = [k.split()[0] for k in keys.split(", ")]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in by_width(batch.column(0)):
                width = x.shape[1]
                totals[width] = totals.get(width, 0) + partial(x).astype(object)
        for width, total in totals.items():
            at = np.array(list(np.ndindex(total.shape)), np.int32).reshape(-1, total.ndim).T
            columns = [pa.array(np.full(total.size, width, np.int32)), *map(pa.array, at), pa.array([Decimal(int(v)) for v in total.ravel()], EXACT)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "total"])

    found = vectors.select("vector").mapInArrow(summed, f"{keys}, total decimal(38,0)")
    return found.groupBy(*names).agg(F.sum("total").cast("decimal(38,0)").alias("total"))


class Fit:
    """Whitening of the vectors of one width, from their number, middle, and exact totals around it."""

    def __init__(self, n: int, middle: np.ndarray, sums: np.ndarray, squares: np.ndarray, components: int):
        self.n, self.middle, self.sums = n, middle, sums
        spread = n * squares - (sums[:, None] + sums) ** 2  # n * n times the variance of each sum of two dimensions
        alone = np.diag(spread) // 4  # a dimension added to itself has four times its variance
        twice = spread - alone[:, None] - alone
        covariance = np.array([[int(v) / (2 * n * n) for v in row] for row in twice]).reshape(spread.shape)
        values, vectors = np.linalg.eigh(covariance)
        order = np.argsort(-values, kind="stable")[:components]
        order = order[values[order] > FLAT * values.max(initial=0)]
        self.scaled = vectors[:, order] / np.sqrt(values[order])
        self.explained = values[order] / covariance.trace()

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """Sum over dimensions of the square of n times the distance from the mean."""
        off = self.n * (x - self.middle).astype(object) - self.sums
        return (exact(off, off.shape[1]) ** 2).sum(axis=1)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.middle).astype(float) - self.sums.astype(float) / self.n) @ self.scaled


def fits(vectors: DataFrame, components: int) -> dict[int, Fit]:
    """The whitening of each width that occurs in ``vectors`` (vector, of whole numbers)."""
    sums = _totals(vectors, lambda x: np.append(exact(x, len(x)).sum(axis=0), len(x)), "width int, dimension int").orderBy("width", "dimension").collect()
    counts = {r.width: int(r.total) for r in sums if r.dimension == r.width}
    totals = {w: np.array([int(r.total) for r in sums if r.width == w and r.dimension < w], object) for w in counts}
    middles = {w: (2 * total + counts[w]) // (2 * counts[w]) for w, total in totals.items()}
    sent = vectors.sparkSession.sparkContext.broadcast(middles)

    def squares(x: np.ndarray) -> np.ndarray:
        off = exact(x - sent.value[x.shape[1]].astype(np.int64), 4 * len(x))
        return np.stack([((off + off[:, k : k + 1]) ** 2).sum(axis=0) for k in range(off.shape[1])])

    found: dict[int, np.ndarray] = {w: np.zeros((w, w), object) for w in counts}
    for r in _totals(vectors, squares, "width int, one int, other int").toLocalIterator():
        found[r.width][r.one, r.other] = int(r.total)
    return {w: Fit(n, middles[w].astype(np.int64), totals[w] - n * middles[w], found[w], components) for w, n in counts.items()}


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """The first ``components`` whitened components of every vector of ``vectors`` (vec_id, vector).

    A component c counts as the whole number floor(``scale`` * c) + ``shift``.  Returns one row for each vector and component
    (from 1, by falling eigenvalue): vec_id, component, n (vectors in the fit), deviation (exact sum of
    squares of n times the distance from the mean), whitened, explained
    (share of all variance) and identity_error, the largest entry by which the covariance of all
    whitened vectors differs from the identity.

    Vectors that are null, empty or hold a null or non-finite component take no part; vectors of
    different widths are whitened apart.  Directions without spread, such as those of a single
    vector, have no whitened component and give no row.  Rows that repeat count each time.
    """
    whole = F.transform("vector", lambda c: F.floor(c.cast("double") * scale) + F.lit(shift))
    rows = store(vectors.where(usable(F.col("vector"))).select("vec_id", whole.alias("vector")), "vectors")
    sent = vectors.sparkSession.sparkContext.broadcast(fits(rows, components))

    @F.arrow_udf("width int, n long, deviation decimal(38,0), whitened array<double>, explained array<double>")
    def projected(vector: pa.Array) -> pa.Array:
        out: list = [None] * len(vector)
        for row, x in by_width(vector):
            fit = sent.value[x.shape[1]]
            for at, deviation, whitened in zip(row, fit.deviations(x), fit.whitened(x)):
                out[at] = (x.shape[1], fit.n, Decimal(int(deviation)), whitened, fit.explained)
        columns = zip(*out) if out else ((),) * 5
        types = [pa.int32(), pa.int64(), EXACT, pa.list_(pa.float64()), pa.list_(pa.float64())]
        return pa.StructArray.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], ["width", "n", "deviation", "whitened", "explained"])

    done = store(rows.select("vec_id", projected("vector").alias("p")).select("vec_id", "p.*"), "whitened")
    return done.join(identity_errors(done), "width").select(
        "vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    ).select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")


def identity_errors(rows: DataFrame) -> DataFrame:
    """width and identity_error of the whitened vectors of ``rows`` (width, whitened)."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column(0).to_numpy()
            for width in np.unique(widths):
                row = pa.array(np.flatnonzero(widths == width))
                x = batch.column(1).take(row).flatten().to_numpy().reshape(len(row), -1)
                one, other = np.indices((x.shape[1],) * 2).reshape(2, -1).astype(np.int32)
                sums = x.sum(axis=0)
                yield pa.RecordBatch.from_pydict(
                    {"width": np.full(len(one), width, np.int32), "one": one, "other": other, "n": np.full(len(one), len(x)), "both": (x.T @ x).ravel(), "a": sums[one], "b": sums[other]}
                )

    found = rows.select("width", "whitened").mapInArrow(products, "width int, one int, other int, n long, both double, a double, b double")
    n = F.sum("n")
    covariance = F.sum("both") / n - F.sum("a") / n * F.sum("b") / n
    each = found.groupBy("width", "one", "other").agg(F.abs(covariance - (F.col("one") == F.col("other")).cast("int")).alias("error"))
    return each.groupBy("width").agg(F.max("error").alias("identity_error"))
