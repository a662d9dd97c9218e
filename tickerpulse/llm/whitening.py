"""Whitening: vectors expressed in their leading principal components, each scaled to unit variance.

The components are those of the distinct vectors, so that copies carry no extra weight.  They are
found by Chebyshev-filtered subspace iteration.  The covariance matrix is never formed: each step
of the polynomial recurrence is one distributed pass that multiplies a thin block Q by the centred
data, X'(XQ).  The polynomial stays small on the unwanted part of the spectrum and grows fast above
it.  Orthonormalisation and a Rayleigh-Ritz step follow, until the residuals certify the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.storage import stored

#: Columns iterated beyond the wanted ones; they set the wanted part of the spectrum apart from the rest.
GUARD = 12
#: Degree of the Chebyshev polynomial, which is the number of passes between two Rayleigh-Ritz steps.
DEGREE = 10
#: Passes spent on the lower end of the spectrum, which the polynomial has to know.
LANCZOS = 8
#: Largest residual of a certified component, as a share of the largest eigenvalue.
CERTIFIED = 1e-12
#: Residuals that stop falling below this share have reached the rounding of the sums.
ROUNDING = 1e-9


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _summed(fit: DataFrame, dimensions: int, part: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum over all vectors of ``part``, which turns a block of them into ``dimensions`` rows of ``width`` numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(_matrix(b.column(0), dimensions)) for b in batches if len(b)), np.zeros((dimensions, width)))
        yield pa.RecordBatch.from_arrays([pa.array(range(dimensions), pa.int32()), *map(pa.array, total.T)],
                                         names=["at", *(f"c{j}" for j in range(width))])

    sums = fit.mapInArrow(run, "at int, " + ", ".join(f"c{j} double" for j in range(width))).groupBy("at")
    rows = sums.agg(*(F.sum(f"c{j}") for j in range(width))).collect()
    return np.array([r[1:] for r in sorted(rows)])


class _Covariance:
    """The covariance matrix of the stored vectors, known only by its products with thin blocks."""

    def __init__(self, fit: DataFrame, n: int, sums: list[int]):
        self.fit, self.n, self.mean = fit, n, np.array([s / n for s in sums])

    def __matmul__(self, block: np.ndarray) -> np.ndarray:
        mean = self.mean

        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ block)

        return _summed(self.fit, len(mean), part, block.shape[1]) / self.n

    def trace(self) -> float:
        mean = self.mean
        return float(_summed(self.fit, len(mean), lambda rows: ((rows - mean) ** 2).sum(0)[:, None], 1).sum() / self.n)


def _lower_end(matrix: _Covariance, start: np.ndarray) -> float:
    """A value at or little above the smallest eigenvalue, from a few Lanczos steps."""
    basis, products = [start / np.linalg.norm(start)], []
    while len(products) < min(LANCZOS, len(start)):
        products.append((matrix @ basis[-1][:, None])[:, 0])
        rest = products[-1]
        for _ in range(2):
            rest = rest - np.array(basis).T @ (np.array(basis) @ rest)
        if (length := np.linalg.norm(rest)) <= 1e-10 * np.linalg.norm(products[-1]):
            break
        basis.append(rest / length)
    small = np.array(basis[:len(products)]) @ np.array(products).T
    return max(0.0, float(np.linalg.eigvalsh((small + small.T) / 2)[0]))


def _filtered(matrix: _Covariance, block: np.ndarray, product: np.ndarray, low: float, cut: float, top: float) -> np.ndarray:
    """The Chebyshev polynomial of the matrix times ``block``: at most 1 on [low, cut], scaled to 1 at ``top``."""
    if cut <= 1e-12 * top:  # fewer dimensions than columns: one product already spans them
        return product
    half, centre = (cut - low) / 2, (cut + low) / 2
    first = scale = half / (top - centre)
    before, now = block, (product - centre * block) * scale / half
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * following / half * (matrix @ now - centre * now) - scale * following * before
        scale = following
    return now


def principal_components(matrix: _Covariance, count: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Certified components (as columns), their eigenvalues, falling, and the identity error of the whitened vectors."""
    dimensions = len(matrix.mean)
    draw = np.random.default_rng(0)
    low = _lower_end(matrix, draw.standard_normal(dimensions)) if dimensions > count + GUARD else 0.0
    block, last = np.linalg.qr(draw.standard_normal((dimensions, min(dimensions, count + GUARD))))[0], np.inf
    while True:
        product = matrix @ block
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        top = values[0]
        residual = np.linalg.norm(product - block * values, axis=0)[:count].max()
        if residual <= CERTIFIED * top or last / 2 < residual <= ROUNDING * top:
            break
        last = residual
        block = np.linalg.qr(_filtered(matrix, block, product, min(low, 0.9 * values[-1]), values[-1], top))[0]
    kept = values[:count] > 1e-12 * max(top, 1e-300)
    vectors, values = block[:, :count][:, kept], values[:count][kept]
    if not len(values):
        return vectors, values, 0.0
    scaled = vectors / np.sqrt(values)
    return vectors, values, float(np.abs(scaled.T @ (matrix @ scaled) - np.eye(len(values))).max())


def whiten(vectors: DataFrame, folder: str, components: int = 4, scale: int = 256) -> DataFrame:
    """``vec_id``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of numbers.  Each number is rounded down to a
    multiple of 1 / ``scale`` and handled as that whole multiple x, so that sums are exact and copies
    are found.  ``n`` is the number of distinct vectors; with their sums S, ``deviation`` is the sum of
    (n x - S)^2 over a vector's dimensions.  ``whitened`` is the vector's coordinate on the component
    over the component's standard deviation, ``explained`` that component's share of all variance, and
    ``identity_error`` how far the covariance of the whitened distinct vectors is from the identity.

    Vectors that are null or hold null, NaN or infinite numbers are left out.  Shorter vectors count
    as filled up with zeros.  Rows with a repeated or null ``vec_id`` each keep their own result.
    Components without variance are left out, so vectors that are all equal give no rows, as does an
    empty table.  ``deviation`` is null where it does not fit 64 bits.
    """
    number = lambda x: x.cast("double")
    unfit = lambda x: x.isNull() | F.isnan(number(x)) | (F.abs(number(x)) == float("inf"))
    whole = vectors.where(F.col("vector").isNotNull() & ~F.exists("vector", unfit)).select(
        "vec_id", F.transform("vector", lambda x: F.floor(scale * number(x))).alias("x"))
    shortest, dimensions = whole.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    empty = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not dimensions:
        return vectors.sparkSession.createDataFrame([], empty)
    if shortest < dimensions:
        whole = whole.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(dimensions) - F.size("x"))))
    fit = stored(whole.select("x").distinct(), folder, "distinct")
    n, *sums = fit.agg(F.count("*"), *(F.sum(F.col("x")[i]) for i in range(dimensions))).first()
    matrix = _Covariance(fit, n, sums)
    found, values, error = principal_components(matrix, min(components, dimensions))
    if not len(values):
        return vectors.sparkSession.createDataFrame([], empty)
    explained, scaled, mean = (values / matrix.trace()).tolist(), found / np.sqrt(values), matrix.mean
    squares, limit = sum(s * s for s in sums), 1 << 63

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = _matrix(batch.column(1), dimensions)
            whitened = (rows - mean) @ scaled
            exact = rows.astype(object)
            deviation = [v if v < limit else None for v in n * n * (exact * exact).sum(1) - 2 * n * (exact @ np.array(sums, object)) + squares]
            for j in range(len(explained)):
                fill = lambda value, kind: pa.array([value] * len(rows), kind)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), fill(j + 1, pa.int32()), fill(n, pa.int64()), pa.array(deviation, pa.int64()),
                     pa.array(whitened[:, j]), fill(explained[j], pa.float64()), fill(error, pa.float64())],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(project, empty.replace("vec_id long", f"vec_id {dict(whole.dtypes)['vec_id']}"))
