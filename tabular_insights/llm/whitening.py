"""Whitening of embeddings along their strongest principal components.

The components come from Chebyshev-filtered subspace iteration. A polynomial of the covariance, built by a recurrence
of distributed products with the centred vectors, damps the unwanted part of the spectrum in a small set of columns; QR
and a Rayleigh-Ritz step turn these into components, until their residuals certify them. The covariance itself is never
built, and what reaches the driver has the size of the columns. Vectors are integers (fixed point), so that counts, means and
deviations are exact, whatever the order of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.sources.scratch import stored

COMPONENTS = 8
#: Columns of the subspace for each wanted component.
SPARE = 4
#: Products that estimate the lower end of the spectrum.
PROBES = 8
#: A component is certified if its residual is this small, compared with the greatest variance.
CERTIFIED = 1e-13
#: How much more a filter may grow one component than another; more would drown the weaker one in rounding.
CONTRAST = 1e10
#: Variances below this share of the greatest one are none.
NOTHING = 1e-11
BLOCK_BYTES = 8 << 20


class Whitening(NamedTuple):
    n: int
    sums: np.ndarray  # per dimension, exact
    components: np.ndarray  # dimensions x components, unit vectors
    variances: np.ndarray
    total: float  # variance of all dimensions together
    identity_error: float  # of the fitted vectors' whitened covariance

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.components / np.sqrt(self.variances)


def _known(vector: str) -> Column:
    return F.expr(f"`{vector}` IS NOT NULL AND size(`{vector}`) > 0 AND forall(`{vector}`, c -> c IS NOT NULL)")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of one length as blocks of bytes, which every pass reads faster than arrays."""
    for batch in batches:
        if batch.num_rows:
            values = batch.column(0).flatten().to_numpy()
            width = len(values) // batch.num_rows
            rows = max(1, BLOCK_BYTES // (8 * width))
            yield pa.record_batch([pa.array([values[i : i + rows * width].tobytes() for i in range(0, len(values), rows * width)], pa.binary())], ["block"])


def _summed(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of ``part``, an array of ``shape``. Tasks add up their own blocks, and Spark adds up the tasks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                found = part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "value"])

    cells = blocks.mapInArrow(add, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(shape, np.int64 if kind == "long" else np.float64)
    out.ravel()[cells.column("cell").to_numpy()] = cells.column("value").to_numpy()
    return out


def lower_end(product: Callable[[np.ndarray], np.ndarray], width: int) -> float:
    """An estimate of the least eigenvalue from a few Lanczos steps."""
    steps = min(PROBES, width)
    basis = np.zeros((width, steps + 1))
    basis[:, 0] = np.random.default_rng(1).standard_normal(width)
    basis[:, 0] /= np.linalg.norm(basis[:, 0])
    inner = np.zeros((steps, steps))
    for k in range(steps):
        new = product(basis[:, k : k + 1])[:, 0]
        for _ in range(2):
            along = basis[:, : k + 1].T @ new
            new -= basis[:, : k + 1] @ along
            inner[: k + 1, k] += along
        rest = np.linalg.norm(new)
        if rest <= 1e-12 * abs(inner).max():
            steps = k + 1
            break
        basis[:, k + 1] = new / rest
    inner = inner[:steps, :steps]
    values, vectors = np.linalg.eigh(np.triu(inner) + np.triu(inner, 1).T)
    return max(0.0, float(values[0] - rest * abs(vectors[-1, 0])))


def filtered(product: Callable[[np.ndarray], np.ndarray], columns: np.ndarray, low: float, cut: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``columns``: small on eigenvalues from ``low`` to ``cut``, growing fast above."""
    centre, half = (low + cut) / 2, (cut - low) / 2
    degree = int(np.clip(np.log(CONTRAST) / np.arccosh(max(1.01, (top - centre) / half)), 1, 12))
    scale = first = half / (top - centre)
    before, now = columns, (product(columns) - centre * columns) * scale / half
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (product(now) - centre * now) * 2 * following / half - scale * following * before
        scale = following
    return now


def strongest(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues of a symmetric ``product``, falling, and their unit eigenvectors."""
    size = min(width, SPARE * wanted)
    low = lower_end(product, width) if size < width else 0.0
    columns, last = np.random.default_rng(2).standard_normal((width, size)), np.inf
    while True:
        columns = np.linalg.qr(columns)[0]
        image = product(columns)
        inner = columns.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        columns, image = columns @ turn, image @ turn
        residual = np.linalg.norm(image - columns * values, axis=0)[:wanted].max()
        # What no longer shrinks, once it is small, is the rounding of the products.
        if residual <= CERTIFIED * values[0] or residual > last / 2 and last <= 1e-10 * values[0] or size == width:
            return values[:wanted], columns[:, :wanted]
        last = residual
        cut = values[-1]
        columns = filtered(product, columns, min(low, 0.99 * cut), cut, values[0])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, vector_col: str = "vector") -> Whitening | None:
    """Learn the mean and the strongest ``components`` of ``vectors``, arrays of integers.

    Null vectors, ones with null entries and ones of another length than most are left out; of equally frequent lengths the
    greater one counts. Directions without variance are no components. None if no vector is left or all are equal."""
    known = vectors.where(_known(vector_col)).select(F.col(vector_col).cast("array<long>").alias("vector"))
    most = known.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if most is None:
        return None
    width, n = most
    blocks = stored(known.where(F.size("vector") == width).mapInArrow(_pack, "block binary"), "vectors")
    sums = _summed(blocks, width, lambda x: x.sum(axis=0), (width,), "long")
    mean = sums / n
    total = float(_summed(blocks, width, lambda x: ((x - mean) ** 2).sum(axis=0), (width,)).sum() / n)
    if not total:
        return None

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ columns)

        return _summed(blocks, width, part, columns.shape) / n

    variances, found = strongest(product, width, min(components, width))
    real = variances > NOTHING * variances[0]
    model = Whitening(n, sums, found[:, real], variances[real], total, 0.0)

    def moments(x: np.ndarray) -> np.ndarray:
        z = model.project(x)
        return np.vstack([z.sum(axis=0), z.T @ z])

    mean_z, *square = _summed(blocks, width, moments, (real.sum() + 1, real.sum())) / n
    return model._replace(identity_error=float(abs(np.array(square) - np.outer(mean_z, mean_z) - np.eye(real.sum())).max()))


def whitened(vector: Column, model: Whitening) -> Column:
    """A struct of ``deviation`` and ``whitened`` for vectors of the model's length without nulls.

    ``deviation`` is the squared distance from the mean times n squared, exact while it is below 2^63; ``whitened`` has
    uncorrelated entries of variance 1, one per component."""

    def apply(vectors: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        z = model.project(x) if len(x) else np.zeros((0, len(model.variances)))
        deviation = ((model.n * x - model.sums) ** 2).sum(axis=1) if len(x) else np.zeros(0, np.int64)
        bounds = pa.array(np.arange(len(z) + 1, dtype=np.int32) * z.shape[1])
        return pa.StructArray.from_arrays([pa.array(deviation), pa.ListArray.from_arrays(bounds, pa.array(z.ravel()))], ["deviation", "whitened"])

    return F.arrow_udf(apply, "struct<deviation: bigint, whitened: array<double>>")(vector)


def whiten(vectors: DataFrame, model: Whitening | None, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """One row per vector that the model can be applied to and component, numbered from 1: ``vec_id``, ``component``, ``n``,
    ``deviation``, ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``. No rows without a model."""
    ids = F.col(id_col).alias("vec_id")
    if model is None:
        kinds = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double", "identity_error": "double"}
        return vectors.where("false").select(ids, *(F.lit(0).cast(kind).alias(name) for name, kind in kinds.items()))
    usable = vectors.where(_known(vector_col)).where(F.size(vector_col) == len(model.sums))
    found = usable.select(ids, whitened(F.col(vector_col).cast("array<long>"), model).alias("found"))
    each = found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
    shares = F.array(*(F.lit(float(v / model.total)) for v in model.variances))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
