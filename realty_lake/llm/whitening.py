"""Whitens embeddings: turns them to their principal components, each of unit variance.

Vectors are put on an integer grid (``GRID`` steps a unit), so their number and sums
are exact whatever the order of addition.  Each task then adds up the products of its
centred vectors, and only sums of one row of the covariance matrix meet in a task.

The covariance is taken apart by spectral divide and conquer.  The polar factor of the
matrix less a shift, found by dynamically weighted Halley steps (QDWH), has the value 1
on components above the shift and -1 below, which gives a projector on each side.  The
matrix is restricted to both and split again, until single components are left.  This
small matrix alone is worked on by Spark's driver; its components are sent to all tasks,
which whiten their own vectors.

Odd input: vectors that are null or hold null, NaN or infinite entries are left out, and
so are those of another length than the commonest (of equally common ones the longest).
Components without variance can't be scaled and are not returned, so a single vector or
an empty table gives no rows.  Repeated vectors count each time; extra columns are
ignored.  Vectors may have at most ``MAX_DIMENSIONS`` entries, else ValueError.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realty_lake.sources.tables import read_table
from realty_lake.workspace import materialize

GRID, OFFSET = 64, 1_000_000
COMPONENTS = 32
#: The driver holds a square matrix of this side.
MAX_DIMENSIONS = 2_048
_EPS = np.finfo(float).eps


# --- Spectral divide and conquer ---


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by QR-based weighted Halley steps."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = _EPS  # lower bound of the singular values; a smaller one only costs a step more
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        wa = root + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root))
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(wc) * x, np.eye(n)]))
        new = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:n] @ q[n:].T
        new = (new + new.T) / 2
        low = min(1.0, low * (wa + wb * low**2) / (1 + wc * low**2))
        moved, x = np.linalg.norm(new - x), new
        if moved < n * _EPS ** (1 / 3) and low > 1 - 10 * _EPS:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, int]:
    """An orthogonal basis whose first columns span the components above a shift, and their number."""
    n, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    mix = np.random.RandomState(n).standard_normal((n, n))
    # The mean lies strictly between the outer components; a step aside avoids one that lies just there.
    for step in range(2 * n + 2):
        factor = polar_factor(a - (mean + step * spread / (4 * n)) * np.eye(n))
        above = round((np.trace(factor) + n) / 2)
        if 0 < above < n and np.linalg.norm(factor @ factor - np.eye(n)) < 1e-8:
            projector = (factor + np.eye(n)) / 2
            basis = np.hstack([projector @ mix[:, :above], mix[:, above:] - projector @ mix[:, above:]])
            for _ in range(2):
                basis, _ = np.linalg.qr(basis)
                upper, lower = basis[:, :above], basis[:, above:]
                basis = np.hstack([projector @ upper, lower - projector @ lower])
            return np.linalg.qr(basis)[0], above
    raise ArithmeticError("the covariance matrix has no gap to split at")


def spectral_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix."""
    scale, values, vectors = np.linalg.norm(a), [], []
    todo = [(a, np.eye(len(a)))]
    while todo:
        part, basis = todo.pop()
        n = len(part)
        if n == 1 or np.linalg.norm(part - np.trace(part) / n * np.eye(n)) <= n * _EPS * scale:
            values.extend(np.diag(part))
            vectors.extend(basis.T)
            continue
        turn, above = _split(part)
        for side in (turn[:, :above], turn[:, above:]):
            inner = side.T @ part @ side
            todo.append(((inner + inner.T) / 2, basis @ side))
    order = np.argsort(values)[::-1]
    vectors = np.array(vectors).reshape(len(values), -1)[order]
    largest = vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)] if len(vectors) else np.empty(0)
    return np.array(values)[order], (vectors * np.where(largest < 0, -1, 1)[:, None]).T


# --- Sums over all vectors ---


def _grid_vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, vectors on the grid) of a batch's usable vectors, by length."""
    column = batch.column(batch.num_columns - 1)
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    for d in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == d)
        found = values[starts[rows][:, None] + np.arange(d)]
        finite = np.isfinite(found).all(axis=1)
        if finite.any():
            yield rows[finite], np.floor(GRID * found[finite]).astype(np.int64) + OFFSET


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for rows, x in _grid_vectors(batch):
            n, sums = held.get(x.shape[1], (0, 0))
            held[x.shape[1]] = (n + len(x), sums + x.sum(axis=0))
    for d, (n, sums) in held.items():
        yield pa.record_batch([pa.array([d], pa.int32()), pa.array([n], pa.int64()), pa.array([sums.tolist()], pa.list_(pa.int64()))], names=["d", "n", "sums"])


@dataclass(frozen=True)
class Fit:
    """Number and exact sums of the vectors fitted."""

    n: int
    sums: np.ndarray

    def deviations(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row numbers, n times the centred vectors), exact."""
        for rows, x in _grid_vectors(batch):
            if x.shape[1] == len(self.sums):
                yield rows, self.n * x - self.sums


def fit_sums(vectors: DataFrame) -> Fit | None:
    """Number and sums of the usable vectors of the commonest length; None without any."""
    parts = materialize(vectors.mapInArrow(_totals, "d int, n bigint, sums array<bigint>"), "vector-sums")
    lengths = parts.groupBy("d").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("d")).limit(1).collect()
    if not lengths:
        return None
    d, n = lengths[0]
    if d > MAX_DIMENSIONS:
        raise ValueError(f"vectors have {d} entries, more than {MAX_DIMENSIONS}")
    sums = parts.where(F.col("d") == d).select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("s"))
    return Fit(n, np.array([r.s for r in sums.orderBy("pos").collect()], dtype=np.int64))


def _add_rows(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(np.stack([v.values.to_numpy() for v in b.column("products")]).sum(axis=0) for b in batches)
    yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tolist()], pa.list_(pa.float64()))], names=["i", "products"])


def mean_products(vectors: DataFrame, fit: Fit, transform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean over all vectors of the outer product of ``transform(centred vector)`` with itself."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, y in fit.deviations(batch):
                z = transform(y / fit.n)
                total = z.T @ z if total is None else total + z.T @ z
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], names=["i", "products"])

    schema = "i int, products array<double>"
    rows = vectors.mapInArrow(products, schema).groupBy("i").applyInArrow(_add_rows, schema).collect()
    return np.array([r.products for r in sorted(rows)]) / fit.n


# --- Whitening ---


def _square_sums(y: np.ndarray) -> pa.Array:
    """Exact sums of squares of each row."""
    fits = float(np.abs(y).max(initial=0)) ** 2 * y.shape[1] < 2.0**62
    sums = (y * y).sum(axis=1) if fits else (y.astype(object) ** 2).sum(axis=1)
    return pa.array(sums.tolist(), pa.decimal128(38, 0))


WHITENED_SCHEMA = (
    "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each usable vector and component: its whitened coordinate, the squared deviation
    of the vector (times n squared), the share of variance explained, and how far the covariance of
    all whitened coordinates is from the identity.  ``vectors`` has ``vec_id`` and ``embedding``."""
    spark, vectors = vectors.sparkSession, vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    fit = fit_sums(vectors)
    if fit is None:
        return spark.createDataFrame([], WHITENED_SCHEMA)
    covariance = mean_products(vectors, fit, lambda y: y)
    variances, basis = spectral_components(covariance)
    kept = int((variances[:components] > len(basis) * 16 * _EPS * max(variances[0], 0)).sum())
    if not kept:
        return spark.createDataFrame([], WHITENED_SCHEMA)
    weights = basis[:, :kept] / np.sqrt(variances[:kept])
    explained = variances[:kept] / np.trace(covariance)
    error = float(np.abs(mean_products(vectors, fit, lambda y: y @ weights) - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, y in fit.deviations(batch):
                n = len(rows)
                each = pa.array(np.repeat(np.arange(n), kept))
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(rows)).take(each),
                        pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), n)),
                        pa.array(np.full(n * kept, fit.n)),
                        _square_sums(y).take(each),
                        pa.array((y / fit.n @ weights).ravel()),
                        pa.array(np.tile(explained, n)),
                        pa.array(np.full(n * kept, error)),
                    ],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return vectors.mapInArrow(project, WHITENED_SCHEMA)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding in its 32 strongest components; a deviation beyond a long is null."""
    return whiten(read_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("bigint"))
