"""Whitened embeddings: principal components of equal spread, found by spectral divide and conquer.

Spark adds up the covariance; its size depends on the vectors' length alone. The covariance is
taken apart by polar decompositions. Shifted by a number between its eigenvalues, its polar factor
has an eigenvalue of 1 where the covariance lies above the shift and of -1 where it lies below, so
it gives the projections on both sides. Each side is a smaller problem of the same kind. The few
resulting directions go to every task, which projects its own vectors.

Vectors are whole numbers, so their sums are exact and the components do not depend on how the
rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlytics.llm.texts import table

COMPONENTS = 8
SCALE = 1024
OFFSET = 100_000
LARGEST = 2 ** 40
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps.

    Each step maps all singular values, which lie between `low` and 1, closer to 1, with the
    weights that are best for `low`. It is written with an orthogonal factorization, which stays
    accurate where the matrix is nearly singular.
    """
    size = len(a)
    x = a / np.linalg.norm(a, 1)
    try:
        low = min(1.0, max(EPS, 1 / np.linalg.norm(np.linalg.inv(x), 1)))
    except np.linalg.LinAlgError:
        low = EPS
    for _ in range(30):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        root = np.sqrt(1 + d)
        w = root + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        b = (w - 1) ** 2 / 4
        c = w + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        new = b / c * x + (w - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        new = (new + new.T) / 2
        moved = np.linalg.norm(new - x)
        x, low = new, min(1.0, low * (w + b * square) / (1 + c * square))
        if moved < 1e-10 and 1 - low < 1e-10:
            break
    return x


def _split(a: np.ndarray, shift: float) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the part of `a` above the shift, and how many
    those are; None if the shift doesn't separate eigenvalues."""
    size = len(a)
    above = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
    rank = round(np.trace(above))
    if not 0 < rank < size:
        return None
    basis = np.random.default_rng(size).standard_normal((size, size))
    for _ in range(3):
        inside = above @ basis[:, :rank]
        basis, _ = np.linalg.qr(np.hstack([inside, basis[:, rank:] - above @ basis[:, rank:]]))
    return basis, rank


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors, one a column.

    The largest entry of each vector is positive. Equal eigenvalues get any axes of their space.
    """
    size = len(covariance)
    noise = EPS * np.linalg.norm(covariance) * size
    values, axes = np.diag(covariance).copy(), np.eye(size)
    open_parts = [(np.eye(size), covariance)]
    done = []
    while open_parts:
        basis, a = open_parts.pop()
        rest = a - np.diag(np.diag(a))
        if len(a) == 1 or np.linalg.norm(rest) <= noise / size:
            done.append((np.diag(a), basis))
            continue
        centre = np.diag(a)
        spread = np.linalg.norm(a - centre.mean() * np.eye(len(a)))
        for shift in (np.median(centre), centre.mean(), centre.mean() + spread / len(a) / 7,
                      centre.mean() - spread / len(a) / 7):
            found = _split(a, shift)
            if found is None:
                continue
            turn, rank = found
            turned = turn.T @ a @ turn
            if np.linalg.norm(turned[rank:, :rank]) <= noise:
                for part in (slice(None, rank), slice(rank, None)):
                    own = turned[part, part]
                    open_parts.append((basis @ turn[:, part], (own + own.T) / 2))
                break
        else:
            # Eigenvalues that no shift tells apart are equal to double precision.
            done.append((centre, basis))
    values = np.concatenate([v for v, _ in done])
    axes = np.hstack([b for _, b in done])
    order = np.argsort(-values, kind="stable")
    values, axes = values[order], axes[:, order]
    peaks = axes[np.abs(axes).argmax(axis=0), np.arange(size)]
    return values, axes * np.where(peaks < 0, -1.0, 1.0)


@dataclass(frozen=True)
class Whitening:
    """What a table's vectors have in common: `rows` of them, with the mean centre + rest / rows,
    and the axes and variances of their principal components."""
    rows: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """Components of equal spread, a row for each vector; NaN where vectors do not vary."""
        away = (vectors - self.centre).astype(float) - self.rest / self.rows
        spread = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return away @ self.axes / spread

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Squared distances from the mean times `rows` squared; NULL beyond 64 bits."""
        away = (vectors - self.centre) * np.int64(self.rows) - self.rest.astype(np.int64)
        # Sums of products wrap around, so they are right wherever the true sum fits.
        exact = (away * away).sum(axis=1)
        near = (((vectors - self.centre) * float(self.rows) - self.rest.astype(float)) ** 2).sum(axis=1)
        return pa.array(exact, mask=(near > 2.0 ** 63 * (1 + 1e-9)) | (exact < 0))


def _matrix(batch: pa.RecordBatch, length: int) -> np.ndarray:
    flat = batch["vector"].flatten().to_numpy(zero_copy_only=False)
    return np.clip(flat.reshape(-1, length), -LARGEST, LARGEST)


def _added(vectors: DataFrame, length: int, kind: str,
           amounts: Callable[[np.ndarray], np.ndarray]) -> list:
    """The sums over all vectors of the numbers that `amounts` gives for a block of them."""
    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + amounts(_matrix(batch, length))
        if not np.isscalar(total):
            numbers = (pa.array(total, pa.float64()) if kind == "double" else
                       pa.array([Decimal(int(v)) for v in total], pa.decimal128(38, 0)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), numbers], ["place", "amount"])

    sums = vectors.select("vector").mapInArrow(parts, f"place int, amount {kind}").groupBy(
        "place").agg(F.sum("amount").cast(kind).alias("amount"))
    return [row.amount for row in sorted(sums.collect())]


def _products(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact sums of the centred vectors and of their products, as Python's whole numbers."""
    away = vectors - centre
    upper = np.triu_indices(away.shape[1])
    largest = max(1, int(np.abs(away).max()))
    # Floating-point products are exact, and fast, while sums stay below 2**53.
    step = 2 ** 53 // largest ** 2
    kind, step = (float, step) if step else (object, len(away))
    sums = away.astype(object).sum(axis=0)
    products = 0
    for start in range(0, len(away), step):
        block = away[start:start + step].astype(kind)
        part = (block.T @ block)[upper]
        products = products + (part if kind is object else part.astype(np.int64)).astype(object)
    return np.concatenate([sums, products])


def fit_whitening(vectors: DataFrame, length: int, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of `vector`s of one length, from all rows; None for an empty table."""
    counted = _added(vectors, length, "decimal(38,0)", lambda v: np.concatenate(
        [[len(v)], v.astype(object).sum(axis=0)]))
    if not counted:
        return None
    rows, *sums = map(int, counted)
    centre = np.array([s // rows for s in sums], np.int64)
    moments = list(map(int, _added(vectors, length, "decimal(38,0)", lambda v: _products(v, centre))))
    rest, products = moments[:length], moments[length:]
    covariance = np.zeros((length, length))
    for i, j, product in zip(*np.triu_indices(length), products):
        covariance[i, j] = covariance[j, i] = (rows * product - rest[i] * rest[j]) / rows ** 2
    variances, axes = principal_axes(covariance)
    total = float(np.trace(covariance))
    variances = np.where(variances > EPS * length * total, variances, 0.0)
    return Whitening(rows, centre, np.array(rest, float), axes[:, :components],
                     variances[:components], total)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity, at most, over all rows.

    Components without spread are left out.
    """
    def moments(block: np.ndarray) -> np.ndarray:
        white = np.nan_to_num(whitening(block))
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    count = len(whitening.variances)
    sums = np.array(_added(vectors, len(whitening.centre), "double", moments)) / whitening.rows
    covariance = sums[count:].reshape(count, count) - np.outer(sums[:count], sums[:count])
    return float(np.abs(covariance - np.diag(whitening.variances > 0)).max())


def whole_numbers(vector: Column) -> Column:
    """floor(1024 * x) + 100000 for each component; NULL unless all of them are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("long") + OFFSET))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's components along the directions in which the table varies most.

    Takes `vec_id` and `vector` (array of long, up to 2**40 in size; larger ones count as that).
    Returns for each row and component: vec_id, component (from 1), n (vectors in all), deviation
    (the squared distance of n times the vector from the sum of all, NULL beyond 64 bits), whitened
    (of mean 0 and variance 1 over the table), explained (the component's share of all variance)
    and identity_error (how far the covariance of `whitened` is from the identity, at most).
    Rows with a NULL or empty vector, or of another length than most have (of the longest, if
    several are as frequent), take no part. Repeated rows count and return as often as they come.
    A component along which nothing varies has NULL for `whitened`. An empty table gives none.
    """
    vectors = vectors.select("vec_id", "vector").filter(F.size("vector") > 0)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    lengths = vectors.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    length = usual.length
    vectors = vectors.filter(F.size("vector") == length)
    whitening = fit_whitening(vectors, length, components)
    error = identity_error(vectors, whitening)
    count = len(whitening.variances)
    explained = whitening.variances / (whitening.total or 1.0)

    def projected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _matrix(batch, length)
            white = whitening(block).ravel()
            each = pa.array(np.repeat(np.arange(len(block)), count))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(each),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(block))),
                 pa.array(np.full(len(white), whitening.rows, np.int64)),
                 whitening.deviations(block).take(each),
                 pa.array(white, mask=np.isnan(white)), pa.array(np.tile(explained, len(block))),
                 pa.array(np.full(len(white), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(projected, schema)


def whiten_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    return whiten(table(spark, base, "embeddings").select(
        "vec_id", whole_numbers(F.col("embedding")).alias("vector")))
