"""Whitening of embeddings along exactly determined principal components.

Vectors are put on an integer grid, so the scatter matrix of the distinct ones
is a matrix of integers, summed on Spark without rounding. Its characteristic
polynomial is found modulo many primes (a Hessenberg reduction each, spread
over tasks) and joined by the Chinese remainder theorem. All its roots are
real, so counting sign changes isolates each one to any precision, and inverse
iteration in long decimals gives the components. Neither close nor repeated
eigenvalues blur the result.

Vectors that are NULL, hold NULL, NaN or infinite entries or have another
length than most are left out. Repeated vectors count once in the fit and are
all transformed. Only sums whose size follows the number of dimensions reach
the driver.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Grid coordinates are kept within this bound, so that exact sums fit 38 digits.
FARTHEST = 1 << 47
#: Rows multiplied at once; small enough for exact products in double precision.
ROWS_AT_ONCE = 4096
#: Binary digits to which eigenvalues are determined, relative to the trace.
ROOT_BITS = 120
#: Decimal digits of the inverse iteration.
DIGITS = 90


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation; components are numbered from 0 here."""

    scale: int  #: grid steps per unit
    n: int  #: distinct vectors of the fit
    sums: tuple[int, ...]  #: sum of each grid coordinate over them
    axes: np.ndarray  #: unit components, one per column
    variances: np.ndarray  #: variance along each component, in grid steps squared
    explained: np.ndarray  #: share of the whole variance
    identity_error: float  #: largest deviation of the whitened covariance from the identity


def on_grid(column: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold usable vectors, and their grid coordinates."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False).to_numpy(zero_copy_only=False)
    flat = column.filter(pa.array(fits)).flatten().cast(pa.float64())
    entries = flat.to_numpy(zero_copy_only=False).reshape(-1, dimensions)  # NULL entries become NaN
    finite = np.isfinite(entries).all(axis=1)
    fits[fits] = finite
    return fits, np.clip(np.floor(scale * entries[finite]), -FARTHEST, FARTHEST).astype(np.int64)


def _packed(grid: np.ndarray) -> list[bytes]:
    """Each vector's coordinates in two bytes each if they fit, else eight."""
    small = (np.abs(grid) < 1 << 15).all(axis=1)
    return [row.astype("<i2" if narrow else "<i8").tobytes() for row, narrow in zip(grid, small, strict=True)]


def exact_products(grid: np.ndarray) -> np.ndarray:
    """``grid.T @ grid`` in integers of any size."""
    total = np.zeros((grid.shape[1],) * 2, dtype=object)
    for start in range(0, len(grid), ROWS_AT_ONCE):
        part = grid[start : start + ROWS_AT_ONCE]
        if int(np.abs(part).max()) ** 2 * len(part) < 1 << 53:
            as_float = part.astype(np.float64)
            total += (as_float.T @ as_float).astype(np.int64)
        else:
            total += part.T.astype(object) @ part.astype(object)
    return total


def scatter(vectors: DataFrame, column: str, dimensions: int, scale: int) -> tuple[int, list[int], np.ndarray]:
    """Number, sums and summed products of the distinct grid vectors."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, grid = on_grid(batch.column(0), dimensions, scale)
            yield pa.RecordBatch.from_arrays([pa.array(_packed(grid), pa.binary())], names=["grid"])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1,) * 2, dtype=object)
        for batch in batches:
            rows = batch.column(0).to_pylist()
            for kind in ("<i2", "<i8"):
                same = [r for r in rows if len(r) == dimensions * np.dtype(kind).itemsize]
                if same:
                    grid = np.frombuffer(b"".join(same), kind).reshape(-1, dimensions).astype(np.int64)
                    total += exact_products(np.hstack([grid, np.ones((len(grid), 1), np.int64)]))
        row, col = np.tril_indices(dimensions + 1)
        values = pa.array([Decimal(int(v)) for v in total[row, col]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(col), values], names=["i", "j", "total"])

    distinct = vectors.select(column).mapInArrow(packed, "grid binary").distinct()
    # One row per pair of dimensions.
    added = distinct.mapInArrow(sums, "i long, j long, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    out = np.zeros((dimensions + 1,) * 2, dtype=object)
    for r in added:
        out[r.i, r.j] = out[r.j, r.i] = int(r.total)
    return out[-1, -1], out[-1, :-1].tolist(), out[:-1, :-1]


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` greatest primes below ``limit`` (at most 2^31)."""
    small = np.arange(2, 46_341)
    small = small[[(n % np.arange(2, int(n**0.5) + 1) != 0).all() for n in small]]
    out: list[int] = []
    n = limit
    while len(out) < count:
        n -= 1
        if (n % small[small * small <= n] != 0).all():
            out.append(n)
    return out


def _power(base: np.ndarray, exponent: np.ndarray, p: np.ndarray) -> np.ndarray:
    out = np.ones_like(base)
    for bit in range(31):
        out = np.where(exponent >> bit & 1, out * base % p, out)
        base = base * base % p
    return out


def polynomial_residues(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo each prime, constant term first."""
    d, p = len(matrix), primes.astype(np.int64)
    a = np.stack([(matrix % int(q)).astype(np.int64) for q in primes])
    each, p1, p2 = np.arange(len(p)), p[:, None], p[:, None, None]
    # Similarity steps clear everything below the first subdiagonal.
    for k in range(d - 2):
        at = k + 1 + (a[:, k + 1 :, k] != 0).argmax(axis=1)
        a[each, k + 1], a[each, at] = a[each, at], a[each, k + 1]
        a[each, :, k + 1], a[each, :, at] = a[each, :, at], a[each, :, k + 1]
        u = a[:, k + 2 :, k] * _power(a[:, k + 1, k], p - 2, p)[:, None] % p1
        a[:, k + 2 :] = (a[:, k + 2 :] - u[:, :, None] * a[:, k + 1][:, None] % p2) % p2
        a[:, :, k + 1] = (a[:, :, k + 1] + (a[:, :, k + 2 :] * u[:, None] % p2).sum(axis=2)) % p1
    polynomials = np.zeros((d + 1, len(p), d + 1), np.int64)
    polynomials[0, :, 0] = 1
    for m in range(1, d + 1):
        new = np.roll(polynomials[m - 1], 1, axis=1) - a[:, m - 1, m - 1, None] * polynomials[m - 1] % p1
        path = np.ones_like(p)
        for i in range(m - 1, 0, -1):
            path = path * a[:, i, i - 1] % p
            new -= (path * a[:, i - 1, m - 1] % p)[:, None] * polynomials[i - 1] % p1
        polynomials[m] = new % p1
    return polynomials[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients for a symmetric integer matrix without negative eigenvalues, constant term first."""
    # By the inequality of means, no coefficient exceeds this.
    bound = (2 + int(np.trace(matrix)) // len(matrix)) ** len(matrix)
    primes = primes_below(1 << 31, bound.bit_length() // 30 + 2)
    shared = spark.sparkContext.broadcast(matrix)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = polynomial_residues(shared.value, batch.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.tolist(), pa.list_(pa.int64()))], names=["p", "residues"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    spread = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    out, modulus = [0] * (len(matrix) + 1), 1
    for row in spread.mapInArrow(residues, "p long, residues array<long>").collect():
        inverse = pow(modulus, -1, row.p)
        out = [c + modulus * ((r - c) * inverse % row.p) for c, r in zip(out, row.residues, strict=True)]
        modulus *= row.p
    return [c - modulus if 2 * c > modulus else c for c in out]


def greatest_roots(polynomial: list[int], count: int, top: int, bits: int = ROOT_BITS) -> tuple[list[int], int]:
    """The ``count`` greatest roots in falling order, repeated ones repeated, in steps of ``2^-shift``; and ``shift``.

    All roots must be real and between 0 and ``top``. The polynomial moved by t
    then changes sign once for each root above t.
    """
    degree = len(polynomial) - 1
    shift = max(0, bits - top.bit_length())
    scaled = [c << shift * (degree - i) for i, c in enumerate(polynomial)]

    @cache
    def above(t: int) -> int:
        moved = scaled[:]
        for i in range(degree):
            for j in range(degree - 1, i - 1, -1):
                moved[j] += t * moved[j + 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:], strict=False))

    out = []
    for k in range(count):
        low, high = -1, (top + 1) << shift
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if above(middle) > k else (low, middle)
        out.append(high)
    return out, shift


def null_vector(matrix: np.ndarray, earlier: list[np.ndarray]) -> np.ndarray:
    """Unit vector that a nearly singular symmetric matrix sends to zero, at right angles to ``earlier`` ones."""
    d = len(matrix)
    a, order = matrix.copy(), np.arange(d)
    least = Decimal(10) ** -DIGITS * max(1, *np.abs(matrix).flat)
    for k in range(d):
        at = k + int(np.abs(a[k:, k]).argmax())
        a[[k, at]], order[[k, at]] = a[[at, k]], order[[at, k]]
        if abs(a[k, k]) < least:
            a[k, k] = least
        a[k + 1 :, k] = a[k + 1 :, k] / a[k, k]
        a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
    v = np.array([Decimal(1) / (i + 1 + len(earlier)) for i in range(d)], dtype=object)
    for _ in range(4):
        v = v[order]
        for k in range(1, d):
            v[k] -= a[k, :k] @ v[:k]
        for k in range(d - 1, -1, -1):
            v[k] = (v[k] - (a[k, k + 1 :] @ v[k + 1 :] if k + 1 < d else 0)) / a[k, k]
        v = v / max(np.abs(v))
        for _ in range(2):
            for e in earlier:
                v = v - (e @ v) * e
        v = v / (v @ v).sqrt()
    return v if v[int(np.abs(v).argmax())] > 0 else -v


def fit(vectors: DataFrame, column: str = "embedding", components: int = 4, scale: int = 256) -> Whitening | None:
    """Learn the whitening of ``column`` from all its distinct vectors on a grid of ``1 / scale``.

    Components without variance are left out. None if there is no usable vector.
    """
    size = F.size(column)
    commonest = vectors.where(size > 0).groupBy(size.alias("d")).count().orderBy(F.desc("count"), "d").first()
    if commonest is None:
        return None
    d = commonest.d
    n, sums, products = scatter(vectors, column, d, scale)
    if n == 0:
        return None
    s = np.array(sums, dtype=object)
    matrix = n * products - np.outer(s, s)  # n^2 times the covariance
    trace = int(np.trace(matrix))
    polynomial = characteristic_polynomial(vectors.sparkSession, matrix)
    rank = d - next(i for i, c in enumerate(polynomial) if c)
    roots, shift = greatest_roots(polynomial, min(components, rank), trace)
    with decimal.localcontext(prec=DIGITS):
        exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], dtype=object)
        eigenvalues = [Decimal(r) / (1 << shift) for r in roots]
        axes: list[np.ndarray] = []
        for e in eigenvalues:
            axes.append(null_vector(exact - e * np.array([[Decimal(int(i == j)) for j in range(d)] for i in range(d)], dtype=object), axes))
        variances = np.array([float(e / n**2) for e in eigenvalues])
        rounded = np.array([[float(x) for x in v] for v in axes]).reshape(-1, d).T
        weights = np.array([[Decimal(x) for x in row] for row in rounded / np.sqrt(variances)], dtype=object).reshape(d, -1)
        whitened = (weights.T @ exact @ weights) / n**2 - np.eye(len(roots), dtype=int)
        error = float(max(np.abs(whitened).flat, default=Decimal(0)))
        explained = np.array([float(e / trace) for e in eigenvalues])
    return Whitening(scale, n, tuple(sums), rounded, variances, explained, error)


def transform(vectors: DataFrame, model: Whitening | None, keep: list[str], column: str = "embedding") -> DataFrame:
    """One row per usable vector and component: ``keep``, ``component`` (from 1), ``whitened`` and ``deviation``.

    ``deviation`` is the exact squared distance from the mean, in grid steps and
    times n^2. Without a model there are no rows.
    """
    schema = T.StructType([*(vectors.schema[c] for c in keep), *T.StructType.fromDDL("component int, whitened double, deviation decimal(38,0)")])
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        sums, k = np.array(m.sums, dtype=object), m.axes.shape[1]
        weights = m.axes / np.sqrt(m.variances)
        for batch in batches:
            usable, grid = on_grid(batch.column(len(keep)), len(sums), m.scale)
            if not len(grid) or not k:
                continue
            farthest = m.n * int(np.abs(grid).max()) + max(map(abs, m.sums))
            fits = farthest**2 * len(sums) < 1 << 63
            centred = m.n * grid - sums.astype(np.int64) if fits else m.n * grid.astype(object) - sums
            deviation = (centred * centred).sum(axis=1)
            exact = pa.array(deviation).cast(pa.decimal128(38, 0)) if fits else pa.array([Decimal(x) for x in deviation], pa.decimal128(38, 0))
            whitened = (centred.astype(np.float64) / m.n) @ weights
            rows = np.repeat(np.arange(len(grid)), k)
            kept = [c.filter(pa.array(usable)).take(pa.array(rows)) for c in batch.columns[: len(keep)]]
            component = pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(grid)))
            yield pa.RecordBatch.from_arrays([*kept, component, pa.array(whitened.reshape(-1)), exact.take(pa.array(rows))], names=schema.names)

    return vectors.select(*keep, column).mapInArrow(run, schema)
