"""Whitening of embeddings by the exact characteristic polynomial of their scatter matrix.

Vectors are put on an integer grid, so the scatter matrix consists of whole
numbers without any rounding.  Its characteristic polynomial is computed modulo
many primes by reduction to Hessenberg form and put together by the Chinese
remainder theorem.  A symmetric matrix has only real roots, so the sign changes
of the polynomial around a point count the roots above it exactly, which
isolates each root however close it lies to the next.  Components then come
from inverse iteration near the roots in long decimals.

Spark sums the matrix over all vectors; only its entries reach the driver.  The
work there grows with about the fifth power of the dimensions, so this suits
vectors of up to some hundred of them.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.llm.storage import Workspace

GRID = 64
COMPONENTS = 16
#: Roots are isolated to this many bits below the trace, and components refined in decimals of so many digits.
ROOT_BITS = 80
DIGITS = 50


def primes() -> Iterator[int]:
    """Primes below 2**31, from the largest down."""

    def is_prime(n: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # These bases decide every number below 3,215,031,751.
        for base in (2, 3, 5, 7):
            x = pow(base, odd, n)
            if x not in (1, n - 1) and not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
                return False
        return True

    return filter(is_prime, range((1 << 31) - 1, 7, -2))


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo ``prime``, lowest power first."""
    h, n = matrix.copy(), len(matrix)
    for col in range(n - 2):
        below = np.flatnonzero(h[col + 1 :, col])
        if not len(below):
            continue
        pivot, own = col + 1 + int(below[0]), col + 1
        h[[pivot, own]] = h[[own, pivot]]
        h[:, [pivot, own]] = h[:, [own, pivot]]
        factors = h[own + 1 :, col] * pow(int(h[own, col]), -1, prime) % prime
        h[own + 1 :] = (h[own + 1 :] - factors[:, None] * h[own] % prime) % prime
        # Each product is reduced before they are summed, which keeps the sum within 64 bits.
        h[:, own] = (h[:, own] + (h[:, own + 1 :] * factors % prime).sum(axis=1)) % prime
    leading = np.zeros((n + 1, n + 1), np.int64)
    leading[0, 0] = 1
    for k in range(1, n + 1):
        leading[k, 1:] = leading[k - 1, :-1]
        weights, under = [int(h[k - 1, k - 1])], 1
        for i in range(k - 1, 0, -1):
            under = under * int(h[i, i - 1]) % prime
            weights.append(under * int(h[i - 1, k - 1]) % prime)
        taken = np.array(weights)[:, None] * leading[k - 1 :: -1] % prime
        leading[k] = (leading[k] - taken.sum(axis=0)) % prime
    return leading[n]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Exact coefficients of ``det(x - matrix)``, lowest power first, for a matrix of whole numbers without negative eigenvalues."""
    n, trace = len(matrix), int(np.trace(matrix))
    # With n roots of a given sum, coefficients are largest when all roots are equal.
    bound = 2 * (trace // n + 2) ** n * 2**n
    product, found = 1, [0] * (n + 1)
    for prime in primes():
        if product > bound:
            break
        rest = polynomial_modulo((matrix % prime).astype(np.int64), prime)
        inverse = pow(product, -1, prime)
        found = [x + product * ((int(r) - x) * inverse % prime) for x, r in zip(found, rest, strict=True)]
        product *= prime
    return [x - product if 2 * x > product else x for x in found]


def roots_above(coefficients: list[int], point: int) -> int:
    """How many roots of a polynomial with only real roots lie above ``point``, each as often as it occurs."""
    around = coefficients[:]
    for i in range(len(around) - 1):
        for j in range(len(around) - 2, i - 1, -1):
            around[j] += point * around[j + 1]
    signs = [c > 0 for c in around if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(coefficients: list[int], count: int, above: int) -> list[Decimal]:
    """The ``count`` largest roots, falling, each as often as it occurs; none is larger than ``above``."""
    degree = len(coefficients) - 1
    scale = max(0, ROOT_BITS - above.bit_length())
    fine = [c << scale * (degree - i) for i, c in enumerate(coefficients)]
    known = {0: degree, (above + 1) << scale: 0}
    roots = []
    for place in range(count):
        low = max(x for x, n in known.items() if n > place)
        high = min(x for x, n in known.items() if n <= place)
        while high - low > 1:
            middle = (low + high) // 2
            known[middle] = roots_above(fine, middle)
            low, high = (middle, high) if known[middle] > place else (low, middle)
        roots.append(Decimal(2 * low + 1) / (2 << scale))
    return roots


def _solver(matrix: np.ndarray):
    """Solve for many right sides by elimination with the largest pivot, on decimals."""
    a, n = matrix.copy(), len(matrix)
    order = np.arange(n)
    for col in range(n):
        pivot = col + int(np.argmax(np.abs(a[col:, col])))
        a[[col, pivot]], order[[col, pivot]] = a[[pivot, col]], order[[pivot, col]]
        a[col, col] = a[col, col] or Decimal(10) ** -DIGITS
        a[col + 1 :, col] /= a[col, col]
        a[col + 1 :, col + 1 :] -= a[col + 1 :, col, None] * a[col, col + 1 :]

    def solve(right: np.ndarray) -> np.ndarray:
        x = right[order]
        for i in range(n):
            x[i] -= a[i, :i] @ x[:i] if i else 0
        for i in range(n - 1, -1, -1):
            x[i] = (x[i] - (a[i, i + 1 :] @ x[i + 1 :] if i < n - 1 else 0)) / a[i, i]
        return x

    return solve


def principal_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, falling, and their unit eigenvectors as columns, at most ``count`` of them."""
    coefficients = characteristic_polynomial(matrix)
    zero = next(i for i, c in enumerate(coefficients) if c)
    count, start = min(count, len(matrix) - zero), np.random.default_rng(11)
    values, found = [], []
    with decimal.localcontext(prec=DIGITS):
        exact = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
        for root in largest_roots(coefficients, count, int(np.trace(matrix))):
            solve = _solver(exact - np.diag([root] * len(matrix)))
            vector = np.array([Decimal(x) for x in start.normal(size=len(matrix)).tolist()], object)
            for _ in range(4):
                vector = solve(vector)
                # Equal roots share a space, of which each component takes another direction.
                for other in found:
                    vector = vector - (other @ vector) * other
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
            values.append(vector @ exact @ vector)
    return np.array(values, object), np.array(found, object).reshape(count, len(matrix)).T


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(points: np.ndarray) -> np.ndarray:
    """Exact sums and products of whole-number vectors: a one before each vector adds their number and their sums."""
    wide = np.hstack([np.ones((len(points), 1), np.int64), points])
    largest = max(1, int(wide.max()), -int(wide.min()))
    if largest**2 * len(wide) < 1 << 53:
        wide = wide.astype(np.float64)
        return (wide.T @ wide).astype(np.int64).astype(object)
    wide = wide.astype(object)
    return wide.T @ wide


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        for begin in range(0, batch.num_rows, 10_000):
            total = total + _products(_matrix(batch.column(0).slice(begin, 10_000)))
    if not isinstance(total, int):
        upper = np.triu_indices(len(total))
        at = [pa.array(x.astype(np.int32)) for x in upper]
        sums = pa.array([Decimal(x) for x in total[upper].tolist()], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([*at, sums], names=["i", "j", "total"])


@dataclass
class Whitening:
    """What maps a grid vector to its whitened components: ``count`` vectors, their ``sums``, and a column of ``axes`` per component."""

    count: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray

    def apply(self, points: np.ndarray) -> np.ndarray:
        return (points - np.array([s / self.count for s in self.sums])) @ self.axes

    def deviations(self, points: np.ndarray) -> list[int | None]:
        """The squared distance from the mean times the squared number of vectors, exactly; null beyond 64 bits."""
        largest = self.count * int(np.abs(points).max(initial=1)) + max(map(abs, self.sums))
        exact = largest**2 * len(self.sums) < 1 << 63
        away = self.count * points.astype(np.int64 if exact else object) - np.array(self.sums, np.int64 if exact else object)
        return [int(x) if x < 1 << 63 else None for x in (away * away).sum(axis=1)]


def fit(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the distinct vectors in the column ``point``; none without vectors."""
    parts = points.mapInArrow(_summed, "i int, j int, total decimal(38,0)")
    sums = {(r.i, r.j): int(r.total) for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    if not sums:
        return None
    size = max(i for i, _ in sums)
    count, first = sums[0, 0], [sums[0, i] for i in range(1, size + 1)]
    scatter = np.array([[count * sums[min(i, j), max(i, j)] - first[i - 1] * first[j - 1] for j in range(1, size + 1)] for i in range(1, size + 1)], object)
    values, vectors = principal_components(scatter, components)
    with decimal.localcontext(prec=DIGITS):
        # The scatter matrix is the covariance times the square of the count.
        axes = np.array([vectors[:, k] * count / values[k].sqrt() for k in range(len(values))], object).reshape(len(values), size).T
        explained = np.array([float(v / Decimal(int(np.trace(scatter)))) for v in values])
    return Whitening(count, first, axes.astype(np.float64), explained)


def _identity_error(points: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity, measured on all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.explained),) * 2)
        for batch in batches:
            white = model.apply(_matrix(batch.column(0)))
            total += white.T @ white
        at = np.indices(total.shape, np.int32).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total.ravel())], names=["i", "j", "total"])

    entries = points.mapInArrow(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    off = F.abs(F.col("total") / model.count - (F.col("i") == F.col("j")).cast("double"))
    return entries.agg(F.max(off)).first()[0]


def whiten(vectors: DataFrame, carry: list[str], vector_column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """The whitened components of each vector, one row per vector and component.

    ``row`` is the struct of the columns ``carry``; then come ``component``
    (from 1, by falling variance), ``n`` (distinct vectors the fit is made on),
    ``deviation`` (the squared distance from their mean on the grid, times n
    squared, exactly), ``whitened``, ``explained`` (the component's share of
    all variance) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity).

    Vectors that are null, hold a null or a non-finite number, or differ in
    length from most take no part.  Repeated rows are returned as often as they
    occur.  Components without variance are left out, so equal vectors alone
    give no rows.
    """
    space = Workspace(vectors.sparkSession, "whitening")
    vector = F.col(vector_column).cast("array<double>")
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Kept relative to the offset, which changes no difference and keeps products small.
    point = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x * GRID, F.lit(2.0**62)), F.lit(-(2.0**62)))).cast("long"))
    rows = vectors.where(F.coalesce(sound, F.lit(False))).select(F.struct(*carry).alias("row"), point.alias("point"))
    row = T.StructField("row", rows.schema["row"].dataType)
    fields = ["component int", "n long", "deviation long", "whitened double", "explained double", "identity_error double"]
    schema = T.StructType([row, *(T.StructField(name, T._parse_datatype_string(kind)) for name, kind in map(str.split, fields))])
    length = rows.groupBy(F.size("point").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("point") == length.n)
    points = space.keep(rows.select("point").distinct())
    model = fit(points, components)
    if not len(model.explained):
        return vectors.sparkSession.createDataFrame([], schema)
    error, held = _identity_error(points, model), len(model.explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 5_000):
                some = batch.slice(begin, 5_000)
                found, size = _matrix(some.column(1)), some.num_rows
                each = np.repeat(np.arange(size), held)
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0).take(pa.array(each)),
                        pa.array(np.tile(np.arange(1, held + 1, dtype=np.int32), size)),
                        pa.array(np.full(size * held, model.count)),
                        pa.array(model.deviations(found), pa.int64()).take(pa.array(each)),
                        pa.array(model.apply(found).ravel()),
                        pa.array(np.tile(model.explained, size)),
                        pa.array(np.full(size * held, error)),
                    ],
                    names=schema.names,
                )

    return rows.mapInArrow(run, schema)
