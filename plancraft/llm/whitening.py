"""Whitening of embeddings by the exact eigenvalues of their integer covariance.

Entries are put on a grid of 64 steps a unit, so sums of their products are whole
numbers and exact at any table size. From the integer scatter matrix follow

1. its characteristic polynomial: modulo many primes by Hessenberg reduction,
   as Spark tasks, and put together by Chinese remainders;
2. its largest eigenvalues: all roots are real, so the sign changes of the
   shifted polynomial count the roots above any number, and halving intervals
   isolates each root;
3. a unit vector per eigenvalue by inverse iteration.

The driver holds matrices of dimension x dimension, whatever the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from plancraft.llm.texts import struct_type

STEPS = 64
#: Entries from here on leave the range of a long once they are on the grid; such rows are left out.
TOO_LARGE = 2.0**56
DIGIT_BITS = 16
BLOCK_ROWS = 1 << 16
PRIMES_PER_TASK = 32
ROOT_BITS = 62
PROJECTED = {"deviation": pa.decimal128(38, 0), "whitened": pa.list_(pa.float64())}


@dataclass(frozen=True)
class Whitening:
    """``components`` (dimension x k) are unit eigenvectors by falling eigenvalue; ``sums`` are those of the grid values."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def complete(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows of ``vectors`` whose vector is as long as the longest and holds finite numbers only."""
    size = vectors.agg(F.max(F.size(column))).first()[0] or 0
    v = F.col(column)
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double")) < TOO_LARGE, F.lit(False)))
    return vectors.filter(v.isNotNull() & (F.size(v) == max(size, 1)) & finite)


def _grid(vectors: pa.Array) -> np.ndarray:
    if not len(vectors):
        return np.zeros((0, 0), np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * flat).astype(np.int64).reshape(len(vectors), -1)


def _digits(x: np.ndarray) -> Iterator[np.ndarray]:
    """Signed digits of whole numbers, the lowest first, so that products of two sum exactly in doubles."""
    half = 1 << (DIGIT_BITS - 1)
    while x.any():
        digit = ((x + half) & ((1 << DIGIT_BITS) - 1)) - half
        yield digit.astype(np.float64)
        x = (x - digit) >> DIGIT_BITS


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of every two columns of a partition, a constant column 0 included, by power of two."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            grid = _grid(batch.column(0).slice(start, BLOCK_ROWS))
            parts = [np.insert(d, 0, k == 0, axis=1) for k, d in enumerate(_digits(grid))] or [np.insert(grid * 0.0, 0, 1, axis=1)]
            for i, a in enumerate(parts):
                for j, b in enumerate(parts):
                    now = (a.T @ b).astype(np.int64)
                    sums[i + j] = sums.get(i + j, 0) + now
    for power, total in sums.items():
        i, j = np.nonzero(np.triu(total != 0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), power * DIGIT_BITS, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])],
            ["power", "i", "j", "total"],
        )


def scatter(vectors: DataFrame, column: str) -> tuple[int, list[int], np.ndarray]:
    """Rows n, column sums s, and the exact matrix n * (sum of x x') - s s' of the grid vectors."""
    parts = vectors.select(column).mapInArrow(_products, "power int, i int, j int, total long")
    rows = parts.groupBy("power", "i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    size = max((r["j"] for r in rows), default=0) + 1
    sums = np.full((size, size), 0, object)
    for r in rows:
        sums[r["i"], r["j"]] += int(r["total"]) << r["power"]
    sums += np.triu(sums, 1).T
    n, s = int(sums[0, 0]), sums[0, 1:]
    return n, list(s), n * sums[1:, 1:] - np.outer(s, s)


# -- characteristic polynomial -------------------------------------------------

def _is_prime(n: int) -> bool:
    """Miller-Rabin test; these three bases decide every number below 2 ** 32."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(a, odd, n) == 1 or any(pow(a, odd << k, n) == n - 1 for k in range(twos)) for a in (2, 7, 61))


def primes_for(bound: int) -> list[int]:
    """Primes below 2 ** 31 whose product exceeds ``bound``."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def _inverses(x: np.ndarray, p: np.ndarray) -> np.ndarray:
    return np.array([pow(int(a), -1, int(q)) if a else 0 for a, q in zip(x, p)], np.int64)


def polynomials_modulo(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Coefficients of the characteristic polynomial, the constant first, one row per prime."""
    p, d = np.array(primes, np.int64), len(matrix)
    p1, p2 = p[:, None], p[:, None, None]
    h = np.stack([(matrix % q).astype(np.int64) for q in primes])
    at = np.arange(len(p))
    for m in range(1, d - 1):
        # A row below with a non-zero entry becomes row m, and its column follows.
        pivot = m + np.argmax(h[:, m:, m - 1] != 0, axis=1)
        h[at, m], h[at, pivot] = h[at, pivot], h[at, m].copy()
        h[at, :, m], h[at, :, pivot] = h[at, :, pivot], h[at, :, m].copy()
        factor = h[:, m + 1 :, m - 1] * _inverses(h[:, m, m - 1], p)[:, None] % p1
        h[:, m + 1 :] = (h[:, m + 1 :] - factor[:, :, None] * h[:, m : m + 1] % p2) % p2
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1 :] * factor[:, None] % p2).sum(axis=2)) % p1
    poly = np.zeros((d + 1, len(p), d + 1), np.int64)
    poly[0, :, 0] = 1
    for k in range(d):
        new = (np.roll(poly[k], 1, axis=1) - h[:, k, k, None] * poly[k]) % p1
        below = np.ones(len(p), np.int64)
        for m in range(k - 1, -1, -1):
            below = below * h[:, m + 1, m] % p
            new = (new - (below * h[:, m, k] % p)[:, None] * poly[m]) % p1
        poly[k + 1] = new
    return poly[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, the constant first, of a positive semidefinite integer matrix."""
    d = len(matrix)
    mean_root = int(np.trace(matrix)) // d + 1
    primes = primes_for(max(math.comb(d, k) * mean_root**k for k in range(d + 1)))

    def residues(frames):
        for frame in frames:
            for start in range(0, len(frame), PRIMES_PER_TASK):
                part = frame["prime"].iloc[start : start + PRIMES_PER_TASK].tolist()
                yield frame.iloc[start : start + PRIMES_PER_TASK].assign(residues=list(polynomials_modulo(matrix, part)))

    tasks = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(math.ceil(len(primes) / PRIMES_PER_TASK))
    rows = tasks.mapInPandas(residues, "prime long, residues array<long>").collect()
    product = math.prod(primes)
    weights = [(product // r["prime"]) * pow(product // r["prime"], -1, r["prime"]) for r in rows]
    # Roots are not negative, so signs alternate from the leading coefficient down.
    sums = [sum(w * (r["residues"][k] * (-1) ** (d - k)) for w, r in zip(weights, rows)) % product for k in range(d + 1)]
    return [c * (-1) ** (d - k) for k, c in enumerate(sums)]


# -- roots and components ------------------------------------------------------

def _roots_above(poly: list[int], x: int) -> int:
    """Number of roots above ``x`` of a polynomial with real roots only: sign changes after a shift by ``x``."""
    c = list(poly)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += x * c[j + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(poly: list[int], k: int, limit: int) -> list[int]:
    """The ``k`` largest positive roots, rounded up to whole numbers, of a real-rooted polynomial with roots up to ``limit``."""
    k = min(k, _roots_above(poly, 0))
    above = {0: _roots_above(poly, 0), limit: 0}
    roots = []
    for rank in range(1, k + 1):
        low = max(x for x, n in above.items() if n >= rank)
        high = min(x for x, n in above.items() if n < rank)
        while high - low > 1:
            mid = (low + high) // 2
            if above[low] - above[high] == 1:
                # One root is left between the ends: the sign at the middle tells its side.
                value = reduce(lambda total, c: total * mid + c, reversed(poly), 0)
                count = above[low] if value and (value > 0) == (above[low] % 2 == 0) else above[high]
            else:
                count = _roots_above(poly, mid)
            above[mid] = count
            low, high = (mid, high) if count >= rank else (low, mid)
        roots.append(high)
    return roots


def unit_vectors(matrix: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """One unit eigenvector per root (a column each), orthogonal also where roots coincide."""
    d, scale = len(matrix), float(np.abs(matrix).max())
    found = np.zeros((d, 0))
    start = np.random.default_rng(0)
    for root in roots:
        shifted = matrix - root * np.eye(d)
        v = start.normal(size=d)
        for _ in range(4):
            # The shift keeps an exactly singular matrix solvable.
            v = np.linalg.solve(shifted + np.eye(d) * scale * 1e-15, v)
            v /= np.linalg.norm(v)
            v -= found @ (found.T @ v)
            v /= np.linalg.norm(v)
        found = np.column_stack([found, v])
    return found


def fit(vectors: DataFrame, components: int = 32, column: str = "embedding") -> Whitening:
    """Learns a whitening from the complete rows of ``vectors``.

    Directions without any variance have no component, so equal vectors, one
    row or an empty table give none. Repeated rows count each.
    """
    n, sums, exact = scatter(vectors, column)
    if not exact.any():
        return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), np.zeros(0))
    common = math.gcd(*exact.ravel())
    matrix = exact // common
    trace = int(np.trace(matrix))
    poly = characteristic_polynomial(vectors.sparkSession, matrix)
    # Roots in units of a power of two, fine enough for doubles.
    bits = max(0, ROOT_BITS - (trace // len(matrix)).bit_length())
    fine = [c << (bits * (len(poly) - 1 - k)) for k, c in enumerate(poly)]
    roots = largest_roots(fine, components, (trace << bits) + 1)
    explained = np.array([r / (trace << bits) for r in roots])
    vectors_of_unit_trace = (matrix / trace).astype(np.float64)
    variance = float(int(np.trace(exact)) / n**2)
    return Whitening(n, sums, unit_vectors(vectors_of_unit_trace, explained), explained * variance, explained)


def whiten(vectors: Column, model: Whitening) -> Column:
    """deviation (exact sum over dimensions of (n x - sum) ** 2) and whitened (one number per component) of complete vectors."""
    n, sums = model.n, np.array(model.sums, object)
    mean = np.array([s / n if n else 0.0 for s in model.sums])
    project = model.components / np.sqrt(model.eigenvalues)

    @arrow_udf(struct_type(PROJECTED))
    def projected(v: pa.Array) -> pa.Array:
        grid = _grid(v)
        if not len(grid):
            return pa.array([], pa.struct(list(PROJECTED.items())))
        far = ((grid.astype(object) * n - sums) ** 2).sum(axis=1)
        values = (grid - mean) @ project
        lists = pa.ListArray.from_arrays(np.arange(len(grid) + 1, dtype=np.int32) * values.shape[1], values.ravel())
        return pa.StructArray.from_arrays([pa.array([Decimal(int(x)) for x in far], PROJECTED["deviation"]), lists], list(PROJECTED))

    return projected(vectors)


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Largest entry of the covariance of whitened vectors minus the identity, measured over all rows."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                values = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
                values = np.insert(values, 0, 1, axis=1)
                total = total + values.T @ values
        if np.ndim(total):
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "total"])

    rows = whitened.select(column).mapInArrow(sums, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total")).collect()
    size = math.isqrt(len(rows))
    if size < 2:
        return 0.0
    total = np.zeros((size, size))
    for i, j, value in rows:
        total[i, j] = value
    means = total[0, 1:] / total[0, 0]
    return float(np.abs(total[1:, 1:] / total[0, 0] - np.outer(means, means) - np.eye(size - 1)).max())
