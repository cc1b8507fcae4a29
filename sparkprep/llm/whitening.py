"""Whitening of integer vectors by the exact characteristic polynomial of their scatter.

The scatter of the distinct vectors, n * sum(x x') - S S', is a matrix of integers. Its
characteristic polynomial is found modulo many primes, by Hessenberg reduction, and put
together by the Chinese remainder theorem, so no rounding enters. All its roots are real, and
the number of roots above a place is the number of sign changes after moving the polynomial
there, which isolates each root to any precision. Inverse iteration in long decimals then
gives the null space of the scatter minus each root: the components.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from decimal import Decimal
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LIMB_BITS = 20
ROWS_AT_ONCE = 4096  # sums of so many products of two limbs are exact in a double
HIGH = 10 ** 18
ROOT_BITS = 128  # binary places of a root behind the point
DIGITS = 120
PRIMES_AT_ONCE = 8


def _matrix(values: pa.ListArray, width: int) -> np.ndarray:
    """Rows of ``values``, filled up with zeros to ``width``."""
    lengths = np.diff(values.offsets.to_numpy())
    out = np.zeros((len(values), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values.flatten().to_numpy()
    return out


def exact_products(x: np.ndarray) -> np.ndarray:
    """x'x of an integer matrix as Python integers, by exact products of short limbs."""
    total = np.zeros((x.shape[1],) * 2, object)
    for at in range(0, len(x), ROWS_AT_ONCE):
        rest, limbs = x[at:at + ROWS_AT_ONCE], []
        while np.abs(rest).max(initial=0) > 1 << LIMB_BITS:
            limbs.append((rest & ((1 << LIMB_BITS) - 1)).astype(np.float64))
            rest = rest >> LIMB_BITS
        limbs.append(rest.astype(np.float64))
        for i, a in enumerate(limbs):
            for j, b in enumerate(limbs):
                total += (a.T @ b).astype(np.int64).astype(object) << LIMB_BITS * (i + j)
    return total


def distinct_moments(distinct: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and sums of products of the vectors of column ``values``, all exact."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = _matrix(batch.column(0), width)
            total = total + exact_products(np.column_stack([np.ones(len(x), np.int64), x]))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(width + 1)
            parts = [divmod(v, HIGH) for v in total[i, j]]
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), *(pa.array([Decimal(p[k]) for p in parts], pa.decimal128(38, 0)) for k in (0, 1))], ["i", "j", "high", "low"])

    found = distinct.select("values").mapInArrow(partial, "i int, j int, high decimal(38,0), low decimal(38,0)")
    total = np.zeros((width + 1,) * 2, object)
    for i, j, high, low in found.groupBy("i", "j").agg(F.sum("high"), F.sum("low")).collect():  # one row for each pair of dimensions
        total[i, j] = total[j, i] = int(high) * HIGH + int(low)
    return total[0, 0], total[0, 1:], total[1:, 1:]


def primes_below(top: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``top``."""
    small = np.ones(int(top ** 0.5) + 2, bool)
    small[:2] = False
    for p in range(2, int(len(small) ** 0.5) + 1):
        if small[p]:
            small[p * p::p] = False
    small = np.flatnonzero(small)
    found: list[int] = []
    while len(found) < count:
        low = top - (1 << 16)
        sieve = np.ones(top - low, bool)
        for p in small.tolist():
            sieve[-low % p::p] = False
        found += (np.flatnonzero(sieve)[::-1] + low).tolist()
        top = low
    return found[:count]


def polynomial_modulo(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Coefficients of det(x - matrix), highest power first, modulo each prime below 2^31: a row
    for each prime. All primes are reduced together."""
    p = np.array(primes, np.int64)
    a = np.stack([(matrix % q).astype(np.int64) for q in primes])
    every, d = np.arange(len(primes)), matrix.shape[0]
    p1, p2 = p[:, None], p[:, None, None]
    for k in range(d - 2):
        pivot = k + 1 + (a[:, k + 1:, k] != 0).argmax(axis=1)
        a[every, pivot], a[every, k + 1] = a[every, k + 1].copy(), a[every, pivot].copy()
        a[every, :, pivot], a[every, :, k + 1] = a[every, :, k + 1].copy(), a[every, :, pivot].copy()
        inverse = np.array([pow(int(v), -1, q) if v else 0 for v, q in zip(a[:, k + 1, k], primes)])
        factor = a[:, k + 2:, k] * inverse[:, None] % p1
        a[:, k + 2:] = (a[:, k + 2:] - factor[:, :, None] * a[:, k + 1, None] % p2) % p2
        a[:, :, k + 1] = (a[:, :, k + 1] + (a[:, :, k + 2:] * factor[:, None] % p2).sum(axis=2)) % p1
    leading = [np.zeros((len(primes), d + 1), np.int64)]  # lowest power first
    leading[0][:, 0] = 1
    for k in range(d):
        new = np.roll(leading[k], 1, axis=1) - a[:, k, k, None] * leading[k] % p1
        product = np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            product = product * a[:, i + 1, i] % p
            new -= (a[:, i, k] * product % p)[:, None] * leading[i] % p1
        leading.append(new % p1)
    return leading[d][:, ::-1]


def characteristic_polynomial(spark: SparkSession, scatter: np.ndarray) -> list[int]:
    """The elementary symmetric functions of the eigenvalues of a positive semidefinite integer
    matrix, from 1 (none) to the determinant: its characteristic polynomial without signs.

    By Maclaurin's inequality none exceeds its value for equal eigenvalues, which tells how
    many primes are needed. The tasks share them out.
    """
    d, trace = len(scatter), int(np.trace(scatter))
    bound = max(comb(d, k) * trace ** k // d ** k for k in range(d + 1)) + 1
    primes = primes_below(1 << 31, bound.bit_length() // 30 + 1)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in batch.column(0).to_pylist():
                part = primes[at * PRIMES_AT_ONCE:(at + 1) * PRIMES_AT_ONCE]
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(polynomial_modulo(scatter, part).tolist(), pa.list_(pa.int64()))], ["prime", "coefficients"])

    groups = -(-len(primes) // PRIMES_AT_ONCE)
    value, modulus = [0] * (d + 1), 1
    for prime, rest in spark.range(0, groups, 1, groups).mapInArrow(reduce, "prime long, coefficients array<long>").collect():
        step = pow(modulus, -1, prime)
        value = [v + modulus * ((r * (-1) ** k - v) * step % prime) for k, (v, r) in enumerate(zip(value, rest))]
        modulus *= prime
    return value


def roots_above(symmetric: list[int], place: int, bits: int) -> int:
    """How many eigenvalues exceed ``place`` / 2^``bits``: the sign changes of the polynomial
    moved there, which count exactly as all roots are real."""
    moved = [(-1) ** k * (e << bits * k) for k, e in enumerate(symmetric)]
    for end in range(len(moved), 1, -1):
        for k in range(1, end):
            moved[k] += place * moved[k - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def isolate_root(symmetric: list[int], nth: int, bits: int = ROOT_BITS) -> tuple[int, int]:
    """The largest place (in units of 2^-``bits``) that the ``nth`` largest eigenvalue (from 0)
    exceeds, -1 for 0, and how many eigenvalues lie beyond the next place."""
    low, high = -1, (symmetric[1] + 1) << bits
    while high - low > 1:
        middle = (low + high) // 2
        if roots_above(symmetric, middle, bits) > nth:
            low = middle
        else:
            high = middle
    return low, roots_above(symmetric, high, bits)


def null_vector(scatter: np.ndarray, root: Decimal, nth: int) -> np.ndarray:
    """The ``nth`` (from 0) of an orthonormal set of eigenvectors for ``root``, by inverse
    iteration. The same set comes out for every ``nth``, so equal roots get different vectors."""
    d = len(scatter)
    start = np.random.default_rng(11).integers(-1000, 1000, (d, d))[:, :nth + 1]
    vectors = np.vectorize(Decimal, otypes=[object])(start)
    exact = np.vectorize(lambda v: Decimal(int(v)), otypes=[object])(scatter)
    tiny = Decimal(10) ** (-DIGITS // 2) * (root + 1)
    for _ in range(3):
        a = np.hstack([exact - root * np.eye(d, dtype=int), vectors])
        for k in range(d):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]] = a[[pivot, k]]
            if abs(a[k, k]) < tiny:
                a[k, k] = tiny
            a[k + 1:, k:] -= np.outer(a[k + 1:, k] / a[k, k], a[k, k:])
        vectors = a[:, d:]
        for k in range(d - 1, -1, -1):
            vectors[k] = (vectors[k] - a[k, k + 1:d] @ vectors[k + 1:]) / a[k, k] if k + 1 < d else vectors[k] / a[k, k]
        for j in range(nth + 1):
            vectors[:, j] /= max(np.abs(vectors[:, j]))
            for i in range(j):
                vectors[:, j] -= (vectors[:, i] @ vectors[:, j]) * vectors[:, i]
            vectors[:, j] /= (vectors[:, j] @ vectors[:, j]).sqrt()
    return vectors[:, nth]


def components(spark: SparkSession, scatter: np.ndarray, count: int) -> list[tuple[Decimal, np.ndarray]]:
    """Eigenvalues above 0 and unit eigenvectors of an integer scatter, largest first, at most
    ``count``. Each is found by a task of its own."""
    symmetric = characteristic_polynomial(spark, scatter)
    rank = max(k for k, e in enumerate(symmetric) if e)
    count = min(count, rank)
    if not count:
        return []

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with decimal.localcontext(prec=DIGITS):
            for batch in batches:
                for nth in batch.column(0).to_pylist():
                    place, above = isolate_root(symmetric, nth)
                    root = Decimal(2 * place + 1) / Decimal(2 << ROOT_BITS)
                    vector = null_vector(scatter, root, nth - above)
                    yield pa.RecordBatch.from_arrays([pa.array([nth]), pa.array([str(root)]), pa.array([[float(v) for v in vector]])], ["nth", "root", "vector"])

    found = spark.range(0, count, 1, count).mapInArrow(solve, "nth long, root string, vector array<double>").collect()
    with decimal.localcontext(prec=DIGITS):
        return [(Decimal(root), np.array(vector)) for _, root, vector in sorted(found)]


def identity_error(scatter: np.ndarray, found: list[tuple[Decimal, np.ndarray]]) -> float:
    """The largest difference from the identity of the whitened vectors' covariance, worked out
    without rounding from the components as they are used, in double precision."""
    with decimal.localcontext(prec=DIGITS):
        exact = np.vectorize(lambda v: Decimal(int(v)), otypes=[object])(scatter)
        scaled = np.stack([np.array([Decimal(float(v)) for v in vector], object) / root.sqrt() for root, vector in found])
        return float(np.abs(scaled @ exact @ scaled.T - np.eye(len(found), dtype=int)).max())


def whiten(vectors: DataFrame, id_col: str = "vec_id", count: int = 16) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error): a row for each vector
    and each of the ``count`` components with the largest variance.

    ``values`` is an array of integers; rows where it or one of its entries is null are left
    out, and shorter arrays count as filled up with zeros. Mean and covariance are those of the
    distinct arrays, of which there are ``n``, so copies have no weight. ``whitened`` is the
    distance from the mean along the component in standard deviations, ``deviation`` the exact
    squared length of n * x - sum, and ``explained`` the component's share of the variance.
    Components without variance are left out: a table with fewer than two different vectors
    gives no rows. Repeated rows come back as often as they occur; other columns are dropped.
    """
    spark = vectors.sparkSession
    usable = vectors.where("values is not null and not exists(values, x -> x is null)").select(
        F.col(id_col).alias("id"), F.col("values").cast("array<bigint>"))
    width = usable.agg(F.max(F.size("values"))).first()[0] or 0
    padded = F.concat("values", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("values")))
    schema = (f"`{id_col}` {usable.schema['id'].dataType.simpleString()}, component int, n bigint, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    n, sums, products = distinct_moments(usable.select(padded.alias("values")).distinct(), width) if width else (0, None, None)
    scatter = n * products - np.outer(sums, sums) if n else None
    found = components(spark, scatter, count) if n > 1 else []
    if not found:
        return spark.createDataFrame([], schema)
    error, trace = identity_error(scatter, found), int(np.trace(scatter))
    # A component's variance is its root over n^2; n * x - sum is n times the centred vector.
    axes = np.stack([vector / float(root.sqrt()) for root, vector in found], axis=1)
    explained = np.array([float(root / trace) for root, _ in found])
    middle = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch in batches:
            x = _matrix(batch.column(1), width) - middle
            if n * (int(np.abs(x).max(initial=0)) + 1) < (1 << 31) // (width + 1):
                centred = n * x - rest.astype(np.int64)
                deviation = pa.array((centred * centred).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:  # beyond 64 bits
                centred = n * x.astype(object) - rest
                deviation = pa.array([Decimal(v) if v < 10 ** 38 else None for v in (centred * centred).sum(axis=1)], pa.decimal128(38, 0))
            row = pa.array(np.repeat(np.arange(batch.num_rows), k))
            tiled = lambda values, kind: pa.array(np.tile(values, batch.num_rows), kind)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(row), tiled(np.arange(1, k + 1), pa.int32()), tiled([n] * k, pa.int64()), deviation.take(row),
                pa.array((centred.astype(np.float64) @ axes).ravel()), tiled(explained, pa.float64()), tiled([error] * k, pa.float64())],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(project, schema)
