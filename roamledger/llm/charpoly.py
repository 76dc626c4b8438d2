"""Eigenvalues and eigenvectors of a symmetric integer matrix from its exact characteristic polynomial.

The polynomial comes from its residues modulo many primes, each found by reduction to Hessenberg form. Since a
symmetric matrix has real eigenvalues only, Descartes' rule of signs counts those above any bound exactly, which
isolates them to any precision, equal ones included. Each component then follows by inverse iteration in
fixed-point arithmetic. Everything here depends on the matrix alone: its size is that of a vector, not of the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

_TRIAL = [q for q in range(2, 46341) if all(q % r for r in range(2, int(q ** 0.5) + 1))]
#: Binary places after the point to which eigenvalues are found and systems solved.
PRECISION = 100


def primes(count: int) -> list[int]:
    """The ``count`` largest primes below 2^31, whose products fit in 64 bits."""
    small, found, n = np.array(_TRIAL), [], (1 << 31) - 1
    while len(found) < count:
        if np.all(n % small):
            found.append(n)
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients modulo ``p`` of det(x I - matrix), the leading one first. ``matrix``: residues as int64."""
    h, d = matrix % p, len(matrix)
    for k in range(d - 2):  # below the subdiagonal, column k becomes zero; the row and column steps keep h similar
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        if below[0]:
            swap = [k + 1, k + 1 + below[0]]
            h[swap] = h[swap[::-1]]
            h[:, swap] = h[:, swap[::-1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(1)) % p
    leading = [np.array([1], np.int64)]  # characteristic polynomials of the leading blocks
    for k in range(d):
        now = np.zeros(k + 2, np.int64)
        now[:-1] = leading[k]
        now[1:] -= h[k, k] * leading[k] % p
        path = 1
        for i in range(k - 1, -1, -1):
            path = path * int(h[i + 1, i]) % p
            if not path:
                break
            now[k + 1 - i:] -= path * int(h[i, k]) % p * leading[i] % p
        leading.append(now % p)
    return leading[d]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The exact coefficients of det(x I - matrix) for a positive semidefinite ``matrix``, the leading one first.

    Spark's tasks take the primes, whose number grows with the size of the matrix and the length of its entries.
    """
    d = len(matrix)
    # the mean of the eigenvalues bounds their elementary symmetric functions
    bits = d * (sum(matrix[i][i] for i in range(d)) // max(d, 1) + 2).bit_length() + 2
    moduli = primes(bits // 30 + 1)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"p": b.id, "c": [
                polynomial_modulo(np.array([[x % p for x in row] for row in matrix], np.int64).reshape(d, d), p)
                for p in b.id.tolist()]})

    table = spark.createDataFrame(pd.DataFrame({"id": moduli}), "id long")
    tasks = min(len(moduli), spark.sparkContext.defaultParallelism)
    residues = table.repartition(tasks).mapInPandas(reduce, "p long, c array<long>").collect()
    product = 1
    for p in moduli:
        product *= p
    total = [0] * (d + 1)
    for r in residues:
        share = product // r.p
        share *= pow(share, -1, r.p)
        total = [t + c * share for t, c in zip(total, r.c)]
    total = [t % product for t in total]
    return [t - product if 2 * t > product else t for t in total]


def roots_above(polynomial: list[int], bound: int, bits: int = 0) -> int:
    """How many roots of ``polynomial``, all of them real, are greater than ``bound`` / 2^``bits`` > 0."""
    d = len(polynomial) - 1
    # roots as multiples of the bound, then moved down by one: those left positive are above it
    c = [a * bound ** (d - i) << (bits * i) for i, a in enumerate(polynomial)]
    for end in range(d + 1, 1, -1):
        c[:end] = accumulate(c[:end])
    signs = [a > 0 for a in c if a]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, bits: int) -> list[int]:
    """The ``count`` largest roots in falling order, times 2^``bits`` and rounded up; none is negative."""
    top = (max(-polynomial[1], 0) << bits) + 1 if len(polynomial) > 1 else 1  # their sum
    found = []
    for k in range(min(count, len(polynomial) - 1)):
        low, high = 0, top  # more than k roots above low (unless it is 0), at most k above high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(polynomial, middle, bits) > k else (low, middle)
        found.append(high)
        top = high
    return found


def _solve(a: np.ndarray, b: np.ndarray, bits: int) -> np.ndarray:
    """x with a x = b by Gaussian elimination; all numbers are integers that stand for multiples of 2^-``bits``."""
    a, b, d = a.copy(), b.copy(), len(b)
    for k in range(d):
        pivot = k + max(range(d - k), key=lambda i: abs(a[k + i, k]))
        a[[k, pivot]], b[[k, pivot]] = a[[pivot, k]], b[[pivot, k]]
        if a[k, k] == 0:
            a[k, k] = 1
        factor = (a[k + 1:, k] << bits) // a[k, k]
        a[k + 1:, k:] -= (factor[:, None] * a[k, k:]) >> bits
        b[k + 1:] -= (factor * b[k]) >> bits
    x = np.zeros(d, object)
    for k in range(d - 1, -1, -1):
        x[k] = ((b[k] << bits) - (a[k, k + 1:] * x[k + 1:]).sum()) // a[k, k]
    return x


def top_components(spark: SparkSession, matrix: list[list[int]], count: int, bits: int = PRECISION) -> tuple[list[float], np.ndarray]:
    """Each of the ``count`` largest positive eigenvalues as a share of the trace, and its unit eigenvector (rows).

    The entry of largest size of each vector is positive. Eigenvalues of 0 have no component.
    """
    d = len(matrix)
    trace = sum(matrix[i][i] for i in range(d))
    if trace == 0:
        return [], np.zeros((0, d))
    found = [r for r in largest_roots(characteristic_polynomial(spark, matrix), count, bits) if r > 1]
    exact = np.array(matrix, object).reshape(d, d) << bits
    start = np.random.default_rng(0)
    vectors: list[np.ndarray] = []
    for k, root in enumerate(found):
        shifted = exact - np.diag([root] * d)
        twins = [v for v, r in zip(vectors, found) if r - root <= 2]  # further components of an equal eigenvalue
        x = start.standard_normal(d)
        for _ in range(3):
            for v in twins:
                x = x - (x @ v) * v
            y = _solve(shifted, np.array([int(c * 2.0 ** 53) for c in x], object), bits)
            size = max(max(abs(c) for c in y).bit_length() - 1000, 0)
            x = np.array([float(c >> size) for c in y])
            x /= np.abs(x).max()
            x /= np.linalg.norm(x)
        for v in twins:
            x = x - (x @ v) * v
        x /= np.linalg.norm(x)
        vectors.append(x * np.sign(x[np.abs(x).argmax()]))
    return [root / (trace << bits) for root in found], np.array(vectors).reshape(len(found), d)
