"""Leading eigenvalues and eigenvectors of a symmetric integer matrix, without rounding on the way.

The characteristic polynomial is computed modulo many primes, each by a reduction to
Hessenberg form, and put together by Chinese remaindering; the primes are dealt out to
Spark tasks. As all its roots are real, the sign changes of its coefficients around a
point count the roots above that point exactly, which isolates and narrows every root.
An eigenvector spans the null space of the matrix less its root and is found by
inverse iteration in long fixed-point numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Primes below this have products that fit a signed 64-bit integer.
PRIME_END = 1 << 31
# Roots are narrowed to this part of their size; roots no further apart share an eigenspace.
ROOT_BITS = 80
# Binary places of the numbers in an inverse iteration.
PLACES = 320


class Eigenpair(NamedTuple):
    value: Fraction
    vector: np.ndarray


def _is_prime(n: int) -> bool:
    """Miller-Rabin; these bases decide every number below 3.2 billion."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x in (1, n - 1):
            continue
        for _ in range(twos - 1):
            x = x * x % n
            if x == n - 1:
                break
        else:
            return False
    return True


def large_primes(bits: int) -> list[int]:
    """Largest primes below ``PRIME_END`` whose product has more than ``bits`` bits."""
    found, product, n = [], 1, PRIME_END - 1
    while product.bit_length() <= bits:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def _inverse(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Inverse of each value modulo its prime, 0 for 0 (Fermat)."""
    out, square, power = np.ones_like(values), values, primes - 2
    while power.any():
        out = np.where(power & 1, out * square % primes, out)
        square, power = square * square % primes, power >> 1
    return np.where(values == 0, 0, out)


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients, from the highest power down, of the characteristic polynomial modulo each prime."""
    size, p = len(matrix), primes[:, None]
    h = np.stack([(matrix % int(q)).astype(np.int64) for q in primes])
    for k in range(size - 2):
        m = k + 1
        pivots = m + np.argmax(h[:, m:, k] != 0, axis=1)
        for i in np.flatnonzero(pivots != m):
            h[i][[m, pivots[i]]] = h[i][[pivots[i], m]]
            h[i][:, [m, pivots[i]]] = h[i][:, [pivots[i], m]]
        factors = h[:, m + 1:, k] * _inverse(h[:, m, k], primes)[:, None] % p
        h[:, m + 1:] = (h[:, m + 1:] - factors[:, :, None] * h[:, m:m + 1] % p[:, :, None]) % p[:, :, None]
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1:] * factors[:, None] % p[:, :, None]).sum(axis=2)) % p
    # Polynomials of the leading blocks, lowest power first.
    blocks = [np.zeros((len(primes), size + 1), np.int64)]
    blocks[0][:, 0] = 1
    for k in range(size):
        own = np.roll(blocks[k], 1, axis=1) - h[:, k, k, None] * blocks[k] % p
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            own -= (h[:, i, k] * below % primes)[:, None] * blocks[i] % p
        blocks.append(own % p)
    return blocks[size][:, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, from the highest power down, for a matrix (of Python integers) without negative eigenvalues."""
    size, trace = len(matrix), int(np.trace(matrix))
    # Coefficients alternate in sign; none is larger than (1 + trace / size) ** size.
    primes = large_primes(size * (1 + trace // size + 1).bit_length() + 2)

    def reduce_some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([primes[i] for i in batch.column("id").to_pylist()], np.int64)
            if len(own):
                residues = polynomials_modulo(matrix, own)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(list(residues), pa.list_(pa.int64()))], names=["prime", "residues"])

    rows = spark.range(len(primes)).mapInArrow(reduce_some, "prime long, residues array<long>").collect()
    values, product = [0] * (size + 1), 1
    for row in rows:
        back = pow(product, -1, row.prime)
        values = [v + product * ((r * (-1) ** i - v) * back % row.prime) for i, (v, r) in enumerate(zip(values, row.residues))]
        product *= row.prime
    return [v * (-1) ** i for i, v in enumerate(values)]


class _Roots:
    """Real roots, all of them at least 0, of a polynomial with whole coefficients."""

    def __init__(self, coefficients: list[int]):
        self.coefficients = coefficients
        self.positive = max(i for i, c in enumerate(coefficients) if c)
        self._above: dict[Fraction, int] = {}

    def _scaled(self, at: Fraction) -> tuple[int, list[int]]:
        """The point and the coefficients in units of the point's denominator, a power of two."""
        places = at.denominator.bit_length() - 1
        return at.numerator, [c << places * i for i, c in enumerate(self.coefficients)]

    def above(self, at: Fraction) -> int:
        """Roots larger than ``at``: the sign changes of the polynomial's coefficients around it (Descartes)."""
        if at not in self._above:
            point, c = self._scaled(at)
            for end in range(len(c) - 1, 0, -1):
                for i in range(1, end + 1):
                    c[i] += point * c[i - 1]
            signs = [x > 0 for x in c if x]
            self._above[at] = sum(a != b for a, b in zip(signs, signs[1:]))
        return self._above[at]

    def sign(self, at: Fraction) -> int:
        point, c = self._scaled(at)
        value = 0
        for x in c:
            value = value * point + x
        return (value > 0) - (value < 0)

    def largest(self, count: int) -> Iterator[tuple[Fraction, int]]:
        """(root, how many roots are that close) in falling order, for ``count`` roots above 0 or all there are."""
        found, wanted = 0, min(count, self.positive)
        end = Fraction(1)
        while self.above(end):
            end *= 2
        while found < wanted:
            low, high = Fraction(0), end
            while high - low > high / 2 ** ROOT_BITS and self.above(low) > found + 1:
                middle = (low + high) / 2
                low, high = (middle, high) if self.above(middle) > found else (low, middle)
            near = self.above(low) - found
            if near == 1:
                # The sign changes at a single root only.
                right = self.sign(high) or -self.sign(low)
                while high - low > high / 2 ** ROOT_BITS:
                    middle = (low + high) / 2
                    sign = self.sign(middle)
                    low, high = (low, middle) if sign in (0, right) else (middle, high)
            yield (low + high) / 2, near
            found, end = found + near, low


def _null_vectors(matrix: np.ndarray, root: Fraction, count: int) -> np.ndarray:
    """``count`` orthonormal columns that the matrix less ``root`` sends closest to zero."""
    size, one = len(matrix), 1 << PLACES
    a = matrix * one
    a[np.arange(size), np.arange(size)] -= (root.numerator << PLACES) // root.denominator
    start = np.random.default_rng(size).integers(-1 << 30, 1 << 30, (size, count)).astype(object) * one
    order = np.arange(size)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        a[k, k] = a[k, k] or 1
        a[k + 1:, k] = a[k + 1:, k] * one // a[k, k]
        a[k + 1:, k + 1:] -= (a[k + 1:, k, None] * a[None, k, k + 1:]) >> PLACES
    vectors = start
    for _ in range(3):
        vectors = vectors[order]
        for k in range(size):
            vectors[k + 1:] -= (a[k + 1:, k, None] * vectors[None, k]) >> PLACES
        for k in range(size - 1, -1, -1):
            vectors[k] = vectors[k] * one // a[k, k]
            vectors[:k] -= (a[:k, k, None] * vectors[None, k]) >> PLACES
        vectors = vectors * one // np.abs(vectors).max(axis=0)
    return np.linalg.qr((vectors / one).astype(float))[0]


def leading_eigenpairs(spark: SparkSession, matrix: np.ndarray, count: int) -> list[Eigenpair]:
    """Up to ``count`` eigenpairs by falling value, for a symmetric matrix of Python integers without negative eigenvalues.

    Eigenvalues of 0 are left out. Vectors have length 1; those of one repeated eigenvalue are any orthogonal ones.
    """
    if not np.any(matrix):
        return []
    pairs: list[Eigenpair] = []
    for root, near in _Roots(characteristic_polynomial(spark, matrix)).largest(count):
        pairs += [Eigenpair(root, v) for v in _null_vectors(matrix, root, near).T]
    return pairs[:count]
