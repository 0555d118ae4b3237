"""Eigenvalues and eigenvectors of symmetric matrices of whole numbers, from their exact characteristic polynomial.

The polynomial is found modulo many primes and put together by the Chinese
remainder theorem. All its roots are real, so counting sign changes tells exactly
how many lie above a number, equal ones included; bisection then finds each root to any precision.
All arithmetic is in whole numbers. The functions here work on one small matrix;
only their caller knows how it came from the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, isqrt, prod

import numpy as np

# Bits after which roots and solutions are cut off, relative to the trace. Roots that agree in three quarters of
# them count as one multiple root.
PRECISION = 256


def _is_prime(n: int) -> bool:
    """Miller-Rabin; these bases decide all n below 3.2 * 10^9."""
    twos = (n - 1 & 1 - n).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, n - 1 >> twos, n)
        if x != 1 and not any(pow(x, 1 << i, n) == n - 1 for i in range(twos)):
            return False
    return True


def primes_for(matrix: np.ndarray) -> list[int]:
    """Primes below 2^31 whose product is over twice every coefficient of the polynomial.

    No eigenvalue is negative, so coefficient k is largest when all of them are equal.
    """
    size = len(matrix)
    mean = int(matrix.trace()) // max(size, 1) + 1
    bound = 2 * max(comb(size, k) * mean ** k for k in range(size + 1))
    found, candidate = [], (1 << 31) - 1
    while prod(found) <= bound:
        if _is_prime(candidate):
            found.append(candidate)
        candidate -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """The coefficients of det(x - matrix) modulo a prime below 2^31, lowest first."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for k in range(1, size - 1):  # similar row and column operations leave zeros below the subdiagonal
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        other = k + pivots[0]
        h[[k, other]] = h[[other, k]]
        h[:, [k, other]] = h[:, [other, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % prime).sum(1)) % prime
    leading = np.zeros((size + 1, size + 1), np.int64)  # row k: polynomial of the leading k x k block
    leading[0, 0] = 1
    chain = np.ones(size, np.int64)  # products of subdiagonal entries from each row to the current one
    for k in range(size):
        if k:
            chain[:k] = chain[:k] * h[k, k - 1] % prime
        leading[k + 1, 1:] = leading[k, :-1]
        weights = h[:k + 1, k] * chain[:k + 1] % prime
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[:k + 1] % prime).sum(0)) % prime
    return leading[size]


def combine(residues: dict[int, list[int]]) -> list[int]:
    """Whole numbers from their remainders by prime; each is less than half the primes' product in size."""
    values, modulus = [0] * len(next(iter(residues.values()))), 1
    for prime, found in residues.items():
        inverse = pow(modulus, -1, prime)
        values = [v + modulus * ((int(r) - v) * inverse % prime) for v, r in zip(values, found)]
        modulus *= prime
    return [v - modulus if 2 * v > modulus else v for v in values]


def _roots_above(polynomial: list[int], x: int) -> int:
    """How many roots are greater than x: the sign changes of the polynomial shifted by x."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += x * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _is_negative(polynomial: list[int], x: int) -> bool | None:
    """Whether the value at x is negative; None where it is zero."""
    value = 0
    for c in reversed(polynomial):
        value = value * x + c
    return value < 0 if value else None


def largest_roots(polynomial: list[int], count: int, trace: int) -> tuple[list[int], int]:
    """The ``count`` largest positive roots, falling, and a shift: each root lies up to 1 below its value / 2^shift.

    A multiple root is returned as often as it counts. Fewer come back if fewer are positive.
    """
    zeros = next(i for i, c in enumerate(polynomial) if c)
    degree = len(polynomial) - 1 - zeros
    shift = max(PRECISION - trace.bit_length(), 0)
    scaled = [c << shift * (degree - i) for i, c in enumerate(polynomial[zeros:])]

    def between(low: int, high: int, above_low: int, above_high: int) -> Iterator[int]:
        while above_low > above_high and above_high < count:
            if high - low == 1:
                yield from [high] * (above_low - above_high)
                return
            middle = (low + high) // 2
            if above_low - above_high == 1:  # a single root: the sign tells its side
                negative = _is_negative(scaled, middle)
                above = above_high + (negative is not None and negative != (above_high % 2 == 1))
            else:
                above = _roots_above(scaled, middle)
                yield from between(middle, high, above, above_high)
                above_high = above
                high = middle
                continue
            low, high = (middle, high) if above > above_high else (low, middle)

    return list(between(0, (trace << shift) + 1, degree, 0))[:count], shift


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solutions x of matrix x = right in fixed point, by elimination with row exchanges."""
    size = len(matrix)
    rows = np.concatenate([matrix, right], 1)
    for k in range(size):
        pivot = k + max(range(size - k), key=lambda i: abs(rows[k + i, k]))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1  # less than the rounding of the entries
        factors = (rows[k + 1:, k] << PRECISION) // rows[k, k]
        rows[k + 1:, k:] -= factors[:, None] * rows[k, k:] >> PRECISION
    found = np.zeros_like(right)
    for k in reversed(range(size)):
        found[k] = ((rows[k, size:] << PRECISION) - (rows[k, k + 1:size, None] * found[k + 1:]).sum(0)) // rows[k, k]
    return found


def _orthonormal(columns: np.ndarray) -> np.ndarray:
    """Gram-Schmidt in fixed point."""
    done: list[np.ndarray] = []
    for column in columns.T:
        for _ in range(2):  # once more for what rounding left
            excess = max(max(abs(v) for v in column).bit_length() - PRECISION, 0)
            column = (column >> excess) if excess else column
            for unit in done:
                column = column - ((column * unit).sum() * unit >> 2 * PRECISION)
            column = (column << PRECISION) // max(isqrt((column * column).sum()), 1)
        done.append(column)
    return np.stack(done, 1)


def unit_eigenvectors(matrix: np.ndarray, roots: list[int], shift: int) -> np.ndarray:
    """One column of doubles for each root, at right angles to each other, by inverse iteration next to the root.

    Roots that agree to most of their bits are solved for together.
    """
    size, vectors = len(matrix), []
    trace = int(matrix.trace())
    scale = max(trace.bit_length(), 1)
    start = 0
    while start < len(roots):
        end = start + 1
        while end < len(roots) and roots[end - 1] - roots[end] < 1 << PRECISION // 4:
            end += 1
        # Half a unit above the root: near it, and never on it.
        near = matrix * (1 << shift + 1) - np.diag([2 * roots[start] + 1] * size).astype(object)
        near = near * (1 << PRECISION) >> scale + shift + 1
        chance = np.random.default_rng(start)
        found = chance.integers(-2**62, 2**62, (size, end - start)).astype(object) << PRECISION - 62
        for _ in range(2):
            found = _orthonormal(_solve(near, found))
        vectors.append((found / (1 << PRECISION)).astype(float))
        start = end
    return np.concatenate(vectors, 1) if vectors else np.zeros((size, 0))
