"""Exact integer matrix multiplication at float32 speed, using a residue number system.

The matrices are multiplied modulo several primes, small enough that every sum fits in the 24 bits that float32
represents exactly. The signed products are then reconstructed with the Chinese remainder theorem, using Garner's
mixed-radix algorithm.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# The largest primes below 256. Their product exceeds 2 ** 64.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)

LARGEST_PRODUCT = 2**62

_PANEL = 256
"""Columns per block. A sum of this many residue products, each at most 125 squared, stays below 2 ** 22."""


@dataclass(frozen=True)
class Residues:
    """Integer vectors stored as one float32 matrix of zero-centred residues per prime."""

    primes: Sequence[int]
    planes: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, primes: Sequence[int]) -> "Residues":
        return cls(
            primes,
            np.stack(
                [
                    _centred_mod((vectors % prime).astype(np.float32), prime)
                    for prime in primes
                ]
            ),
        )

    def __getitem__(self, rows: slice | np.ndarray) -> "Residues":
        return Residues(self.primes, self.planes[:, rows])

    def inner_products(self, other: "Residues") -> np.ndarray:
        """Return the pairwise int64 inner products of these vectors and those in `other`."""
        digits = []
        for prime, left, right in zip(
            self.primes, self.planes, other.planes, strict=True
        ):
            digit = _centred_mod(left[:, :_PANEL] @ right[:, :_PANEL].T, prime)
            for start in range(_PANEL, left.shape[1], _PANEL):
                digit = _centred_mod(
                    digit
                    + left[:, start : start + _PANEL]
                    @ right[:, start : start + _PANEL].T,
                    prime,
                )
            for radix, prev_digit in zip(self.primes, digits, strict=False):
                digit -= prev_digit
                digit *= pow(radix, -1, prime)
                digit = _centred_mod(digit, prime)
            digits.append(digit)

        # The mixed-radix digits are signed, so the result needs no sign correction.
        products = digits[-1].astype(np.int64)
        for i in reversed(range(len(digits) - 1)):
            products *= self.primes[i]
            products += digits[i].astype(np.int8)
        return products


def select_primes(left: np.ndarray, right: np.ndarray) -> Sequence[int]:
    """Return enough primes to uniquely represent any inner product within the Cauchy-Schwarz bound."""
    bound = math.prod(
        math.sqrt(np.square(matrix, dtype=float).sum(axis=1).max(initial=0))
        for matrix in (left, right)
    )
    if bound >= LARGEST_PRODUCT:
        raise OverflowError(
            "The vectors are too long for their products to fit 64 bits. Choose a smaller scale."
        )
    min_modulus = 2 * math.ceil(bound * (1 + 1e-9)) + 1
    return next(
        PRIMES[:count]
        for count in range(1, len(PRIMES) + 1)
        if math.prod(PRIMES[:count]) >= min_modulus
    )


def _centred_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce integer values below 2 ** 23 to zero-centred residues, in place.

    Because `prime` is odd, floating-point error cannot push a quotient across a .5 rounding boundary.
    """
    multiples = values / np.float32(prime)
    np.rint(multiples, out=multiples)
    multiples *= prime
    values -= multiples
    return values
