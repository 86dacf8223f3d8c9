"""Exact pattern matching using number-theoretic transforms (NTT).

A pattern matches its window at an offset if and only if the sum of squared differences is zero.
That sum is computed for all offsets at once as two sums of squares minus twice a convolution. The
convolution is computed modulo primes to avoid rounding error, using enough primes for their product
to exceed the largest possible sum.
"""

from functools import lru_cache

import numpy as np

# Primes of the form k * 2**26 + 1, each with a generator of its multiplicative group.
_PRIMES = {2281701377: 3, 2013265921: 31, 1811939329: 13}
MAX_WINDOW_LENGTH = 1 << 26


def find_occurrences(patterns: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a mask, by offset and column, of where each column of `windows` matches its pattern.

    Values must be between 0 and 2**31, and the number of rows in `windows` must be a power of two.
    """
    if len(windows) > MAX_WINDOW_LENGTH:
        raise ValueError(f"a window can't have more than {MAX_WINDOW_LENGTH} values")
    max_values = np.maximum(patterns.max(axis=0), windows.max(axis=0)).astype(float)
    # Use twice the largest possible sum to allow for floating-point error in this bound.
    bound = 2 * len(patterns) * max_values**2
    matches = np.ones((len(windows) - len(patterns) + 1, windows.shape[1]), bool)
    unverified = np.arange(windows.shape[1])
    modulus = 1.0
    for prime in _PRIMES:
        matches[:, unverified] &= (
            _sum_squared_differences(
                patterns[:, unverified], windows[:, unverified], prime
            )
            == 0
        )
        modulus *= prime
        unverified = np.flatnonzero((bound >= modulus) & matches.any(axis=0))
        if not len(unverified):
            break
    return matches


def _sum_squared_differences(
    patterns: np.ndarray, windows: np.ndarray, prime: int
) -> np.ndarray:
    """Return the sum of squared differences modulo `prime` for each offset and column."""
    size = len(patterns)
    windows = windows.astype(np.uint64, order="C")
    kernel = np.zeros_like(windows)
    kernel[:size] = patterns[::-1]
    pattern_squares = _reduce_mod(kernel[:size] ** 2, prime).sum(axis=0)
    prefix_sums = _reduce_mod(windows**2, prime).cumsum(axis=0)
    window_squares = prefix_sums[size - 1 :].copy()
    window_squares[1:] -= prefix_sums[:-size]
    spectrum = _reduce_mod(
        _forward_ntt(kernel, prime) * _forward_ntt(windows, prime), prime
    )
    dot_products = _inverse_ntt(spectrum, prime)[size - 1 :]
    return _reduce_mod(
        pattern_squares + window_squares + 2 * (prime - dot_products), prime
    )


def _forward_ntt(values: np.ndarray, prime: int) -> np.ndarray:
    """Return the NTT of each column, in bit-reversed order."""
    values, half = _reduce_mod(values, prime), len(values) // 2
    while half:
        low, high = _butterfly_halves(values, half)
        twiddled = _reduce_mod((low + prime - high) * _twiddles(prime, half, 1), prime)
        low[...], high[...] = _folded(low + high, prime), twiddled
        half //= 2
    return values


def _inverse_ntt(values: np.ndarray, prime: int) -> np.ndarray:
    """Compute the inverse of `_forward_ntt`."""
    half = 1
    while half < len(values):
        low, high = _butterfly_halves(values, half)
        twiddled = _reduce_mod(high * _twiddles(prime, half, -1), prime)
        low[...], high[...] = _folded(low + twiddled, prime), _folded(
            low + prime - twiddled, prime
        )
        half *= 2
    return _reduce_mod(values * pow(len(values), -1, prime), prime)


def _butterfly_halves(values: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Return views of the low and high inputs of all butterflies with a stride of `half` rows."""
    paired = values.reshape(-1, 2, half, values.shape[1])
    return paired[:, 0], paired[:, 1]


@lru_cache(maxsize=128)
def _twiddles(prime: int, half: int, direction: int) -> np.ndarray:
    """Return the first `half` powers of a root of unity of order `2 * half`, or of its inverse."""
    root = pow(_PRIMES[prime], direction * (prime - 1) // (2 * half), prime)
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.append(
            powers, _reduce_mod(powers * pow(root, len(powers), prime), prime)
        )
    return powers[:, None]


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    # In NumPy, floor division by a constant is several times faster than the modulo operator.
    return values - values // prime * prime


def _folded(values: np.ndarray, prime: int) -> np.ndarray:
    """Like `_reduce_mod`, for values below `2 * prime`. Relies on unsigned integer wraparound."""
    return np.minimum(values, values - prime)
