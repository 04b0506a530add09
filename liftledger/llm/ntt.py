"""Exact pattern matching by convolution, using number-theoretic transforms (Clifford and Clifford 2007).

A block matches a window at an offset if their sum of squared differences there is zero. That sum expands into two
sums of squares and one cross-correlation, which the transform computes for all offsets at once. The sum is evaluated
modulo primes whose product exceeds its maximum value, so it is zero if and only if all its residues are zero.

Every array holds one block or window per column, and all columns are transformed together.
"""

from functools import lru_cache

import numpy as np

# (prime, primitive root) pairs. Each prime is below 2**32 and supports transforms of up to 2**27 points.
_PRIMES = ((3_489_660_929, 3), (3_221_225_473, 5), (2_281_701_377, 3))
MAX_POINTS = 2**27


def occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a mask of where each block matches its window, with one row per valid offset and one column per block.

    Values must be integers from 0 to 2**31. The window length must be a power of two.
    """
    if len(windows) > MAX_POINTS or len(windows).bit_count() != 1:
        raise ValueError(
            f"A window must have a power of two of values, and at most {MAX_POINTS:,}"
        )
    blocks = blocks.astype(np.uint64)
    windows = windows.astype(np.uint64)
    upper_bound = (
        len(blocks) * int(max(blocks.max(initial=0), windows.max(initial=0))) ** 2
    )
    matches = np.ones((len(windows) - len(blocks) + 1, blocks.shape[1]), bool)
    for prime, root in _PRIMES:
        candidates = np.flatnonzero(matches.any(axis=0))
        if not (upper_bound and len(candidates)):
            break
        residues = _squared_differences(
            blocks.take(candidates, axis=1),
            windows.take(candidates, axis=1),
            prime,
            root,
        )
        matches[:, candidates] &= residues == 0
        upper_bound //= prime
    return matches


def _squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int, root: int
) -> np.ndarray:
    length = len(blocks)
    reversed_blocks = np.zeros_like(windows)
    reversed_blocks[:length] = blocks[::-1]
    spectrum = (
        _forward_ntt(reversed_blocks, prime, root)
        * _forward_ntt(windows.copy(), prime, root)
        % prime
    )
    correlation = _inverse_ntt(spectrum, prime, root)[length - 1 :]
    prefix_squares = np.zeros((len(windows) + 1, windows.shape[1]), np.uint64)
    np.cumsum(windows * windows % prime, axis=0, out=prefix_squares[1:])
    sum_of_squares = (
        (blocks * blocks % prime).sum(axis=0)
        + prefix_squares[length:]
        - prefix_squares[:-length]
    )
    return (sum_of_squares + 2 * (prime - correlation)) % prime


def _forward_ntt(values: np.ndarray, prime: int, root: int) -> np.ndarray:
    """Compute the NTT in place, leaving the output in the bit-reversed order that ``_inverse_ntt`` expects."""
    for level in reversed(range(len(values).bit_length() - 1)):
        low, high = _butterfly_halves(values, level)
        difference = _reduce_mod_prime(low + prime - high, prime)
        low[:] = _reduce_mod_prime(low + high, prime)
        high[:] = (
            difference * _twiddle_factors(level, prime, root) % prime
            if level
            else difference
        )
    return values


def _inverse_ntt(values: np.ndarray, prime: int, root: int) -> np.ndarray:
    for level in range(len(values).bit_length() - 1):
        low, high = _butterfly_halves(values, level)
        twiddled = high * _twiddle_factors(level, prime, pow(root, -1, prime)) % prime
        high[:] = _reduce_mod_prime(low + prime - twiddled, prime)
        low[:] = _reduce_mod_prime(low + twiddled, prime)
    return values * pow(len(values), -1, prime) % prime


def _butterfly_halves(values: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    paired = values.reshape(-1, 2, 2**level, values.shape[1])
    return paired[:, 0], paired[:, 1]


def _reduce_mod_prime(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce values below ``2 * prime`` modulo ``prime``. Relies on unsigned wraparound for values below ``prime``."""
    return np.minimum(values, values - prime)


@lru_cache(maxsize=128)
def _twiddle_factors(level: int, prime: int, root: int) -> np.ndarray:
    """Return the first ``2 ** level`` powers of a root of unity of order ``2 ** (level + 1)``, as a column vector."""
    powers = np.ones(1, np.uint64)
    root_of_unity = pow(root, (prime - 1) >> (level + 1), prime)
    for _ in range(level):
        powers = np.concatenate(
            [powers, powers * pow(root_of_unity, len(powers), prime) % prime]
        )
    return powers[:, None]
