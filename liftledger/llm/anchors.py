"""Content-based partitioning of text windows, which co-locates equal windows without shuffling each one separately.

A window's anchor (its minimizer) is the smallest hash among its q-grams. Equal windows share an anchor, as do most
consecutive windows, so these are shuffled together as one run (Roberts et al., "Reducing storage requirements for
biological sequence comparison", 2004). Hash collisions between q-grams only cause extra work.
"""

from functools import cache
from typing import NamedTuple

import numpy as np

from liftledger.llm.batches import lengths_to_indices

# Texts are hashed in blocks of this many windows so that each block fits in the CPU cache.
BLOCK_WINDOWS = 2**14

# Base of the polynomial hash modulo 2^64: an odd number with well-mixed bits.
_HASH_BASE = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. A run can hold duplicate windows only if its q-gram ``recurs``."""

    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(text: bytes, window_size: int, gram_size: int) -> AnchorRuns:
    """Group all windows of ``window_size`` bytes into runs by anchor. The text must contain at least one window.

    Only periodic text produces runs of more than ``window_size`` windows. These are split into chunks of that length,
    so that most chunks are identical and can be combined.
    """
    data = np.frombuffer(text, np.uint8)
    block_runs = [
        _find_block_runs(
            data[first : first + BLOCK_WINDOWS + window_size - 1],
            first,
            window_size,
            gram_size,
        )
        for first in range(0, len(data) - window_size + 1, BLOCK_WINDOWS)
    ]
    runs = AnchorRuns(*map(np.concatenate, zip(*block_runs, strict=True)))
    if not runs.recurs.any():
        return runs
    run_idx, chunk_idx = lengths_to_indices((runs.n_windows - 1) // window_size + 1)
    start, n_windows, anchor, recurs = (values[run_idx] for values in runs)
    return AnchorRuns(
        start + chunk_idx * window_size,
        np.minimum(n_windows - chunk_idx * window_size, window_size),
        anchor,
        recurs,
    )


def _find_block_runs(
    data: np.ndarray, first: int, window_size: int, gram_size: int
) -> AnchorRuns:
    powers, inverse_powers, positions = _rolling_hash_tables(
        BLOCK_WINDOWS + window_size
    )
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    hashes = prefix_sums[gram_size:] - prefix_sums[:-gram_size]
    hashes *= inverse_powers[: len(hashes)]

    # Pack each hash's position into its low bits so the sliding minimum also locates the leftmost smallest hash.
    position_mask = np.uint64(2 ** len(positions).bit_length() - 1)
    minima = hashes & ~position_mask | positions[: len(hashes)]
    span = 1
    grams_per_window = window_size - gram_size + 1
    while step := min(span, grams_per_window - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step

    minima_bounds = _run_boundaries(minima)
    anchors = hashes[minima[minima_bounds[:-1]] & position_mask]
    anchor_bounds = _run_boundaries(anchors)
    offsets = minima_bounds[anchor_bounds]
    return AnchorRuns(
        first + offsets[:-1],
        np.diff(offsets),
        anchors[anchor_bounds[:-1]].view(np.int64),
        np.diff(anchor_bounds) > 1,
    )


def _run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


@cache
def _rolling_hash_tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash base's powers (1, 2, 3, ...), its inverse powers (0, -1, -2, ...) and positions 0, 1, 2, ..."""
    powers, inverse_powers = (
        np.cumprod(np.full(size, pow(_HASH_BASE, sign, 2**64), np.uint64))
        for sign in (1, -1)
    )
    return (
        powers,
        inverse_powers * np.uint64(_HASH_BASE),
        np.arange(size, dtype=np.uint64),
    )
