"""Select statistically improbable features: byte windows unlikely to appear in another text by chance (Roussev 2010).

Each window gets an entropy score, and scores that are rarer in the corpus rank better. Each span of consecutive windows
votes for its best-ranked window, and windows with enough votes become features. Selection depends only on nearby bytes,
so a passage has the same features regardless of its position. All computations use integer arithmetic.
"""

from collections.abc import Iterator

import numpy as np

# Scores range from 0 (a single repeated byte) to this value (all bytes in the window are distinct).
MAX_SCORE = 1_000

# Sentinel score for positions where the window does not fit within a single text.
NO_WINDOW_SCORE = MAX_SCORE + 1

# Process positions in chunks that fit in the CPU cache and bound memory usage regardless of text length.
_CHUNK_SIZE = 2**16
_POSITION_BITS = 20
_FIXED_POINT_SCALE = 2**12


def compute_score_histogram(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Count windows by score. Texts are delimited by ``offsets`` and must be at least ``width`` bytes long."""
    counts = np.zeros(NO_WINDOW_SCORE + 1, np.int64)
    for first in range(0, len(data), _CHUNK_SIZE):
        counts += np.bincount(
            scores(data, offsets, width, first, first + _CHUNK_SIZE),
            minlength=len(counts),
        )
    return counts[:NO_WINDOW_SCORE]


def scores(
    data: np.ndarray, offsets: np.ndarray, width: int, first: int, end: int
) -> np.ndarray:
    """Return the entropy scores of windows starting in ``[first, end)``. Either bound may be outside ``data``."""
    result = np.full(end - first, NO_WINDOW_SCORE, np.int32)
    start = max(first, 0)
    if len(chunk := data[start : end + width - 1]) >= width:
        result[start - first : start - first + len(chunk) - width + 1] = (
            _entropy_scores(chunk, width)
        )
    text_ends = offsets[
        np.searchsorted(offsets, first) : np.searchsorted(offsets, end + width)
    ]
    cross_boundary = (text_ends[:, None] - first - np.arange(1, width)).ravel()
    result[cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(result))]] = (
        NO_WINDOW_SCORE
    )
    return result


def select(
    data: np.ndarray, offsets: np.ndarray, width: int, ranks: np.ndarray, min_votes: int
) -> Iterator[np.ndarray]:
    """Yield feature positions in ascending order, one chunk at a time.

    A span covers ``width`` positions, so it never contains windows from two texts. Each span votes for its window with
    the lowest rank, breaking ties by earliest position.
    """
    rank_keys = np.append(ranks, NO_WINDOW_SCORE).astype(np.int32) << _POSITION_BITS
    for first in range(0, len(data), _CHUNK_SIZE):
        start = first - width + 1
        end = min(first + _CHUNK_SIZE, len(data))
        best = rank_keys[scores(data, offsets, width, start, end + width - 1)]
        best |= np.arange(len(best), dtype=np.int32)
        span = 1
        while step := min(span, width - span):
            best = np.minimum(best[:-step], best[step:])
            span = span + step
        run_starts = np.flatnonzero(np.append(True, best[1:] != best[:-1]))
        rank, position = np.divmod(
            best[run_starts[np.diff(run_starts, append=len(best)) >= min_votes]],
            2**_POSITION_BITS,
        )
        position = position.astype(np.int64) + start
        yield position[
            (rank < NO_WINDOW_SCORE) & (position >= first) & (position < end)
        ]


def _entropy_scores(data: np.ndarray, width: int) -> np.ndarray:
    """Compute each window's entropy score from a rolling sum of ``k log k`` over its byte counts."""
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, width):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_equal
        matches_after[:-distance] += is_equal
    counts = np.arange(1, width + 1)
    terms = np.rint(_FIXED_POINT_SCALE * counts * np.log2(counts)).astype(np.int64)
    increments = np.diff(terms, prepend=0)
    deltas = increments.take(matches_before)
    deltas[width:] -= increments.take(matches_after[:-width])
    return (terms[-1] - np.cumsum(deltas)[width - 1 :]) * MAX_SCORE // terms[-1]
