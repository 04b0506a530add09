"""Suffix array construction for a single shard, using bucket-pointer refinement.

Suffixes are first bucketed by their leading q-gram, and each holds a pointer to its bucket. Suffixes in a bucket share
a prefix of known length, so the bucket is refined by sorting on the pointers of the suffixes that follow that prefix.
Pointers are updated in place, so each refinement reuses the results of all earlier ones
(Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction", 2007).
"""

import numpy as np

GRAM_BYTES = 8

# Buckets are fully refined in blocks of about this many suffixes, so that each block fits in the CPU cache.
_SUFFIXES_PER_BLOCK = 2**14


def build_suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Return all suffix offsets, sorted by at least their first ``depth`` bytes. The text is treated as zero-padded."""
    size, grams = len(text), _ngram_sort_keys(text)
    suffix_array = np.argsort(grams)
    is_bucket_start = _differs_from_previous(grams[suffix_array])

    # Per suffix: the first slot of its bucket, and the known common prefix length of the suffixes in that bucket.
    pointers = np.full(size + 1, -1)
    prefix_lengths = np.full(size + 1, GRAM_BYTES)
    pointers[suffix_array] = np.maximum.accumulate(np.arange(size) * is_bucket_start)
    prefix_lengths[size] = depth

    tied_slots = np.flatnonzero(~_is_singleton_bucket(is_bucket_start))
    block_starts = np.searchsorted(
        tied_slots,
        pointers[suffix_array[tied_slots[_SUFFIXES_PER_BLOCK::_SUFFIXES_PER_BLOCK]]],
    )
    for slots in np.split(tied_slots, block_starts):
        while len(slots):
            suffixes = suffix_array[slots]
            offsets = prefix_lengths[suffixes]
            successors = np.minimum(suffixes + offsets, size)
            keys = pointers[suffixes] * (size + 1) + pointers[successors]
            new_lengths = offsets + prefix_lengths[successors]

            order = np.argsort(keys)
            suffixes = suffixes[order]
            new_lengths = new_lengths[order]
            is_bucket_start = _differs_from_previous(keys[order])
            suffix_array[slots] = suffixes
            pointers[suffixes] = np.maximum.accumulate(slots * is_bucket_start)
            prefix_lengths[suffixes] = np.minimum(new_lengths, depth)
            slots = slots[
                ~_is_singleton_bucket(is_bucket_start) & (new_lengths < depth)
            ]
    return suffix_array


def find_repeated_windows(
    text: bytes, is_window: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the ``is_window`` positions whose next ``length`` bytes also occur at another such position."""
    suffix_array = build_suffix_array(text, length)
    windows = suffix_array[is_window[suffix_array]]

    # Equal windows are adjacent in the suffix array. Unequal neighbours usually differ at the end, so compare backwards.
    grams = _ngram_sort_keys(text) >> 8 * max(GRAM_BYTES - length, 0)
    left = windows[:-1]
    right = windows[1:]
    for offset in (*range(length - GRAM_BYTES, 0, -GRAM_BYTES), 0):
        is_equal = grams[left + offset] == grams[right + offset]
        left, right = left[is_equal], right[is_equal]

    is_repeated = np.zeros(len(text), bool)
    is_repeated[left] = is_repeated[right] = True
    return is_repeated


def _ngram_sort_keys(text: bytes) -> np.ndarray:
    """Encode the ``GRAM_BYTES`` bytes at each position as an integer that preserves lexicographic order."""
    return np.ndarray(len(text), ">u8", text + bytes(GRAM_BYTES), strides=1).astype(
        np.uint64
    )


def _differs_from_previous(keys: np.ndarray) -> np.ndarray:
    differs = np.ones(len(keys), bool)
    differs[1:] = keys[1:] != keys[:-1]
    return differs


def _is_singleton_bucket(is_bucket_start: np.ndarray) -> np.ndarray:
    return is_bucket_start & np.append(is_bucket_start[1:], True)
