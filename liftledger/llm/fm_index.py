"""A bidirectional FM-index over word ids (Lam et al. 2009) with vectorised phrase extension.

The forward index has one row per text position, sorted by suffix; its Burrows-Wheeler transform (BWT) holds the word
preceding each suffix. The backward index is the same structure over the reversed text. A phrase corresponds to an
interval of rows in each index, and the interval's size is the phrase's count. The BWT words within an interval give
all possible extensions of the phrase in that direction.

Suffixes are sorted by their first ``depth`` words only. This keeps intervals exact for phrases up to that length
(Culpepper, Petri and Puglisi 2012) and avoids slowing down construction on highly repetitive text.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from liftledger.llm.batches import lengths_to_indices

# The id that separates the segments of a text. It never appears in a phrase.
SEPARATOR = 0

_ROW_BITS = 32


class Phrases(NamedTuple):
    """A batch of equal-length phrases, each with a row of ``words``, its interval start in each index, and a count."""

    words: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    counts: np.ndarray

    def where(self, wanted: np.ndarray) -> "Phrases":
        return Phrases(*(field[wanted] for field in self))


@dataclass(frozen=True)
class FMIndex:
    """An FM-index stored as the first word of each row and the last-to-first (LF) mapping for each direction."""

    first_words: np.ndarray
    forward_steps: np.ndarray
    backward_steps: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray, depth: int) -> "FMIndex":
        """Build an index for phrases of up to ``depth`` words from an array of ids that ends with ``SEPARATOR``."""
        frequencies = np.bincount(text)
        first_words = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), frequencies
        )
        return cls(
            first_words,
            _build_lf_mapping(text, depth),
            _build_lf_mapping(text[::-1], depth),
        )

    def __len__(self) -> int:
        return len(self.first_words)

    def single_words(self) -> Phrases:
        """Return every distinct word in the text as a one-word phrase."""
        starts = np.flatnonzero(np.diff(self.first_words, prepend=SEPARATOR))
        return Phrases(
            self.first_words[starts, None],
            starts,
            starts,
            np.diff(starts, append=len(self)),
        )

    def left_extensions(self, phrases: Phrases) -> Phrases:
        """Return every phrase in the text formed by prepending one word to one of ``phrases``."""
        parents, rows, offsets, counts = self._branches(
            self.forward_steps, phrases.forward, phrases.counts
        )
        words = np.column_stack([self.first_words[rows], phrases.words[parents]])
        return Phrases(words, rows, phrases.backward[parents] + offsets, counts)

    def right_extensions(self, phrases: Phrases) -> Phrases:
        """Return every phrase in the text formed by appending one word to one of ``phrases``."""
        parents, rows, offsets, counts = self._branches(
            self.backward_steps, phrases.backward, phrases.counts
        )
        words = np.column_stack([phrases.words[parents], self.first_words[rows]])
        return Phrases(words, phrases.forward[parents] + offsets, rows, counts)

    def _branches(
        self, lf_mapping: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split each interval by BWT word; rows that share a word map to one child interval.

        Returns each child's parent, start row, offset within the parent's interval in the opposite index, and size.
        """
        parents, offsets = lengths_to_indices(sizes)
        rows = (
            np.sort(parents << _ROW_BITS | lf_mapping[starts[parents] + offsets])
            & 2**_ROW_BITS - 1
        )
        words = self.first_words[rows]
        run_starts = np.flatnonzero((offsets == 0) | (words != np.roll(words, 1)))
        counts = np.diff(run_starts, append=len(rows))
        is_word = words[run_starts] != SEPARATOR
        run_starts = run_starts[is_word]
        return (
            parents[run_starts],
            rows[run_starts],
            offsets[run_starts],
            counts[is_word],
        )


def _build_lf_mapping(text: np.ndarray, depth: int) -> np.ndarray:
    """Map each row to the number of rows starting with a word smaller than its BWT word, plus that word's rank."""
    suffix_array = np.arange(len(text))
    # LSD radix sort, packing as many words into each digit as fit in an int64 alongside the row number.
    word_bits = max(int(text.max()).bit_length(), 1)
    row_bits = len(text).bit_length()
    words_per_digit = (63 - row_bits) // word_bits
    for start in reversed(range(0, depth, words_per_digit)):
        digits = np.zeros(len(text), np.int64)
        for offset in range(start, min(start + words_per_digit, depth)):
            digits = digits << word_bits | np.roll(text, -offset)
        suffix_array = suffix_array[_stable_argsort(digits[suffix_array], row_bits)]
    lf_mapping = np.empty(len(text), np.int32)
    lf_mapping[_stable_argsort(text[suffix_array - 1].astype(np.int64), row_bits)] = (
        np.arange(len(text))
    )
    return lf_mapping


def _stable_argsort(keys: np.ndarray, row_bits: int) -> np.ndarray:
    """Return the same indices as a stable ``argsort``, several times faster, by packing row numbers into the keys."""
    return np.sort(keys << row_bits | np.arange(len(keys))) & 2**row_bits - 1
