"""Hashed maximum-entropy next-symbol model with a class-factored softmax, computed on sparse NumPy batches.

Top-level symbols form a grid of ``width`` classes with ``width`` members each. The model predicts the class and then
the member, which costs two small softmaxes instead of one large one. Each context feature hashes to one weight row for
the classes and, combined with the class, to another for the members (Mikolov et al., "Strategies for Training Large
Scale Neural Network Language Models", 2011). A symbol can be split recursively into a row of child symbols, at the
cost of one extra softmax per level.

Tokens are passed as integer codes. A token's symbol is its code modulo the number of symbols. The full code
distinguishes tokens that share a symbol when they are used as context.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from liftledger.llm.batches import (
    lengths_to_offsets,
    flatten_binary,
    lengths_to_indices,
)

# Each template lists lookback distances: a bigram, a trigram, and skip-bigrams with gaps of one and two tokens.
# Templates apply to both token codes and top-level symbols; the latter generalize to rare and unseen tokens.
FEATURE_TEMPLATES = ((1,), (1, 2), (2,), (3,))

N_CODES = 2**32
CODE_TYPE = np.dtype("<u4")
MAX_CONTEXT_LENGTH = max(map(max, FEATURE_TEMPLATES))

_N_FEATURES = 2 * len(FEATURE_TEMPLATES)

# Features are hashed per batch. Softmaxes are computed in smaller blocks that fit in the CPU cache.
_SYMBOLS_PER_BATCH = 2**13
_SYMBOLS_PER_BLOCK = 2**10
_ROW_ALIGNMENT_BYTES = 128

# Quantization step for trained weights. The softmax is memory-bound, and 16-bit weights halve its memory traffic.
_WEIGHT_UNIT = 2.0**-11

# Counts are accumulated in row order, because sorting is much cheaper than a cache miss on every update.
_SYMBOLS_PER_SORT = 2**17 + 2**16
_EVENTS_PER_BLOCK = 2**14

# Each softmax adds this many evenly spaced samples to the expected counts, instead of one probability per outcome.
_DRAWS = 2
_SEED_BITS = 24

# An odd multiplier with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Softmax(NamedTuple):
    """One prediction step for a batch: token indices, weight rows per feature, prior rows and true outcomes."""

    places: slice | np.ndarray
    rows: list[np.ndarray]
    share_rows: np.ndarray
    outcomes: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """Maximum-entropy model. With all-zero ``weights``, symbol probabilities are proportional to ``masses``.

    The row count of ``weights`` is a power of two. Each row of ``masses`` after the top-level grid holds the children
    of the corresponding symbol in ``parents``.
    """

    masses: np.ndarray
    weights: np.ndarray
    parents: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @classmethod
    def untrained(
        cls, masses: np.ndarray, hash_bits: int, parents: np.ndarray
    ) -> "MaxEnt":
        """Create a model that ignores context. ``masses`` has one row per class, then one per split symbol."""
        return cls(
            masses, np.zeros((2**hash_bits, masses.shape[1]), np.float32), parents
        )

    @property
    def width(self) -> int:
        return self.masses.shape[1]

    def log10_probabilities(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each symbol's log10 probability given its context, for concatenated texts of the given lengths."""
        return self.log10_after(histories_of(codes, lengths))

    def log10_after(self, histories: np.ndarray) -> np.ndarray:
        """Return log10 probabilities for tokens in any order, each given as a column of ``histories_of``."""
        probs = np.ones(histories.shape[1])
        for step in self._softmaxes(histories):
            step_probs = np.empty(len(step.outcomes))
            for block, scores, totals in self._scores(step):
                step_probs[block] = (
                    scores.take(
                        np.arange(0, scores.size, self.width) + step.outcomes[block]
                    )
                    / totals
                )
            probs[step.places] *= step_probs
        return np.log10(probs)

    def add_counts(
        self,
        codes: np.ndarray,
        lengths: np.ndarray,
        observed: np.ndarray,
        expected: np.ndarray,
    ) -> None:
        """Accumulate, in place, the observed and model-sampled counts of each weight's feature-outcome pair.

        Their difference is a sparse, unbiased estimate of the log-likelihood gradient.
        """
        self.add_counts_after(
            histories_of(codes, lengths), seeds_of(codes, lengths), observed, expected
        )

    def add_counts_after(
        self,
        histories: np.ndarray,
        seeds: np.ndarray,
        observed: np.ndarray,
        expected: np.ndarray,
    ) -> None:
        """Accumulate counts for tokens in any order, given their ``histories_of`` columns and ``seeds_of`` values."""
        offsets = seeds.astype(np.float32) / 2**_SEED_BITS
        bits = (self.width - 1).bit_length()
        accumulators = [(expected.reshape(-1), 1 / _DRAWS)] * _DRAWS + [
            (observed.reshape(-1), 1.0)
        ]
        for start in range(0, len(offsets), _SYMBOLS_PER_SORT):
            chunk = slice(start, start + _SYMBOLS_PER_SORT)
            events = np.concatenate(
                list(self._events(histories[:, chunk], offsets[chunk], bits))
            )
            events.sort()
            for block in np.array_split(events, len(events) // _EVENTS_PER_BLOCK + 1):
                row_starts = (block >> bits * len(accumulators)) * self.width
                for slot, (counts, increment) in enumerate(accumulators):
                    np.add.at(
                        counts,
                        (row_starts + (block >> bits * slot & 2**bits - 1)).astype(
                            np.intp
                        ),
                        increment,
                    )

    def updated(
        self, observed: np.ndarray, expected: np.ndarray, penalty: float
    ) -> "MaxEnt":
        """Return a copy of the model with its weights updated by ``apply_gradient_step``."""
        return replace(
            self, weights=apply_gradient_step(self.weights, observed, expected, penalty)
        )

    @cached_property
    def _in_units(self) -> np.ndarray:
        """The weights in units of ``_WEIGHT_UNIT``, cache-line aligned and stored as int16 when that is lossless."""
        units = self.weights / _WEIGHT_UNIT
        if _N_FEATURES * np.abs(units).max() < 2**15 and np.array_equal(
            units, quantized := units.astype(np.int16)
        ):
            units = quantized
        buffer = np.empty(units.nbytes + _ROW_ALIGNMENT_BYTES, np.uint8)
        aligned = buffer[-buffer.ctypes.data % _ROW_ALIGNMENT_BYTES :][
            : units.nbytes
        ].view(units.dtype)
        aligned[:] = units.ravel()
        return aligned.reshape(units.shape)

    @cached_property
    def _shares(self) -> np.ndarray:
        """Prior probabilities: ``masses`` normalized by the total mass, with a final row for the classes."""
        class_masses = self.masses[: self.width].sum(axis=1)
        return (np.vstack([self.masses, class_masses]) / class_masses.sum()).astype(
            np.float32
        )

    @cached_property
    def _tops(self) -> np.ndarray:
        """The top-level ancestor of each symbol. Top-level symbols map to themselves."""
        ancestors = np.arange(self.masses.size)
        while (is_child := ancestors >= self.width**2).any():
            ancestors[is_child] = self.parents[
                ancestors[is_child] // self.width - self.width
            ]
        return ancestors

    def _softmaxes(self, histories: np.ndarray) -> Iterator[_Softmax]:
        for start in range(0, histories.shape[1], _SYMBOLS_PER_BATCH):
            batch = slice(start, start + _SYMBOLS_PER_BATCH)
            codes = histories[:, batch]
            symbols = codes - codes // self.masses.size * self.masses.size
            top_symbols = np.where(codes == N_CODES, N_CODES, self._tops.take(symbols))
            contexts = [
                mix_hash(
                    np.uint64(2 * feature),
                    *[history[distance].view(np.uint64) for distance in distances],
                )
                for feature, (history, distances) in enumerate(
                    product((top_symbols, codes), FEATURE_TEMPLATES), 1
                )
            ]
            classes = top_symbols[0] // self.width
            yield _Softmax(
                batch,
                self._rows_of(contexts),
                np.full_like(classes, len(self.masses)),
                classes,
            )

            pending = np.arange(start, start + len(classes))
            nodes = symbols[0]
            while len(pending):
                rows = nodes // self.width
                row_hashes = [
                    mix_hash(context, rows.view(np.uint64)) for context in contexts
                ]
                yield _Softmax(
                    pending, self._rows_of(row_hashes), rows, nodes - rows * self.width
                )
                child_indices = np.flatnonzero(rows >= self.width)
                pending = pending[child_indices]
                nodes = self.parents[rows[child_indices] - self.width]
                contexts = [context[child_indices] for context in contexts]

    def _events(
        self, histories: np.ndarray, offsets: np.ndarray, bits: int
    ) -> Iterator[np.ndarray]:
        """Yield one packed integer per softmax feature: its row, then the true and sampled outcomes, ``bits`` each."""
        outcome_bits = bits * (1 + _DRAWS)
        dtype = np.uint32 if len(self.weights) << outcome_bits <= 2**32 else np.uint64
        for step in self._softmaxes(histories):
            outcomes = step.outcomes.astype(dtype)
            for sampled in self._drawn(step, offsets[step.places]):
                outcomes = outcomes << bits | sampled
            yield from (
                rows.astype(dtype) << outcome_bits | outcomes for rows in step.rows
            )

    def _rows_of(self, hashes: list[np.ndarray]) -> list[np.ndarray]:
        return [
            (h >> np.uint64(65 - len(self.weights).bit_length())).view(np.int64)
            for h in hashes
        ]

    def _scores(self, step: _Softmax) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the slice, unnormalized outcome scores and normalizing constants for each block of a step."""
        for start in range(0, len(step.outcomes), _SYMBOLS_PER_BLOCK):
            block = slice(start, start + _SYMBOLS_PER_BLOCK)
            logits = self._in_units.take(step.rows[0][block], axis=0)
            for rows in step.rows[1:]:
                logits += self._in_units.take(rows[block], axis=0)
            scores = logits.astype(np.float32)
            scores *= _WEIGHT_UNIT
            np.exp(scores, out=scores)
            scores *= self._shares.take(step.share_rows[block], axis=0)
            yield block, scores, np.einsum("ij->i", scores)

    def _drawn(self, step: _Softmax, offsets: np.ndarray) -> np.ndarray:
        """Sample the outcomes at ``_DRAWS`` evenly spaced quantiles of each softmax in a step."""
        remaining = (np.arange(_DRAWS, dtype=np.float32)[:, None] + offsets) / _DRAWS
        # Pad the rows, since a power-of-two stride would cause cache conflict misses.
        scores_by_outcome = np.empty((self.width, len(offsets) + 16), np.float32)[
            :, : len(offsets)
        ]
        for block, scores, totals in self._scores(step):
            scores_by_outcome[:, block] = scores.T
            remaining[:, block] *= totals
        outcomes = np.zeros(remaining.shape, np.uint8)
        for scores in scores_by_outcome[:-1]:
            remaining -= scores
            outcomes += (remaining >= 0).view(np.uint8)
        return outcomes


def apply_gradient_step(
    weights: np.ndarray, observed: np.ndarray, expected: np.ndarray, penalty: float
) -> np.ndarray:
    """Take one gradient ascent step on the log-likelihood, with L2 regularization of strength ``penalty``.

    Each weight's gradient is divided by its curvature times the number of features, since all features update at once.
    This limits the change in any logit to 2 per step and leaves no learning rate to tune.
    """
    gradient = observed - expected - penalty * weights
    curvature = _N_FEATURES * (observed + expected) / 2 + penalty
    return (
        np.rint((weights + gradient / curvature) / _WEIGHT_UNIT) * _WEIGHT_UNIT
    ).astype(np.float32)


def unpack_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary array of packed ``CODE_TYPE`` values into flat codes and the number of codes per text."""
    data, offsets = flatten_binary(texts)
    return data.view(CODE_TYPE), np.diff(offsets) // CODE_TYPE.itemsize


def histories_of(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build one column per token of concatenated texts. Row d is the code at lag d, or ``N_CODES`` before the text."""
    histories = np.empty((MAX_CONTEXT_LENGTH + 1, len(codes)), np.int64)
    starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    histories[0] = codes
    for distance in range(1, MAX_CONTEXT_LENGTH + 1):
        histories[distance, 1:] = histories[distance - 1, :-1]
        histories[distance, starts] = N_CODES
    return histories


def seeds_of(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Derive each token's seed from its position and its text's codes, so sampling is independent of batching."""
    text_idx, token_idx = lengths_to_indices(lengths)
    seeds = mix_hash(
        np.bincount(text_idx, codes).astype(np.uint64)[text_idx],
        token_idx.astype(np.uint64),
        _HASH_MULTIPLIER,
        _HASH_MULTIPLIER,
    )
    return (seeds >> np.uint64(64 - _SEED_BITS)).view(np.int64)


def mix_hash(state: np.ndarray, *values: np.ndarray) -> np.ndarray:
    """Mix the values, in order, into a 64-bit hash state."""
    for value in values:
        state = (
            (state << np.uint64(32) | state >> np.uint64(32)) ^ value
        ) * _HASH_MULTIPLIER
    return state
