"""Similarity digests: compact fingerprints for estimating the fraction of text that two documents share.

A text's statistically improbable features (see ``improbable_features``) are hashed, in order, into a chain of Bloom
filters, each holding a fixed number of features. The digest therefore grows with the text, to about 1/15 of its size,
and no filter saturates. Two digests are compared by how far their filters' bit overlap exceeds that expected by chance.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.llm import improbable_features
from liftledger.llm.batches import (
    view_as_strings,
    lengths_to_offsets,
    unflatten_binary,
    flatten_binary,
    lengths_to_indices,
    per_text,
    sum_arrays,
    text_bytes,
)
from liftledger.llm.improbable_features import MAX_SCORE
from liftledger.sources.workspace import ship_package

FILTER_BITS = 2_048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160

# Windows at or below this entropy score are padding or separator lines. They are rare but uninformative, so rank last.
WEAK_SCORE = 100

# Two filters match only if their overlap exceeds that of unrelated filters by this many standard deviations.
NOISE_DEVIATIONS = 4

_FILTER_BYTES = FILTER_BITS // 8
_COMPARISON_BATCH_SIZE = 2**14

# An odd multiplier with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Fingerprinter:
    """Compute similarity digests from windows of ``window_bytes`` bytes that receive at least ``min_votes`` votes.

    ``ranks`` gives the precedence of each entropy score. Fingerprints are only comparable if built with the same
    settings and ranks, so persist the ranks alongside them. Identical texts have identical fingerprints. Null text is
    treated as empty, a text shorter than one window forms a single feature, and long texts are not truncated. Rows are
    processed independently, including those with a null or duplicate id, and other columns are ignored. Empty input
    produces an empty result; fitting on it gives all scores above ``WEAK_SCORE`` the same rank.
    """

    ranks: tuple[int, ...]
    window_bytes: int = 32
    min_votes: int = 8

    def __post_init__(self) -> None:
        if (
            self.window_bytes not in range(8, 257, 8)
            or not 1 <= self.min_votes <= self.window_bytes
        ):
            raise ValueError(
                "A window must be a multiple of 8 bytes up to 256, and needs from 1 to that many votes"
            )
        if (
            len(self.ranks) != MAX_SCORE + 1
            or not 0 <= min(self.ranks) <= max(self.ranks) <= MAX_SCORE
        ):
            raise ValueError(
                f"Each score from 0 to {MAX_SCORE} needs a rank in that same range"
            )

    @classmethod
    def fit(
        cls, docs: DataFrame, window_bytes: int = 32, min_votes: int = 8
    ) -> "Fingerprinter":
        """Fit a fingerprinter by ranking entropy scores by their frequency over all windows, rarest first."""
        unranked = cls((0,) * (MAX_SCORE + 1), window_bytes, min_votes)

        def add_batch(batch: pa.RecordBatch, counts: np.ndarray) -> None:
            counts += improbable_features.compute_score_histogram(
                *unranked._padded(batch["text"]), window_bytes
            )

        counts = sum_arrays(docs.select(text_bytes()), add_batch, (MAX_SCORE + 1,))
        counts[: WEAK_SCORE + 1] = np.inf
        return cls(
            tuple(np.unique(counts, return_inverse=True)[1].tolist()),
            window_bytes,
            min_votes,
        )

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with its ``doc_id`` and binary ``fingerprint``."""
        return docs.select(
            "doc_id", self.of(docs.sparkSession, F.col("text")).alias("fingerprint")
        )

    def of(self, spark: SparkSession, text: Column) -> Column:
        """Return a column expression that fingerprints any text column."""
        return per_text(spark, self.digests, "binary", text)

    def digests(self, texts: pa.Array) -> pa.Array:
        """Build the Bloom filter chain for each UTF-8 text. Features are deduplicated within each text."""
        data, offsets = self._padded(texts)
        windows = sliding_window_view(data, self.window_bytes)
        selected = list(
            improbable_features.select(
                data, offsets, self.window_bytes, np.array(self.ranks), self.min_votes
            )
        )
        hashes = np.concatenate(
            [_hash_rows(windows[positions].view("<u8")) for positions in selected]
        )
        text_ids = np.searchsorted(offsets, np.concatenate(selected), side="right") - 1
        unique_idx = np.sort(
            np.unique(
                hashes + text_ids.view(np.uint64) * _HASH_MULTIPLIER, return_index=True
            )[1]
        )
        hashes, (text_ids, feature_idx) = hashes[unique_idx], lengths_to_indices(
            np.bincount(text_ids[unique_idx])
        )

        chain_offsets = lengths_to_offsets(
            -(-np.bincount(text_ids) // FEATURES_PER_FILTER)
        )
        filters = np.zeros(chain_offsets[-1] * _FILTER_BYTES, np.uint8)
        filter_offsets = (
            chain_offsets[text_ids] + feature_idx // FEATURES_PER_FILTER
        ) * _FILTER_BYTES
        for _ in range(BITS_PER_FEATURE):
            hashes, bits = np.divmod(hashes, np.uint64(FILTER_BITS))
            np.bitwise_or.at(
                filters,
                filter_offsets + (bits >> 3).view(np.int64),
                (1 << (bits & 7)).astype(np.uint8),
            )
        return unflatten_binary(filters, chain_offsets * _FILTER_BYTES).cast(
            pa.binary()
        )

    def _padded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten_binary(
            pc.ascii_rpad(view_as_strings(texts), self.window_bytes, "\0")
        )


def fingerprint_similarity(spark: SparkSession, left: Column, right: Column) -> Column:
    """Estimate the fraction of features that two fingerprints share: 1 if identical, near 0 if unrelated.

    The measure is symmetric, matches reordered passages, and is null if either fingerprint is null.
    """
    ship_package(spark)

    def compare(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        return pa.array(
            digest_similarities(
                left_digests.fill_null(b""), right_digests.fill_null(b"")
            ),
            from_pandas=True,
        )

    return F.arrow_udf(compare, "double")(left, right)


def digest_similarities(left_digests: pa.Array, right_digests: pa.Array) -> np.ndarray:
    """Compute ``fingerprint_similarity`` for each pair of digests, or NaN if either digest is empty."""
    left = _Chains(left_digests)
    right = _Chains(right_digests)
    comparable = (left.lengths > 0) & (right.lengths > 0)
    shared = left.bits_found_in(right) + right.bits_found_in(left)
    total = left.total(left.bits) + right.total(right.bits)
    return np.divide(
        shared, total, out=np.full(len(left_digests), np.nan), where=comparable
    )


class _Chains:
    """The Bloom filter chains of a batch of digests, flattened into one array."""

    def __init__(self, digests: pa.Array):
        data, offsets = flatten_binary(digests)
        self.filters = data.view(np.uint64).reshape(-1, FILTER_BITS // 64)
        self.firsts = offsets // _FILTER_BYTES
        self.lengths = np.diff(self.firsts)
        self.owners, self.bits = lengths_to_indices(self.lengths)[0], np.bitwise_count(
            self.filters
        ).sum(axis=1, dtype=float)

    def total(self, filter_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, filter_values, len(self.lengths))

    def bits_found_in(self, other: "_Chains") -> np.ndarray:
        """Estimate how many bits of each digest are matched by the corresponding digest in ``other``, beyond chance.

        An edit shifts the filter boundaries within a chain, so each filter is scored against the best-matching pair of
        adjacent filters in the other chain.
        """
        best_scores = np.zeros(len(self.filters))
        pair_counts = other.lengths[self.owners]
        batch_starts = (
            np.flatnonzero(
                np.diff(lengths_to_offsets(pair_counts)[:-1] // _COMPARISON_BATCH_SIZE)
            )
            + 1
        )
        for batch in np.split(np.arange(len(best_scores)), batch_starts):
            batch_pos, chain_pos = lengths_to_indices(pair_counts[batch])
            self_idx = batch[batch_pos]
            other_idx = other.firsts[self.owners[self_idx]] + chain_pos
            overlap = np.bitwise_count(
                self.filters[self_idx] & other.filters[other_idx]
            ).sum(axis=1)
            scores = _normalise_overlap(
                overlap, self.bits[self_idx], other.bits[other_idx]
            )
            np.maximum.at(
                best_scores, self_idx, scores + np.roll(scores, 1) * (chain_pos > 0)
            )
        return self.total(np.minimum(best_scores, 1) * self.bits)


def _normalise_overlap(
    overlap: np.ndarray, self_bits: np.ndarray, other_bits: np.ndarray
) -> np.ndarray:
    """Scale the bit overlap of two filters so that 0 is chance level and 1 means all bits of the first are matched."""
    expected = self_bits * other_bits / FILTER_BITS
    stddev = np.sqrt(
        expected * (1 - self_bits / FILTER_BITS) * (1 - other_bits / FILTER_BITS)
    )
    return np.where(
        overlap - expected > NOISE_DEVIATIONS * stddev,
        (overlap - expected) / (self_bits - expected),
        0,
    )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    state = np.full(len(rows), _HASH_MULTIPLIER)
    for words in (*rows.T, 0):
        state = (state ^ words) * _HASH_MULTIPLIER
        state ^= state >> np.uint64(32)
    return state
