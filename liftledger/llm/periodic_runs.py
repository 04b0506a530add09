"""Detect and collapse periodic runs of repeated words using block convolution.

Each scale ``B``, a power of two, covers periods in ``(B / 2, B]``. A block of ``B`` words starts every ``B / 2`` words,
so a run of four periods contains both a block and its copy one period later. Convolution (see ``ntt``) finds where
each block occurs in the window that follows it. Inside a run, the nearest occurrence is exactly one period away. That
match is used as a seed and extended word by word to both ends of the run.

A text of n words takes O(n log^2 n) steps regardless of content. Detection is a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.llm.batches import (
    lengths_to_offsets,
    map_batches,
    lengths_to_indices,
    text_bytes,
)
from liftledger.llm.ntt import occurrences
from liftledger.llm.text import WHITE_SPACE
from liftledger.llm.words import WordBatch, split_words

# Blocks are convolved in batches of about this many points, to fit in the CPU cache.
_POINTS_PER_BATCH = 2**16


@dataclass(frozen=True)
class RunDetector:
    """Finds all runs: spans of at least ``min_words`` words that repeat their smallest period ``min_repeats`` or more times.

    Words are split on ASCII whitespace and compared exactly, including case. Runs are maximal for their period, and
    runs with different periods may overlap or nest.
    """

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 4:
            raise ValueError(
                "A run needs at least four periods; fewer need not hold a whole block and its copy"
            )

    def detect(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with ``doc_id``, ``n_words``, ``runs`` and ``collapsed_text``.

        Each run has a ``start``, ``length`` and ``period`` in words, and runs are sorted by start, then period. The
        collapsed text drops everything after the first period of each run and joins the remaining words with spaces.

        A null, empty or blank text has no runs and collapses to an empty string. Long texts are not truncated. Rows are
        processed independently, including rows with null or duplicate ids. Other columns are not read, and empty input
        gives an empty result.
        """

        def detect_batch(batch: pa.RecordBatch) -> Iterator[dict]:
            words = split_words(batch["text"], WHITE_SPACE)
            starts, ends, periods = self.find(words.ids, words.per_text)
            text_offsets = lengths_to_offsets(words.per_text)
            run_offsets = np.searchsorted(starts, text_offsets)
            fields = [
                starts - np.repeat(text_offsets[:-1], np.diff(run_offsets)),
                ends - starts,
                periods,
            ]
            runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
            yield {
                "doc_id": batch["doc_id"],
                "n_words": words.per_text,
                "runs": pa.ListArray.from_arrays(run_offsets, runs),
                "collapsed_text": _remove_spans(words, starts + periods, ends),
            }

        result_fields = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text binary"
        schema = f"{docs.select('doc_id').schema.toDDL()}, {result_fields}"
        detected = map_batches(
            docs.select("doc_id", text_bytes()), detect_batch, schema
        )
        return detected.withColumn(
            "collapsed_text", F.col("collapsed_text").cast("string")
        )

    def find(self, ids: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
        """Find runs in the word ids of concatenated texts, returning three rows: starts, ends and periods."""
        span_starts, span_ends = self._repetitive_stretches(ids, text_lengths)
        results, scale = [np.empty((3, 0), np.int64)], 1
        while (
            is_long_enough := span_ends - span_starts
            >= max(self.min_words, self.min_repeats * (scale // 2 + 1))
        ).any():
            span_starts = span_starts[is_long_enough]
            span_ends = span_ends[is_long_enough]
            results.append(_find_repetitions(ids, span_starts, span_ends, scale))
            scale *= 2
        starts, ends, periods = repetitions = np.concatenate(results, axis=1)
        runs = repetitions[
            :, ends - starts >= np.maximum(self.min_words, self.min_repeats * periods)
        ]
        return runs[:, np.lexsort((runs[2], runs[0]))]

    def _repetitive_stretches(
        self, ids: np.ndarray, text_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate span bounds, splitting at text boundaries and at bigrams too rare to be part of a run."""
        text_idx = lengths_to_indices(text_lengths)[0]
        base = int(ids.max(initial=0)) + 1
        bigram_keys = (text_idx[:-1] * base + ids[:-1]) * base + ids[1:]
        _, bigram_idx, counts = np.unique(
            bigram_keys, return_inverse=True, return_counts=True
        )
        split_points = (
            np.flatnonzero(
                (counts[bigram_idx] < self.min_repeats - 1)
                | (text_idx[:-1] != text_idx[1:])
            )
            + 1
        )
        return np.append(0, split_points), np.append(split_points, len(ids))


def _find_repetitions(
    ids: np.ndarray, span_starts: np.ndarray, span_ends: np.ndarray, scale: int
) -> np.ndarray:
    """Return the starts, ends and periods of the repetitions seeded at one scale within the given spans."""
    stride = max(scale // 2, 1)
    min_period = scale // 2 + 1
    span_idx, block_idx = lengths_to_indices(
        (span_ends - span_starts - scale - min_period) // stride + 1
    )
    starts = span_starts[span_idx] + block_idx * stride
    periods = _next_occurrence_distances(ids, starts, scale)
    is_seed = (periods >= min_period) & (
        starts + periods + scale <= span_ends[span_idx]
    )

    # Adjacent seeds with the same period overlap, so only the ends of each chain are extended, by less than a stride.
    is_linked = (
        is_seed[:-1]
        & is_seed[1:]
        & (span_idx[:-1] == span_idx[1:])
        & (periods[:-1] == periods[1:])
    )
    is_chain_start = is_seed & ~np.append(False, is_linked)
    is_chain_end = is_seed & ~np.append(is_linked, False)
    periods = periods[is_chain_start]
    span_idx = span_idx[is_chain_start]
    left = starts[is_chain_start]
    right = starts[is_chain_end] + scale + periods
    left -= _common_extension_lengths(
        ids, left - 1, -1, periods, np.minimum(left - span_starts[span_idx], stride)
    )
    right += _common_extension_lengths(
        ids, right, 1, -periods, np.minimum(span_ends[span_idx] - right, stride)
    )
    return np.array([left, right, periods])


def _next_occurrence_distances(
    ids: np.ndarray, starts: np.ndarray, scale: int
) -> np.ndarray:
    """Return the distance from each block to its next occurrence, or 0 if there is none within ``scale`` words."""
    distances = np.empty(len(starts), np.int64)
    batch_size = max(_POINTS_PER_BATCH // (2 * scale), 1)
    for offset in range(0, len(starts), batch_size):
        lookahead = ids.take(
            np.arange(2 * scale + 1)[:, None] + starts[offset : offset + batch_size],
            mode="clip",
        )
        matches = occurrences(lookahead[:scale], lookahead[1:])[:scale]
        distances[offset : offset + batch_size] = (
            matches.argmax(axis=0) + 1
        ) * matches.any(axis=0)
    return distances


def _common_extension_lengths(
    ids: np.ndarray,
    origins: np.ndarray,
    step: int,
    shifts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Count consecutive words from each origin that match the word ``shifts`` away, up to ``max_lengths``."""
    origin_idx, distances = lengths_to_indices(max_lengths)
    positions = origins[origin_idx] + step * distances
    is_mismatch = ids[positions] != ids[positions + shifts[origin_idx]]
    match_lengths = max_lengths.copy()
    np.minimum.at(match_lengths, origin_idx[is_mismatch], distances[is_mismatch])
    return match_lengths


def _remove_spans(words: WordBatch, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove the words in the given spans and join each text's remaining words with spaces."""
    size = len(words.ids) + 1
    keep_mask = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )[:-1]
        == 0
    )
    offsets = lengths_to_offsets(keep_mask)[lengths_to_offsets(words.per_text)]
    word_lists = pa.LargeListArray.from_arrays(
        offsets, words.distinct.take(words.ids[keep_mask])
    )
    return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
        pa.binary()
    )
