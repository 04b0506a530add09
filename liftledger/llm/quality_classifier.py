"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

The CRF uses features of each line and its neighbours. The forward-backward marginals, weighted by line length, give
the expected fraction of a document that is good. Scoring takes a single pass over the texts and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.llm.batches import (
    lengths_to_offsets,
    unflatten_binary,
    flatten_binary,
    map_batches,
    lengths_to_indices,
    per_text,
    text_bytes,
)
from liftledger.llm.chain_crf import ChainCrf
from liftledger.llm.line_features import (
    N_FEATURES,
    LineBatch,
    extract_line_features,
    add_context_features,
)
from liftledger.llm.tables import join_lookup, checkpoint_table

# Training documents are split into segments of at most this many lines.
LINES_PER_SEGMENT = 16

# Labels are per document, so segments are concatenated into chains to give the CRF good/bad transitions to learn from.
SEGMENTS_PER_CHAIN = 2

_ASSESSMENT_SCHEMA = (
    "struct<score: double, lines: array<struct<number: long, good: double>>>"
)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted CRF and the ``threshold`` at or above which a score is classified as good.

    A score depends only on the text and covers all of its lines. Null, empty and blank texts have no lines and score 0.
    Rows are scored independently, so null and duplicate ids have no effect and identical texts get the same score.
    Other columns are not read, and empty input gives an empty result.
    """

    field: ChainCrf
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        threshold: float = 0.5,
        sample_size: int = 10_000,
        penalty: float = 1.0,
    ) -> "QualityClassifier":
        """Train on ``labels``, where ``quality`` marks every line of document ``doc_id`` as good (1) or bad (0).

        Training samples the ``sample_size`` labelled documents with the smallest hashes, then at most ``sample_size``
        of their segments. Only the features of those lines are collected to the driver. Labels that are null, are not
        0 or 1, match no document or conflict with each other are skipped. With no labels, every line has a probability
        of 0.5.
        """
        segments = _sample_training_segments(docs, labels, sample_size).toArrow()
        data, offsets = flatten_binary(segments["lines"].combine_chunks())
        line_matrix = data.view(np.float64).reshape(-1, 1 + N_FEATURES)
        lengths = np.diff(offsets) // (8 * (1 + N_FEATURES))
        chain_lengths = np.bincount(
            np.arange(len(lengths)) // SEGMENTS_PER_CHAIN, lengths
        ).astype(np.int64)
        features = add_context_features(
            LineBatch(chain_lengths, line_matrix[:, 0], line_matrix[:, 1:])
        )
        line_labels = np.repeat(segments["quality"].to_numpy(), lengths)
        return cls(
            ChainCrf.fit(features, line_labels, chain_lengths, penalty), threshold
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 or 0) and ``lines``.

        ``lines`` holds the zero-based ``number`` of each non-blank line and the probability that it is ``good``.
        """
        scored = docs.select(
            "doc_id", self._assessment(docs).alias("assessment")
        ).select("doc_id", "assessment.*")
        predicted = (F.col("score") >= self.threshold).cast("int")
        return scored.select("doc_id", "score", predicted.alias("predicted"), "lines")

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to documents that score at or above the threshold, preserving all columns."""
        return docs.where(self._assessment(docs)["score"] >= self.threshold)

    def _assessment(self, docs: DataFrame) -> Column:
        def score_texts(texts: pa.Array) -> pa.Array:
            lines, line_numbers = extract_line_features(texts)
            good_probs = self.field.marginals(
                add_context_features(lines), lines.per_text
            )
            text_indices, _ = lengths_to_indices(lines.per_text)
            good_bytes, total_bytes = (
                np.bincount(text_indices, lines.sizes * weight, len(texts))
                for weight in (good_probs, 1)
            )
            line_structs = pa.StructArray.from_arrays(
                [line_numbers, good_probs], ["number", "good"]
            )
            line_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(lines.per_text), line_structs
            )
            return pa.StructArray.from_arrays(
                [good_bytes / np.maximum(total_bytes, 1), line_lists],
                ["score", "lines"],
            )

        return per_text(docs.sparkSession, score_texts, _ASSESSMENT_SCHEMA)


def _sample_training_segments(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return up to ``sample_size`` segments in deterministic order, with ``quality`` and line sizes and features."""
    valid_labels = labels.select("doc_id", F.col("quality").try_cast("double")).where(
        F.col("quality").isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .where(F.col("quality").isin(0, 1))
    )
    matched_labels = consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = checkpoint_table(
        matched_labels.orderBy(F.xxhash64("doc_id")).limit(sample_size)
    )
    labelled_docs = join_lookup(
        docs.select("doc_id", text_bytes()), sampled_labels, ["doc_id"]
    )

    def split_into_segments(batch: pa.RecordBatch) -> Iterator[dict]:
        lines, _ = extract_line_features(batch["text"])
        text_indices, line_positions = lengths_to_indices(lines.per_text)
        segment_starts = np.flatnonzero(line_positions % LINES_PER_SEGMENT == 0)
        line_matrix = np.column_stack([lines.sizes, lines.features])
        segments = unflatten_binary(
            line_matrix.ravel(),
            np.append(segment_starts, len(text_indices)) * line_matrix.shape[1],
        )
        yield {
            "quality": batch["quality"].take(text_indices[segment_starts]),
            "lines": segments,
        }

    segments = checkpoint_table(
        map_batches(
            labelled_docs, split_into_segments, "quality long, lines binary"
        ).distinct()
    )
    return checkpoint_table(
        segments.orderBy(F.xxhash64("lines"), "quality").limit(sample_size)
    )
