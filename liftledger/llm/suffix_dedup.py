"""Exact substring deduplication of a corpus, using a sharded suffix array.

A window is the first ``min_bytes`` of a suffix. A byte is removed if any window covering it has a duplicate.

1. Every window of every document is bucketed by one of its own q-grams, its anchor (see ``anchors``).
   A bucket with a single run of windows needs no refinement, so most text is never shuffled for sorting.
2. The remaining runs are extracted from their documents as segments. Identical segments are merged before the shuffle.
3. Whole buckets are hash-partitioned into shards of bounded size. Each shard builds a suffix array of its segments by
   bucket-pointer refinement (see ``suffix_array``), where equal windows are adjacent and are compared byte by byte.
4. A bucket too large for a shard is split recursively by longer q-grams, up to the whole window. Equal windows stay
   in the same bucket at every step, so no duplicate is missed however often a passage occurs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.llm.anchors import AnchorRuns, find_anchor_runs
from liftledger.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    flatten_binary,
    map_batches,
    lengths_to_indices,
    text_bytes,
)
from liftledger.llm.suffix_array import find_repeated_windows
from liftledger.llm.tables import join_lookup, checkpoint_table
from liftledger.llm.text import document_key
from liftledger.operators.joins import join_skewed
from liftledger.session import get_shuffle_partitions

# Each recursive bucket split reduces the number of candidate anchor q-grams per window by this factor.
_REDUCTION_FACTOR = 4


@dataclass(frozen=True)
class SuffixArrayDedup:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs elsewhere in the corpus.

    Texts are processed in full as UTF-8 bytes. Matches never cross documents, but may repeat within one and overlap.
    All occurrences are removed, including the first. ``shard_bytes`` bounds task memory and does not affect the result.

    Nothing is removed from null, empty or short texts. Duplicate rows count as separate documents and therefore match
    each other; each row's result is based on its own text, regardless of its id. Other columns are ignored, and empty
    input gives empty output.
    """

    min_bytes: int = 400
    shard_bytes: int = 2**19

    def __post_init__(self) -> None:
        if self.min_bytes < 1:
            raise ValueError("A repeated string must have at least one byte")

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_bytes``, removed ``spans``, ``kept_bytes`` and ``kept_text``.

        Spans are maximal, sorted, half-open byte ranges from ``start`` to ``end``. If a span splits a multi-byte
        character, the remainder of that character appears as U+FFFD in ``kept_text``.
        """
        texts_df = docs.select(document_key().alias("owner"), text_bytes())
        gram_bytes = math.ceil(self.min_bytes / _REDUCTION_FACTOR)
        repeats_df = self._repeats(
            self._shared_segments(texts_df, gram_bytes), gram_bytes
        )
        span = F.struct(
            "start",
            (F.col("start") + F.col("n_windows") + self.min_bytes - 1).alias("end"),
        )
        spans_df = checkpoint_table(
            repeats_df.groupBy("owner").agg(
                F.sort_array(F.collect_set(span)).alias("covered")
            )
        )

        joined_df = texts_df.join(spans_df, "owner", "left").select(
            "owner.doc_id", "text", "covered"
        )
        result_schema = "n_bytes long, spans array<struct<start: long, end: long>>, kept_bytes binary"
        deduped_df = map_batches(
            joined_df,
            _remove_covered_spans,
            f"{joined_df.select('doc_id').schema.toDDL()}, {result_schema}",
        )
        return deduped_df.withColumn(
            "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
        )

    def _shared_segments(self, texts_df: DataFrame, gram_bytes: int) -> DataFrame:
        """Return segments for the runs that share a bucket with another run or may contain internal repeats."""
        runs_df = checkpoint_table(self._runs(texts_df, gram_bytes, ["owner"])).select(
            "owner", F.inline("runs")
        )
        buckets_df = runs_df.groupBy("anchor").agg(
            F.sum(1 + F.col("recurs").cast("int")).alias("occurrences")
        )
        shared_anchors_df = checkpoint_table(
            buckets_df.where(F.col("occurrences") > 1).select("anchor")
        )
        candidates = join_skewed(
            runs_df, shared_anchors_df, ["anchor"], "left_semi"
        ).groupBy("owner")
        candidates = checkpoint_table(
            candidates.agg(
                F.collect_set(F.struct("start", "n_windows", "anchor")).alias("runs")
            )
        )
        return self._segments(
            texts_df.join(candidates, "owner").withColumn("copies", F.lit(1))
        )

    def _runs(
        self, texts_df: DataFrame, gram_bytes: int, passthrough_cols: list[str]
    ) -> DataFrame:
        """Return ``passthrough_cols`` and the anchor ``runs`` of each text that is at least one window long."""

        def compute_runs(batch: pa.RecordBatch) -> Iterator[dict]:
            text_runs = [
                find_anchor_runs(text, self.min_bytes, gram_bytes)
                for text in batch["text"].to_pylist()
            ]
            runs = pa.StructArray.from_arrays(
                list(map(np.concatenate, zip(*text_runs, strict=True))),
                AnchorRuns._fields,
            )
            run_lists = pa.ListArray.from_arrays(
                lengths_to_offsets([len(r.start) for r in text_runs]), runs
            )
            yield {name: batch[name] for name in passthrough_cols} | {"runs": run_lists}

        runs_type = (
            "array<struct<start: long, n_windows: long, anchor: long, recurs: boolean>>"
        )
        eligible_df = texts_df.where(F.length("text") >= self.min_bytes)
        return map_batches(
            eligible_df,
            compute_runs,
            f"{texts_df.select(passthrough_cols).schema.toDDL()}, runs {runs_type}",
        )

    def _segments(self, texts_df: DataFrame) -> DataFrame:
        """Extract the bytes covered by each of a text's ``runs``, producing one row per run."""
        window_bytes = self.min_bytes

        def extract_segments(batch: pa.RecordBatch) -> Iterator[dict]:
            all_text_indices, _ = lengths_to_indices(
                batch["runs"].value_lengths().to_numpy()
            )
            all_runs = batch["runs"].flatten()
            texts = batch["text"].to_pylist()
            step = SLICE_BYTES // window_bytes + 1
            for offset in range(0, len(all_runs), step):
                text_indices, runs = (
                    all_text_indices[offset : offset + step],
                    all_runs[offset : offset + step],
                )
                locations = np.column_stack(
                    [text_indices, runs.field("start"), runs.field("n_windows")]
                ).tolist()
                yield {
                    **{
                        name: batch[name].take(text_indices)
                        for name in ("owner", "copies")
                    },
                    **{
                        name: runs.field(name).to_numpy()
                        for name in ("start", "anchor")
                    },
                    "text": [
                        texts[i][start : start + count + window_bytes - 1]
                        for i, start, count in locations
                    ],
                }

        # Adjacent segments overlap, so sorting the runs improves compression.
        sorted_runs_df = texts_df.select(
            "owner", "copies", "text", F.sort_array("runs").alias("runs")
        )
        passthrough_schema = texts_df.select("owner", "copies").schema.toDDL()
        return map_batches(
            sorted_runs_df,
            extract_segments,
            f"{passthrough_schema}, start long, anchor long, text binary",
        )

    def _repeats(self, segments_df: DataFrame, gram_bytes: int) -> DataFrame:
        """Return the duplicated windows in the segments as runs of ``owner``, ``start`` and ``n_windows``."""
        segments_df = checkpoint_table(segments_df)
        text_hash = F.unhex(F.sha2("text", 256))
        distinct_df = checkpoint_table(
            segments_df.groupBy("anchor", "text").agg(F.sum("copies").alias("copies"))
        )
        distinct_df = distinct_df.withColumn("owner", text_hash)

        sizes_df = checkpoint_table(
            distinct_df.groupBy("anchor").agg(F.sum(F.length("text")).alias("bytes"))
        )
        is_oversized = (F.col("bytes") > self.shard_bytes) & F.lit(
            gram_bytes < self.min_bytes
        )
        oversized_df = sizes_df.where(is_oversized).select("anchor")
        n_oversized, other_bytes = sizes_df.agg(
            F.count_if(is_oversized), F.sum(F.when(~is_oversized, F.col("bytes")))
        ).first()

        repeats_df = self._sorted_repeats(
            join_lookup(distinct_df, oversized_df, ["anchor"], "left_anti"),
            other_bytes or 0,
        )
        if n_oversized:
            next_gram_bytes = (
                self.min_bytes - (self.min_bytes - gram_bytes) // _REDUCTION_FACTOR
            )
            rebucketed_df = self._runs(
                join_lookup(distinct_df, oversized_df, ["anchor"], "left_semi"),
                next_gram_bytes,
                distinct_df.columns[1:],
            )
            repeats_df = repeats_df.unionByName(
                _merge_adjacent_runs(
                    self._repeats(self._segments(rebucketed_df), next_gram_bytes)
                )
            )

        offsets_df = segments_df.select(
            "owner", F.col("start").alias("segment_start"), text_hash.alias("name")
        )
        joined_df = join_skewed(
            offsets_df,
            checkpoint_table(repeats_df).withColumnRenamed("owner", "name"),
            ["name"],
        )
        return joined_df.select(
            "owner",
            (F.col("segment_start") + F.col("start")).alias("start"),
            "n_windows",
        )

    def _sorted_repeats(self, segments_df: DataFrame, total_bytes: int) -> DataFrame:
        """Hash-partition whole buckets into shards and find each shard's repeated windows with a suffix array."""
        n_partitions = get_shuffle_partitions(segments_df.sparkSession)
        n_shards = max(n_partitions, math.ceil(total_bytes / self.shard_bytes))
        shard = F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).cast("int").alias("shard")
        sharded_df = segments_df.select(shard, "owner", "copies", "text")
        # Suffix sorting is expensive per byte, so set an explicit count to stop Spark coalescing partitions by size.
        by_shard = sharded_df.repartitionById(n_partitions, "shard").groupBy("shard")
        runs_schema = "owner binary, start long, n_windows long"
        return by_shard.applyInArrow(
            lambda table: _find_repeats_in_shard(table, self.min_bytes), runs_schema
        )


def _merge_adjacent_runs(runs_df: DataFrame) -> DataFrame:
    """Merge each owner's adjacent runs, which never overlap, before a join fans them out to all of its duplicates."""
    starts = F.collect_set("start")
    ends = F.collect_set(F.col("start") + F.col("n_windows"))
    outer_starts = F.sort_array(F.array_except(starts, ends))
    outer_ends = F.sort_array(F.array_except(ends, starts))
    merged_df = runs_df.groupBy("owner").agg(
        F.arrays_zip(outer_starts.alias("start"), outer_ends.alias("end")).alias("runs")
    )
    return merged_df.select("owner", F.inline("runs")).selectExpr(
        "owner", "start", "end - start AS n_windows"
    )


def _find_repeats_in_shard(segments: pa.Table, window_bytes: int) -> pa.Table:
    data, offsets = flatten_binary(segments["text"].combine_chunks())
    lengths = np.diff(offsets)
    segment_ids, positions = lengths_to_indices(lengths)
    is_window = positions <= lengths[segment_ids] - window_bytes
    has_duplicates = (segments["copies"].to_numpy() > 1)[segment_ids]
    is_repeated = (
        find_repeated_windows(data.tobytes(), is_window, window_bytes)
        | is_window & has_duplicates
    )

    continues_run = is_repeated & np.roll(is_repeated, 1) & (positions > 0)
    starts = np.flatnonzero(is_repeated & ~continues_run)
    ends = np.flatnonzero(is_repeated & ~np.roll(continues_run, -1))
    owners = segments["owner"].take(segment_ids[starts])
    return pa.table(
        {"owner": owners, "start": positions[starts], "n_windows": ends - starts + 1}
    )


def _remove_covered_spans(batch: pa.RecordBatch) -> Iterator[dict]:
    """Merge each document's sorted ``covered`` intervals into maximal spans and remove them from its text."""
    all_spans, deduped_texts = [], []
    for text, intervals in zip(
        batch["text"].to_pylist(), batch["covered"].to_pylist(), strict=True
    ):
        spans: list[dict] = []
        for interval in intervals or ():
            if spans and interval["start"] <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], interval["end"])
            else:
                spans.append(interval)
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        all_spans.append(spans)
        deduped_texts.append(
            b"".join(
                text[start:end]
                for start, end in zip(bounds[::2], bounds[1::2], strict=True)
            )
        )
    sizes = pc.binary_length(batch["text"])
    yield {
        "doc_id": batch["doc_id"],
        "n_bytes": sizes,
        "spans": all_spans,
        "kept_bytes": deduped_texts,
    }
