"""Bin-pack tokenized documents into training sequences, splitting only documents longer than a sequence.

Documents are tokenized once and split into pieces. The minimum bin slack heuristic builds one plan for the whole
corpus from the histogram of piece lengths, whose size is bounded by the sequence capacity. Each piece is then assigned
a slot in that plan by its rank among pieces of the same length. Pieces that fill a whole sequence are never shuffled.

The plan determines only which lengths share a sequence. Ranking pieces by training position and distributing each
length evenly across its patterns therefore groups curriculum neighbours together without needing extra sequences.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftledger.llm.batches import (
    lengths_to_offsets,
    unflatten_binary,
    map_batches,
    lengths_to_indices,
    text_bytes,
)
from liftledger.llm.bin_slack import plan_bin_packing
from liftledger.llm.tables import join_lookup, checkpoint_table
from liftledger.llm.tokens import TOKEN_DTYPE, encoder_for
from liftledger.session import get_shuffle_partitions
from liftledger.sources.small import create_local_dataframe

_PIECE_SCHEMA = "piece int, start long, length long, token_ids binary"

# One pattern's allocation for one length: ``per_sequence`` pieces for each of its ``bins``, out of ``left`` unassigned.
_BIN_ALLOCATION_SCHEMA = "struct<bins: long, left: long, first_sequence: long, first_offset: long, per_sequence: long>"


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of at most ``capacity`` tokens.

    Each document is encoded with the Hugging Face tokenizer in ``tokenizer_file`` and terminated with ``end_id``. Only
    the driver reads the file. A document longer than a sequence is split into full-length pieces, except that the first
    may be shorter. Token ids are stored as little-endian uint32 values, ready for ``numpy.frombuffer``.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including rows with null or duplicate ids.
    Pieces of equal length are assigned in a deterministic order based on their positions, ids and contents. Other
    columns are not read, and empty input gives an empty result.
    """

    tokenizer_file: str
    end_id: int
    capacity: int = 1024

    def __post_init__(self) -> None:
        if self.capacity < 1:
            raise ValueError("A sequence must hold at least one token")

    def pack(self, docs: DataFrame, position_column: str | None = None) -> DataFrame:
        """Return one row per piece, with its offsets in its document and in its sequence.

        The columns are ``doc_id``, ``piece``, ``start``, ``length``, ``token_ids``, ``sequence_id`` and ``offset``.
        Pieces within a sequence are contiguous. Sequence ids are unique but not consecutive.

        ``position_column`` holds each document's training position, spread from 0 to 1 as produced by ``Curriculum``.
        If given, pieces keep it as ``position`` and are packed with pieces from nearby positions; locality improves
        with more documents. A piece with a null or out-of-range position may be assigned to any sequence.
        """
        position = (
            (docs[position_column] if position_column else F.lit(None))
            .cast("double")
            .alias("position")
        )
        texts = docs.select("doc_id", position, text_bytes())
        pieces = checkpoint_table(
            self._pieces(texts).withColumn("row", F.monotonically_increasing_id())
        )
        is_full = F.col("length") == self.capacity
        packed, n_sequences = self._pack_short(pieces.where(~is_full).drop("row"))
        full_pieces = pieces.where(is_full).withColumns(
            {"sequence_id": n_sequences + F.col("row"), "offset": F.lit(0)}
        )
        columns = [
            "doc_id",
            "piece",
            "start",
            "length",
            "token_ids",
            "sequence_id",
            "offset",
        ]
        columns += ["position"] if position_column else []
        return packed.select(columns).union(full_pieces.select(columns))

    def _pieces(self, texts: DataFrame) -> DataFrame:
        tokenizer_json = texts.sparkSession.sparkContext.broadcast(
            Path(self.tokenizer_file).read_text(encoding="utf-8")
        )

        def tokenize_and_split(batch: pa.RecordBatch) -> Iterator[dict]:
            encode = encoder_for(tokenizer_json.value)
            end_token = np.array([self.end_id], TOKEN_DTYPE)
            encoded = [
                encode(text.decode(errors="replace"))
                for text in batch["text"].to_pylist()
            ]
            ids = np.concatenate(
                [part for tokens in encoded for part in (tokens, end_token)],
                dtype=TOKEN_DTYPE,
            )
            sizes = np.array([len(tokens) + 1 for tokens in encoded])
            doc_idx, piece_idx = lengths_to_indices((sizes - 1) // self.capacity + 1)
            ends = (sizes[doc_idx] - 1) % self.capacity + 1 + piece_idx * self.capacity
            lengths = np.minimum(ends, self.capacity)
            yield {
                **{name: batch[name].take(doc_idx) for name in ("doc_id", "position")},
                "piece": piece_idx,
                "start": ends - lengths,
                "length": lengths,
                "token_ids": unflatten_binary(ids, lengths_to_offsets(lengths)),
            }

        return map_batches(
            texts,
            tokenize_and_split,
            f"{texts.drop('text').schema.toDDL()}, {_PIECE_SCHEMA}",
        )

    def _pack_short(self, pieces: DataFrame) -> tuple[DataFrame, int]:
        """Return the pieces with ``sequence_id`` and ``offset`` assigned, and the number of sequences."""
        spark = pieces.sparkSession
        # Rank pieces of each length in salted groups, so that a common length does not cause partition skew.
        n_salts = get_shuffle_partitions(spark)
        position = F.col("position")
        salt = F.when(position.between(0, 1), F.floor(position * n_salts)).otherwise(
            F.pmod("draw", F.lit(n_salts))
        )
        salted = pieces.withColumn(
            "draw", F.xxhash64("doc_id", "token_ids")
        ).withColumn("salt", salt)
        groups = checkpoint_table(salted.groupBy("length", "salt").count())
        allocations, n_sequences = self._claims(
            dict(groups.groupBy("length").sum("count").collect())
        )

        running_count = F.sum("count").over(
            Window.partitionBy("length").orderBy("salt")
        )
        groups = groups.select(
            "length", "salt", (running_count - F.col("count")).alias("group_rank")
        )
        rank_in_group = (
            F.row_number().over(
                Window.partitionBy("length", "salt").orderBy("position", "draw")
            )
            - 1
        )
        ranked = salted.join(groups, ["length", "salt"]).withColumn(
            "rank", F.col("group_rank") + rank_in_group
        )

        allocations_df = create_local_dataframe(
            spark,
            allocations.items(),
            f"length long, claims array<{_BIN_ALLOCATION_SCHEMA}>",
        )
        assigned = join_lookup(ranked, allocations_df, ["length"]).withColumn(
            "place", _place(F.col("rank"), F.col("claims"))
        )
        return (
            assigned.select(*pieces.columns, "place.sequence_id", "place.offset"),
            n_sequences,
        )

    def _claims(self, histogram: dict[int, int]) -> tuple[dict[int, list[tuple]], int]:
        """Return the bin allocations for each piece length, and the total number of sequences."""
        requests, n_sequences = [], 0
        for pattern, n_bins in plan_bin_packing(histogram, self.capacity):
            offset = 0
            for length, count in pattern.items():
                requests.append(
                    (n_bins * count, length, n_bins, n_sequences, offset, count)
                )
                offset += length * count
            n_sequences += n_bins

        # Make small allocations first, since the few pieces left over by a large one are far apart in the ranking.
        allocations = defaultdict(list)
        remaining = Counter(histogram)
        for n_pieces, length, n_bins, *destination in sorted(requests):
            allocations[length].append((n_bins, remaining[length], *destination))
            remaining[length] -= n_pieces
        return allocations, n_sequences


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate the output of ``pack`` into one row per ``sequence_id``, with its ``token_ids`` and ordered ``pieces``.

    If the pieces have a ``position``, sequences are range-sorted by their token-weighted mean position.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "token_ids"))
    )
    columns = [
        F.col("sequence_id"),
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
            "pieces"
        ),
    ]
    by_sequence = pieces.groupBy("sequence_id")
    if "position" not in pieces.columns:
        return by_sequence.agg(sorted_pieces.alias("pieces")).select(columns)
    position = F.sum(F.col("position") * F.col("length")) / F.sum(
        F.when(F.isnotnull("position"), F.col("length"))
    )
    sequences = by_sequence.agg(
        sorted_pieces.alias("pieces"), position.alias("position")
    )
    return sequences.select(*columns, "position").orderBy(
        F.asc_nulls_last("position"), "sequence_id"
    )


def _place(rank: Column, allocations: Column) -> Column:
    """Compute a piece's ``sequence_id`` and ``offset`` from its rank among pieces of the same length.

    Allocations are applied in order. Each takes one run of consecutive pieces per bin, evenly spaced along the ranking,
    and re-ranks the remaining pieces for the next allocation.
    """

    def make_state(rank: Column, sequence_id: Column, offset: Column) -> Column:
        return F.struct(
            rank.alias("rank"), sequence_id.alias("sequence_id"), offset.alias("offset")
        )

    def apply_allocation(state: Column, allocation: Column) -> Column:
        rank = state["rank"]
        n_bins = allocation["bins"]
        n_remaining = allocation["left"]
        run_length = allocation["per_sequence"]
        # The run for bin n starts at rank (n * n_remaining + centering) // n_bins.
        centering = F.shiftright(n_remaining - n_bins * run_length, 1)
        runs_started = _scaled(
            rank + 1, n_bins, n_remaining - centering - 1, n_remaining
        )
        slot = rank - _scaled(runs_started - 1, n_remaining, centering, n_bins)
        assigned = make_state(
            rank,
            allocation["first_sequence"] + runs_started - 1,
            allocation["first_offset"] + slot * F.col("length"),
        )
        return (
            F.when(state["sequence_id"].isNotNull(), state)
            .when((runs_started > 0) & (slot < run_length), assigned)
            .otherwise(
                make_state(rank - runs_started * run_length, unassigned, unassigned)
            )
        )

    unassigned = F.lit(None).cast("long")
    return F.aggregate(
        allocations, make_state(rank, unassigned, unassigned), apply_allocation
    )


def _scaled(
    value: Column, multiplier: Column, addend: Column, divisor: Column
) -> Column:
    """Compute ``(value * multiplier + addend) // divisor`` exactly, even if the product overflows 64 bits."""
    return F.call_function(
        "div", value.cast("decimal(19)") * multiplier + addend, divisor
    )
