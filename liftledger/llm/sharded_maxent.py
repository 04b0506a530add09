"""Sharded maximum-entropy model for weights too large for a single machine or message.

A hash of the previous token selects the shard, and all features of a prediction hash into that shard's weights.
Tokens are therefore shuffled to the weights, at a few bytes each, instead of joining about twenty weight rows to each
token. Shards skewed by a very frequent previous token are split across partitions, each with a replica of the weights.

Weights are stored in a DataFrame with one row per stripe (a block of a shard's weight rows). Executors aggregate the
gradient and apply the update per stripe, so neither weights nor gradients are ever collected or broadcast.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftledger.functions.columns import constant
from liftledger.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    unflatten_binary,
    map_batches,
    sum_arrays,
)
from liftledger.llm.maxent import (
    N_CODES,
    MAX_CONTEXT_LENGTH,
    MaxEnt,
    mix_hash,
    histories_of,
    seeds_of,
    apply_gradient_step,
    unpack_codes,
)
from liftledger.llm.tables import checkpoint_table
from liftledger.sources.small import create_local_dataframe

TOKENS_PER_PIECE = 10_000_000

_ROWS_PER_STRIPE = 256

# A stripe is identified by the index of its first row.
_WEIGHTS = "shard int, stripe int, data binary"

# Shuffle record for a token: its history, the number of history entries within its text, and a task-specific tag.
_TOKEN = np.dtype(
    [("history", "<u4", MAX_CONTEXT_LENGTH + 1), ("known", "u1"), ("tag", "<i8")]
)

_TagFunction = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]
_TokenBatches = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ShardedMaxEnt:
    """A set of ``shards`` models created by the ``blank`` factory. Stripes missing from ``weights`` are all zeros.

    Methods expect checkpointed DataFrames whose ``text`` column holds each text's packed codes. With a single shard,
    training gives exactly the same result as ``MaxEnt``.
    """

    blank: Callable[[], MaxEnt]
    shards: int
    weights: DataFrame

    @classmethod
    def untrained(
        cls, spark: SparkSession, blank: Callable[[], MaxEnt], shards: int
    ) -> "ShardedMaxEnt":
        return cls(blank, shards, create_local_dataframe(spark, [], _WEIGHTS))

    def trained_on(self, codes: DataFrame, penalty: float) -> "ShardedMaxEnt":
        """Return the model after one gradient step on the given texts."""

        def compute_counts(
            shard: int, model: MaxEnt, token_batches: _TokenBatches
        ) -> Iterator[dict]:
            counts = np.zeros((2, *model.weights.shape))
            for histories, seeds in token_batches:
                model.add_counts_after(histories, seeds, *counts)
            for stripe in range(0, len(model.weights), _ROWS_PER_STRIPE):
                if (
                    stripe_counts := counts[:, stripe : stripe + _ROWS_PER_STRIPE]
                ).any():
                    yield {
                        "shard": [shard],
                        "part": [stripe],
                        "data": [stripe_counts.tobytes()],
                    }

        def update_stripe(
            shard: int, stripe: int, stripes: dict[int, bytes], counts: Iterator[bytes]
        ) -> Iterator[dict]:
            weights = (
                np.frombuffer(stripes[stripe], np.float32) if stripes else np.float32(0)
            )
            totals = sum(
                (np.frombuffer(data).reshape(2, -1) for data in counts),
                np.zeros((2, 1)),
            )
            yield {
                "shard": [shard],
                "stripe": [stripe],
                "data": [apply_gradient_step(weights, *totals, penalty).tobytes()],
            }

        pieces = self._pieces(codes)
        counts_df = self._in_shards(
            codes,
            pieces,
            _seed_tags,
            compute_counts,
            "shard int, part int, data binary",
        )
        union_df = self.weights.withColumn("part", F.col("stripe")).unionByName(
            counts_df, allowMissingColumns=True
        )
        partitioned_df = union_df.repartition(int(pieces.sum()), "shard", "part")
        return replace(
            self,
            weights=checkpoint_table(
                _map_shard_partitions(partitioned_df, update_stripe, _WEIGHTS)
            ),
        )

    def log10_probabilities(self, codes: DataFrame) -> DataFrame:
        """Return the total log10 probability of the symbols in each ``row`` as ``log_symbols``."""

        def score_tokens(
            shard: int, model: MaxEnt, token_batches: _TokenBatches
        ) -> Iterator[dict]:
            for histories, row_ids in token_batches:
                unique_ids, inverse = np.unique(row_ids, return_inverse=True)
                yield {
                    "row": unique_ids,
                    "log_symbols": np.bincount(inverse, model.log10_after(histories)),
                }

        partial_df = self._in_shards(
            codes,
            self._pieces(codes),
            _row_number_tags,
            score_tokens,
            "row long, log_symbols double",
        )
        return partial_df.groupBy("row").agg(F.sum("log_symbols").alias("log_symbols"))

    def _pieces(self, codes: DataFrame) -> np.ndarray:
        """Return the number of partitions each shard needs, based on its token count in ``codes``."""
        shards = self.shards

        def add_batch(batch: pa.RecordBatch, counts: np.ndarray) -> None:
            counts += np.bincount(
                assign_shards(histories_of(*unpack_codes(batch["text"])), shards),
                minlength=shards,
            )

        return (
            sum_arrays(codes.select("text"), add_batch, (shards,)).astype(np.int64)
            // TOKENS_PER_PIECE
            + 1
        )

    def _in_shards(
        self,
        codes: DataFrame,
        pieces: np.ndarray,
        tag_fn: _TagFunction,
        compute_fn: Callable[[int, MaxEnt, _TokenBatches], Iterable[Mapping]],
        schema: str,
    ) -> DataFrame:
        """Run ``compute_fn`` once per partition, passing its shard's model and its tokens' histories and tags."""
        blank = self.blank
        offsets = lengths_to_offsets(pieces)

        def pack_by_shard(batch: pa.RecordBatch) -> Iterator[dict]:
            flat_codes, lengths = unpack_codes(batch["text"])
            histories = histories_of(flat_codes, lengths)
            tokens = np.empty(len(flat_codes), _TOKEN)
            tokens["history"], tokens["known"] = histories.T, (histories < N_CODES).sum(
                axis=0
            )
            tokens["tag"] = tag_fn(batch, flat_codes, lengths)
            token_shards = assign_shards(histories, len(pieces))
            shard_ids, sizes = np.unique(token_shards, return_counts=True)
            data = unflatten_binary(
                tokens[token_shards.argsort(stable=True)].view(np.uint8),
                lengths_to_offsets(sizes) * _TOKEN.itemsize,
            )
            yield {
                "shard": shard_ids,
                "first": offsets[shard_ids],
                "pieces": pieces[shard_ids],
                "data": data,
            }

        def process_partition(
            shard: int,
            partition_id: int,
            stripes: dict[int, bytes],
            packets: Iterator[bytes],
        ) -> Iterable[Mapping]:
            model = blank()
            for stripe, data in stripes.items():
                weight_rows = np.frombuffer(data, np.float32).reshape(-1, model.width)
                model.weights[stripe : stripe + len(weight_rows)] = weight_rows
            return compute_fn(shard, model, _rebatch_packets(packets))

        packets_df = map_batches(
            codes, pack_by_shard, "shard int, first int, pieces int, data binary"
        )
        # Checkpointed rows keep their order, so a retried task assigns the same ids to its packets.
        partition_id = F.col("first") + F.pmod(
            F.hash(F.monotonically_increasing_id()), F.col("pieces")
        )
        bounds = constant(offsets.tolist(), "array<int>")
        shard = F.col("shard")
        replicas_df = self.weights.withColumn(
            "part", F.explode(F.sequence(bounds[shard], bounds[shard + 1] - 1))
        )
        union_df = replicas_df.unionByName(
            packets_df.select("shard", partition_id.alias("part"), "data"),
            allowMissingColumns=True,
        )
        return _map_shard_partitions(
            union_df.repartitionById(int(offsets[-1]), "part"),
            process_partition,
            schema,
        )


def assign_shards(histories: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard id for each history by hashing the previous token."""
    return (mix_hash(np.uint64(1), histories[1].view(np.uint64)) >> np.uint64(32)).view(
        np.int64
    ) * shards >> 32


def _seed_tags(
    batch: pa.RecordBatch, codes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return seeds_of(codes, lengths)


def _row_number_tags(
    batch: pa.RecordBatch, codes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return np.repeat(batch["row"].to_numpy(), lengths)


def _rebatch_packets(packets: Iterator[bytes]) -> _TokenBatches:
    """Coalesce packets into batches large enough to process efficiently, and yield their histories and tags."""
    for packet in packets:
        buffer = bytearray(packet)
        while len(buffer) < SLICE_BYTES and (next_packet := next(packets, None)):
            buffer += next_packet
        tokens = np.frombuffer(buffer, _TOKEN)
        histories = np.ascontiguousarray(tokens["history"].T, np.int64)
        histories[np.arange(MAX_CONTEXT_LENGTH + 1)[:, None] >= tokens["known"]] = (
            N_CODES
        )
        yield histories, tokens["tag"]


def _map_shard_partitions(
    df: DataFrame,
    transform: Callable[
        [int, int, dict[int, bytes], Iterator[bytes]], Iterable[Mapping]
    ],
    schema: str,
) -> DataFrame:
    """Call ``transform`` per (``shard``, ``part``) with its weight stripes and an iterator over its other ``data``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        for key, group in groupby(
            records, lambda record: (record["shard"], record["part"])
        ):
            stripes, payloads = {}, iter(())
            for is_weights, subgroup in groupby(
                group, lambda record: record["stripe"] is not None
            ):
                if not is_weights:
                    payloads = (record["data"] for record in subgroup)
                    break
                stripes = {record["stripe"]: record["data"] for record in subgroup}
            for columns in transform(*key, stripes, payloads):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.sortWithinPartitions(
        "shard", "part", F.asc_nulls_last("stripe")
    ).mapInArrow(transform_partition, spark_schema)
