"""Score documents with a hashed maximum-entropy language model trained on the corpus itself.

A token's probability is the probability of its symbol given the preceding tokens (see ``maxent``), multiplied by the
token's relative frequency within that symbol, based on exact corpus counts (see ``vocabulary``). The vocabulary is
unbounded: counts for rare tokens are looked up with a join. Training uses synchronous gradient steps, each aggregated
by Spark over its own mini-batch of documents, so the model is independent of input partitioning and task retries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.llm.batches import (
    lengths_to_offsets,
    unflatten_binary,
    map_batches,
    lengths_to_indices,
    iter_text_slices,
    sum_arrays,
    text_bytes,
)
from liftledger.llm.maxent import CODE_TYPE, MaxEnt, unpack_codes
from liftledger.llm.sharded_maxent import ShardedMaxEnt
from liftledger.llm.tables import checkpoint_table
from liftledger.llm.vocabulary import FrequentTokens, count_tokens, tokenize
from liftledger.operators.joins import join_skewed

# Each task emits model-sized partial sums regardless of its input size, so keep its token count within this range.
_MIN_TOKENS_PER_TASK = 2_500_000
_MAX_TOKENS_PER_TASK = 50_000_000
_TOKENS_PER_SLICE = 2**17

# Above this many training tokens, the number of dedicated symbols grows with the square root of the corpus size,
# as a vocabulary does (Heaps' law).
_GROWTH_FROM_TOKENS = 2**16

# Maximum number of weights held by one task, which also limits how many are broadcast.
MAX_WEIGHTS_PER_TASK = 2**24
MAX_SHARDS = 2**16


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for a model with ``width`` classes of ``width`` symbols and ``2 ** hash_bits`` weight rows.

    Each of the ``epochs`` reads every document once, in ``steps`` gradient updates. ``smoothing`` is added to every
    count, and ``penalty`` regularizes weights toward 0. Up to ``max_broadcast_tokens`` tokens of at most 48 bytes each
    are collected and broadcast. The number with a dedicated symbol grows with the corpus, up to all of them.

    If ``shards`` is unset, the weights are broadcast. Otherwise the model has ``shards`` times as many weight rows,
    stored in a table (see ``sharded_maxent``), at the cost of shuffling every token once per epoch and scoring pass.
    """

    width: int = 32
    hash_bits: int = 16
    epochs: int = 1
    steps: int = 4
    penalty: float = 8.0
    smoothing: float = 0.1
    max_broadcast_tokens: int = 200_000
    shards: int | None = None

    def __post_init__(self) -> None:
        if (
            not 2 <= self.width <= 256
            or min(self.hash_bits, self.steps, self.penalty, self.smoothing) <= 0
        ):
            raise ValueError(
                "The width must be from 2 to 256, and the bits, steps, penalty and smoothing above 0"
            )
        if self.width * 2**self.hash_bits > MAX_WEIGHTS_PER_TASK:
            raise ValueError(
                f"A task holds at most {MAX_WEIGHTS_PER_TASK:,} weights; use shards for a larger model"
            )
        if self.shards is not None and not 1 <= self.shards <= MAX_SHARDS:
            raise ValueError(f"The number of shards must be from 1 to {MAX_SHARDS:,}")


@dataclass(frozen=True)
class LanguageModel:
    """A model trained on ``n_tokens`` tokens, with ``counts`` for all ``n_distinct`` distinct tokens.

    Texts are tokenized in full into words, with ASCII letters lowercased, followed by one end token. A null or empty
    text yields only the end token. Training and scoring use every row, including rows with null or duplicate ids.
    Other columns are ignored. Training on an empty table gives an empty vocabulary, and scoring an empty table returns
    an empty result.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    frequent: FrequentTokens
    maxent: MaxEnt | ShardedMaxEnt
    smoothing: float

    @classmethod
    def train(
        cls, docs: DataFrame, settings: TrainingSettings = TrainingSettings()
    ) -> "LanguageModel":
        """Count tokens and then fit the weights, using all documents for both."""
        step = F.pmod(F.xxhash64("doc_id", "text"), F.lit(settings.steps)).alias("step")
        spark = docs.sparkSession
        texts = docs.select(step, text_bytes())
        counts = count_tokens(texts.select("text"))
        n_tokens, n_distinct = counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()

        n_dedicated = int(
            settings.width**2 // 2 * max(1, math.sqrt(n_tokens / _GROWTH_FROM_TOKENS))
        )
        frequent = FrequentTokens.of(
            counts, settings.max_broadcast_tokens, settings.width, n_dedicated
        )
        masses = frequent.symbol_masses(counts, settings.smoothing)
        encoded_df = _encode_texts(texts, frequent)
        init_model = partial(
            MaxEnt.untrained, masses, settings.hash_bits, frequent.parents
        )
        maxent = (
            init_model()
            if settings.shards is None
            else ShardedMaxEnt.untrained(spark, init_model, settings.shards)
        )

        tokens_per_step = n_tokens / settings.steps
        n_cores = spark.sparkContext.defaultParallelism
        n_tasks = math.ceil(
            max(
                1,
                min(n_cores, tokens_per_step / _MIN_TOKENS_PER_TASK),
                tokens_per_step / _MAX_TOKENS_PER_TASK,
            )
        )
        for iteration in range(settings.epochs * settings.steps):
            minibatch_df = encoded_df.where(F.col("step") == iteration % settings.steps)
            if settings.shards is None:
                maxent = maxent.updated(
                    *_gradient_counts(minibatch_df.coalesce(n_tasks), maxent),
                    settings.penalty,
                )
            else:
                maxent = maxent.trained_on(minibatch_df, settings.penalty)
        return cls(counts, n_tokens, n_distinct, frequent, maxent, settings.smoothing)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the log10 probability of the text. ``base_score`` is the smoothed unigram equivalent, a baseline
        for measuring the gain from context. ``n_known`` is the number of tokens seen in training.
        """
        scored_df = checkpoint_table(
            self._score_in_tasks(docs).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        rare_df = join_skewed(
            scored_df.select("row", F.inline("rare")),
            self.counts.drop("ending"),
            ["token"],
        )
        rare_sums_df = rare_df.groupBy("row").agg(
            F.sum("times").alias("n_rare_known"),
            F.sum(F.col("times") * F.log10(1 + F.col("count") / self.smoothing)).alias(
                "rare_gain"
            ),
        )
        if isinstance(self.maxent, ShardedMaxEnt):
            encoded_df = scored_df.select("row", F.col("codes").alias("text"))
            scored_df = scored_df.join(
                self.maxent.log10_probabilities(encoded_df), "row"
            )
        # Rare tokens were initially scored as out-of-vocabulary, so correct for their actual counts.
        log_counts = F.col("log_counts") + F.zeroifnull("rare_gain")
        log_total = math.log10(self.n_tokens + self.smoothing * (self.n_distinct + 1))
        return scored_df.join(rare_sums_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_frequent") + F.zeroifnull("n_rare_known")).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_symbols") - F.col("log_masses")).alias("score"),
        )

    def _score_in_tasks(self, docs: DataFrame) -> DataFrame:
        """Compute each document's map-side score terms and list its ``rare`` tokens with their frequencies.

        Sharded weights are unavailable in these tasks, so a sharded model emits ``codes`` instead of ``log_symbols``.
        """
        is_sharded = isinstance(self.maxent, ShardedMaxEnt)
        smoothing = self.smoothing
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.frequent, None if is_sharded else self.maxent)
        )
        masses = (self.maxent.blank() if is_sharded else self.maxent).masses

        def score_batch(batch: pa.RecordBatch) -> Iterator[dict]:
            (frequent, maxent), tokens = model_bc.value, tokenize(batch["text"])
            distinct_codes, counts = frequent.look_up(tokens.distinct)
            codes = distinct_codes.astype(CODE_TYPE)[tokens.places]
            offsets = lengths_to_offsets(tokens.per_text)

            def sum_per_text(distinct_values: np.ndarray) -> np.ndarray:
                return np.add.reduceat(distinct_values[tokens.places], offsets[:-1])

            text_token_keys = (
                lengths_to_indices(tokens.per_text)[0] << 32 | tokens.places
            )
            rare_keys, freqs = np.unique(
                text_token_keys[(counts == 0)[tokens.places]], return_counts=True
            )
            rare = pa.StructArray.from_arrays(
                [tokens.distinct.take(rare_keys & 2**32 - 1), freqs], ["token", "times"]
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.per_text,
                "n_frequent": sum_per_text(counts > 0),
                "log_counts": sum_per_text(np.log10(counts + smoothing)),
                "log_masses": sum_per_text(
                    np.log10(masses.take(distinct_codes % frequent.n_symbols))
                ),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_keys >> 32, np.arange(len(batch) + 1)), rare
                ),
            }
            if is_sharded:
                yield columns | {"codes": unflatten_binary(codes, offsets)}
            else:
                log_symbols = maxent.log10_probabilities(codes, tokens.per_text)
                yield columns | {
                    "log_symbols": np.add.reduceat(log_symbols, offsets[:-1])
                }

        score_ddl = (
            "n_tokens long, n_frequent long, log_counts double, log_masses double"
        )
        score_ddl += ", codes binary" if is_sharded else ", log_symbols double"
        schema = f"{docs.select('doc_id').schema.toDDL()}, {score_ddl}, rare array<struct<token: binary, times: long>>"
        return map_batches(docs.select("doc_id", text_bytes()), score_batch, schema)


def _encode_texts(texts: DataFrame, frequent: FrequentTokens) -> DataFrame:
    """Encode texts as four bytes per token and checkpoint the result to avoid re-tokenizing at each gradient step."""
    frequent_bc = texts.sparkSession.sparkContext.broadcast(frequent)

    def encode_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        tokens = tokenize(batch["text"])
        codes = frequent_bc.value.look_up(tokens.distinct)[0].astype(CODE_TYPE)[
            tokens.places
        ]
        yield {
            "step": batch["step"],
            "text": unflatten_binary(codes, lengths_to_offsets(tokens.per_text)),
        }

    return checkpoint_table(map_batches(texts, encode_batch, "step long, text binary"))


def _gradient_counts(encoded_df: DataFrame, maxent: MaxEnt) -> np.ndarray:
    """Return the observed and expected counts for every weight, summed over the encoded texts."""
    model_bc = encoded_df.sparkSession.sparkContext.broadcast(maxent)

    def accumulate_batch(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for text_slice in iter_text_slices(
            batch["text"], _TOKENS_PER_SLICE * CODE_TYPE.itemsize
        ):
            model_bc.value.add_counts(*unpack_codes(batch["text"][text_slice]), *counts)

    try:
        return sum_arrays(encoded_df, accumulate_batch, (2, *maxent.weights.shape))
    finally:
        model_bc.destroy()
