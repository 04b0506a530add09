"""Exact token counts for a corpus, and the mapping from tokens to language model symbols.

The most frequent tokens each have a dedicated symbol. The rest are grouped by suffix, a strong signal of a word's
language and morphology. As the corpus grows, more tokens get a dedicated symbol within their group, and the remainder
share one. Frequent tokens are looked up in memory within tasks; all others stay in a DataFrame.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.llm.batches import (
    view_as_strings,
    flatten_binary,
    map_batches,
    lengths_to_indices,
)
from liftledger.llm.maxent import N_CODES, mix_hash
from liftledger.llm.tables import checkpoint_table

SUFFIX_BYTES = 3
MAX_FREQUENT_TOKEN_BYTES = 48

_BANDS_PER_DOUBLING = 8
_SLOTS_PER_TOKEN = 8


class TokenBatch(NamedTuple):
    """Dictionary-encoded tokens of a batch of texts: distinct tokens, indices into them, and token counts per text."""

    distinct: pa.Array
    places: np.ndarray
    per_text: np.ndarray


def tokenize(texts: pa.Array) -> TokenBatch:
    """Split UTF-8 texts into ASCII-lowercased words. An empty token marks the end of each text."""
    lowered = pc.ascii_lower(view_as_strings(texts))
    terminated = pc.binary_join_element_wise(
        lowered, pa.scalar("", lowered.type), pa.scalar(" ", lowered.type)
    )
    words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    encoded = words.flatten().dictionary_encode()
    return TokenBatch(
        encoded.dictionary.cast(pa.binary()),
        encoded.indices.to_numpy(),
        words.value_lengths().to_numpy(),
    )


def count_tokens(texts_df: DataFrame) -> DataFrame:
    """Return a checkpointed DataFrame of each distinct ``token`` with its ``count`` and suffix hash (``ending``)."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        tokens = tokenize(batch["text"])
        yield {
            "token": tokens.distinct,
            "ending": _suffix_hashes(tokens.distinct),
            "count": np.bincount(tokens.places),
        }

    partial_df = map_batches(
        texts_df, count_batch, "token binary, ending long, count long"
    )
    return checkpoint_table(
        partial_df.groupBy("token", "ending").agg(F.sum("count").alias("count"))
    )


@dataclass(frozen=True)
class FrequentTokens:
    """The most frequent ``tokens`` and their ``counts`` in descending order, plus the token-to-symbol mapping.

    Symbols form a tree. Of the ``width ** 2`` top-level symbols, the first ``n_own`` are single tokens and the rest
    are groups. Each further row of ``width`` symbols holds the children of its entry in ``parents``. ``own_symbols``
    are the dedicated symbols of the top-ranked tokens, and ``shared_symbols`` cover the remaining tokens of each group.
    """

    tokens: pa.Array
    counts: np.ndarray
    n_own: int
    width: int
    own_symbols: np.ndarray
    shared_symbols: np.ndarray
    parents: np.ndarray

    @classmethod
    def of(
        cls, counts_df: DataFrame, max_tokens: int, width: int, n_dedicated: int
    ) -> "FrequentTokens":
        """Collect at most ``max_tokens`` top tokens. A count histogram sets the cutoff, avoiding a global sort."""
        eligible_df = counts_df.where(F.length("token") <= MAX_FREQUENT_TOKEN_BYTES)
        band = F.floor(_BANDS_PER_DOUBLING * F.log2("count"))
        histogram = sorted(eligible_df.groupBy(band).count().collect(), reverse=True)
        n_bands = np.searchsorted(
            np.cumsum([size for _, size in histogram]), max_tokens, side="right"
        )
        frequent_df = eligible_df.where(
            band.isin([band_id for band_id, _ in histogram[:n_bands]])
        ).select("token", "count")
        table = frequent_df.toArrow().sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        tokens = table["token"].combine_chunks().cast(pa.binary())
        return cls.arranged(tokens, table["count"].to_numpy(), width, n_dedicated)

    @classmethod
    def arranged(
        cls, tokens: pa.Array, counts: np.ndarray, width: int, n_dedicated: int
    ) -> "FrequentTokens":
        """Assign a dedicated symbol to each of the first ``n_dedicated`` tokens, subdividing groups as needed."""
        n_own = min(len(tokens), width**2 // 2)
        own_symbols = np.arange(min(len(tokens), n_dedicated))
        shared_symbols = np.arange(n_own, width**2)
        parents = []
        groups = _suffix_hashes(tokens[: len(own_symbols)])[n_own:] % len(
            shared_symbols
        )
        for group in np.unique(groups):
            ranks = n_own + np.flatnonzero(groups == group)
            free_symbols = deque([shared_symbols[group]])
            while len(free_symbols) <= len(ranks):
                first_child = width * (width + len(parents))
                parents.append(free_symbols.popleft())
                free_symbols.extend(range(first_child, first_child + width))
            shared_symbols[group] = free_symbols.popleft()
            own_symbols[ranks] = list(free_symbols)[: len(ranks)]
        return cls(
            tokens,
            counts,
            n_own,
            width,
            own_symbols,
            shared_symbols,
            np.array(parents, np.int64),
        )

    @property
    def n_symbols(self) -> int:
        return self.width * (self.width + len(self.parents))

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's code (its symbol combined with a hash of its bytes) and count (0 if not frequent)."""
        hashes = _token_hashes(tokens)
        ranks = self._ranks(tokens, hashes)
        symbols = self.shared_symbols[_suffix_hashes(tokens) % len(self.shared_symbols)]
        has_own_symbol = ranks < len(self.own_symbols)
        symbols[has_own_symbol] = self.own_symbols[ranks[has_own_symbol]]
        codes = symbols + self.n_symbols * (hashes % (N_CODES // self.n_symbols))
        return codes, np.append(self.counts, 0)[ranks]

    def symbol_masses(self, counts_df: DataFrame, smoothing: float) -> np.ndarray:
        """Return smoothed token counts per symbol, in rows of ``width``. Shared symbols include one unseen token."""
        masses = np.zeros(self.n_symbols)
        n_shared = len(self.shared_symbols)
        group_stats = (
            counts_df.groupBy(F.col("ending") % n_shared)
            .agg(F.sum("count"), F.count("*"))
            .collect()
        )
        totals = np.zeros((2, n_shared), np.int64)
        for group, n_occurrences, n_distinct in group_stats:
            totals[:, group] = n_occurrences, n_distinct

        own_counts = self.counts[: len(self.own_symbols)]
        own_groups = _suffix_hashes(self.tokens[: len(own_counts)]) % n_shared
        np.subtract.at(totals[0], own_groups, own_counts)
        np.subtract.at(totals[1], own_groups, 1)
        masses[self.own_symbols] = own_counts + smoothing
        masses[self.shared_symbols] = totals[0] + smoothing * (totals[1] + 1)
        rows = masses.reshape(-1, self.width)
        for parent, row in zip(self.parents[::-1], rows[::-1]):
            masses[parent] = row.sum()
        return rows

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash table of token ranks, built once per worker, plus the few ranks displaced by collisions."""
        ranks = np.arange(len(self.tokens), dtype=np.int32)
        slots = np.full(
            2 ** (_SLOTS_PER_TOKEN * len(ranks)).bit_length(), len(ranks), np.int32
        )
        slot_indices = _token_hashes(self.tokens) & len(slots) - 1
        slots[slot_indices] = ranks
        return slots, ranks[slots[slot_indices] != ranks]

    def _ranks(self, tokens: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each token's frequency rank, verified by exact comparison, or ``len(self.tokens)`` if not found."""
        (slots, displaced), not_found = self._index, len(self.tokens)
        ranks = slots[hashes & len(slots) - 1]
        hits = np.flatnonzero(ranks < not_found)
        collisions = hits[
            pc.not_equal(tokens.take(hits), self.tokens.take(ranks[hits])).to_numpy(
                zero_copy_only=False
            )
        ]
        indices = pc.index_in(
            tokens.take(collisions), self.tokens.take(displaced)
        ).fill_null(len(displaced))
        ranks[collisions] = np.append(displaced, not_found)[indices.to_numpy()]
        return ranks


def _token_hashes(tokens: pa.Array) -> np.ndarray:
    data, offsets = flatten_binary(tokens)
    positions = lengths_to_indices(np.diff(offsets))[1].astype(np.uint64) + np.uint64(1)
    prefix_sums = np.r_[np.uint64(0), np.cumsum(mix_hash(positions, data, positions))]
    return (np.diff(prefix_sums[offsets]) >> np.uint64(32)).astype(np.int64)


def _suffix_hashes(tokens: pa.Array) -> np.ndarray:
    data, offsets = flatten_binary(tokens)
    padded = np.r_[np.zeros(SUFFIX_BYTES, np.uint8), data]
    suffixes = np.zeros(len(tokens), np.int64)
    for i in range(1, SUFFIX_BYTES + 1):
        suffixes = suffixes << 8 | padded[offsets[1:] + SUFFIX_BYTES - i] * (
            np.diff(offsets) >= i
        )
    return suffixes * 0x9E3779B1 >> 16
