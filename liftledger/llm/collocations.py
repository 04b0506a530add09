"""Per-language collocation mining: find phrases whose words co-occur far more often than chance.

Each task splits its documents into shards and builds an FM-index per shard (see ``fm_index``). Extending intervals to
the left and right enumerates the shard's phrases and their counts in order of length. The counts are then summed
across shards (see ``lanes``).

Most phrases occur only once in a corpus, but a single shard cannot tell which. A first pass therefore counts hashes of
all phrases of up to three words and records the frequent ones in a size-bounded bitmap. Bigrams alone would not prune
enough: the larger the corpus, the more of its rare phrases consist of frequent bigrams. A shard keeps a short phrase
only if its bit is set, and a longer one only if both its prefix and its suffix were kept. Every subphrase of a frequent
phrase is frequent, so there are no false negatives. A false positive only adds a few entries, because final counts are
aggregated by the actual words rather than by hash.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from liftledger.llm.batches import (
    view_as_strings,
    flatten_binary,
    map_shards,
    text_bytes,
)
from liftledger.llm.fm_index import SEPARATOR, FMIndex, Phrases
from liftledger.llm.lanes import HashBuckets
from liftledger.llm.tables import join_lookup, checkpoint_table
from liftledger.llm.words import ascii_char_mask, split_words
from liftledger.operators.joins import join_skewed
from liftledger.operators.ranking import with_preceding_total
from liftledger.session import get_shuffle_partitions

# Phrases never span punctuation or line breaks. Within a segment, words are delimited by spaces and tabs.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = " \t"

UNDETERMINED_LANGUAGE = "und"

_TEXT_BYTES_PER_BUCKET = 16 * 2**20
_TALLIED_WORDS = 3

# An odd multiplier with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class CollocationMiner:
    """Mine collocations among phrases of 2 to ``max_words`` words that occur at least ``min_count`` times in a language.

    A candidate is dropped as a fragment if a longer candidate contains it and has at least ``fragment_percent`` percent
    of its count. Each task indexes about ``shard_bytes`` of text at a time and receives a broadcast bitmap of at most
    ``max_bitmap_bytes``; neither setting affects the results.

    The input requires ``text`` and ``lang`` columns. ASCII letters are lowercased, a null ``lang`` becomes ``und``, and
    null or empty text has no words. Long texts are not truncated, duplicate rows are counted, and occurrences may
    overlap. Other columns, including ``doc_id``, are ignored. Empty input produces an empty result.
    """

    max_words: int = 5
    min_count: int = 100
    fragment_percent: int = 100
    shard_bytes: int = 6 * 2**20
    max_bitmap_bytes: int = 16 * 2**20

    def __post_init__(self) -> None:
        if (
            self.max_words < 2
            or min(self.min_count, self.fragment_percent) < 1
            or self.max_bitmap_bytes < 8
        ):
            raise ValueError(
                "A phrase needs two words, a count and a percentage above 0, and a bitmap of 8 bytes"
            )

    def top(self, docs: DataFrame, per_language: int) -> DataFrame:
        """Return the top ``per_language`` collocations for each language, with a 1-based ``rank``.

        Ranks by descending score. Ties are broken by descending count, then by phrase in byte order.
        """
        sort_keys = [F.col("lang"), F.desc("score"), F.desc("count"), F.col("phrase")]
        scored = checkpoint_table(self.collocations(docs))
        numbered = checkpoint_table(
            with_preceding_total(scored, sort_keys, F.lit(1), "place")[0]
        )
        lang_offsets = checkpoint_table(
            numbered.groupBy("lang").agg(F.min("place").alias("first_place"))
        )
        rank = (F.col("place") - F.col("first_place") + 1).alias("rank")
        ranked = join_lookup(numbered, lang_offsets, ["lang"]).select(
            "lang", rank, *scored.drop("lang").columns
        )
        return ranked.where(F.col("rank") <= per_language)

    def collocations(self, docs: DataFrame) -> DataFrame:
        """Return each non-fragment candidate's ``lang``, ``phrase``, ``count``, weakest split and ``score``.

        Splitting a phrase after ``cut`` words gives two parts that occur ``left_count`` and ``right_count`` times among
        the language's ``language_words`` words. The score is 1000 times the ratio of the observed count to the count
        expected under independence, rounded down. The weakest split has the lowest score; ties go to the earliest.
        """
        counts = checkpoint_table(self.frequent_phrases(docs))
        candidates = join_lookup(
            self._without_fragments(counts),
            checkpoint_table(_word_counts_by_language(counts)),
            ["lang"],
        )
        words, cut = _split_words("phrase"), F.col("cut")
        splits = candidates.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
        )
        for side, part in (
            ("left", F.slice(words, 1, cut)),
            ("right", F.slice(words, cut + 1, self.max_words)),
        ):
            part_counts = counts.select(
                "lang",
                F.col("phrase").alias("part"),
                F.col("count").alias(f"{side}_count"),
            )
            with_part = splits.withColumn("part", F.array_join(part, " "))
            splits = checkpoint_table(
                join_skewed(with_part, part_counts.hint("merge"), ["lang", "part"])
            )

        observed = (
            _to_exact_decimal("count") * _to_exact_decimal("language_words") * 1000
        )
        score = F.call_function(
            "div",
            observed,
            _to_exact_decimal("left_count") * _to_exact_decimal("right_count"),
        )
        weakest_split = F.min(
            F.struct(score.alias("score"), "cut", "left_count", "right_count")
        ).alias("weakest")
        scored = splits.groupBy("lang", "phrase", "count", "language_words").agg(
            weakest_split
        )
        return scored.select(
            *(
                "lang",
                "phrase",
                "count",
                "weakest.cut",
                "weakest.left_count",
                "weakest.right_count",
            ),
            *("language_words", "weakest.score"),
        )

    def frequent_phrases(self, docs: DataFrame) -> DataFrame:
        """Return each word and ``phrase`` that reaches ``min_count`` in its ``lang``, with ``n_words`` and ``count``.

        The row for the empty phrase holds the language's total word count.
        """
        # Hex-encode the language so it contains no spaces and can serve as the first token of each phrase key.
        lang = F.hex(
            F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANGUAGE))
        )
        texts = docs.select(lang.cast("binary").alias("lang"), text_bytes())
        (total_bytes,) = texts.agg(F.zeroifnull(F.sum(F.length("text")))).first()
        buckets = HashBuckets(
            max(
                get_shuffle_partitions(docs.sparkSession),
                math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET),
            )
        )
        bitmap = docs.sparkSession.sparkContext.broadcast(
            self._bitmap_of_frequent_parts(texts, buckets)
        )

        def count_phrases(shard: _Shard) -> Iterator[Mapping]:
            results = [shard.language_totals()]
            for phrases in self._followed(
                shard,
                lambda hashes: _bitmap_contains(bitmap.value, buckets.slots(hashes)),
            ):
                results.append(
                    (
                        shard.hashes_of(phrases.words),
                        shard.spelt_out(phrases.words),
                        phrases.counts,
                    )
                )
            hashes, keys, counts = zip(*results, strict=True)
            yield buckets.deal(
                np.concatenate(hashes),
                {"key": pa.concat_arrays(keys), "count": np.concatenate(counts)},
            )

        partial_counts = self._by_shard(
            texts, count_phrases, "lane int, key array<binary>, count array<long>"
        )
        key = F.col("key")
        sep_pos = F.instr(F.col("key").cast("string"), " ")
        key_parts = {
            "lang": F.unhex(F.substr(key, F.lit(1), sep_pos - 1).cast("string")),
            "phrase": F.substr(key, sep_pos + 1),
        }
        frequent = buckets.sum(partial_counts, self.min_count).hint("rebalance")
        frequent = frequent.withColumns(
            {name: part.cast("string") for name, part in key_parts.items()}
        )
        n_words = F.when(F.col("phrase") == "", 0).otherwise(
            F.size(_split_words("phrase"))
        )
        return frequent.select("lang", "phrase", n_words.alias("n_words"), "count")

    def _followed(
        self, shard: "_Shard", may_be_frequent: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[Phrases]:
        """Yield the shard's phrases that may be frequent in the corpus, one batch per phrase length."""
        index = FMIndex.of(shard.text, self.max_words)
        phrases = index.single_words()
        for length in range(1, self.max_words + 1):
            prev_phrases = phrases
            if length > 1:
                phrases = index.right_extensions(prev_phrases)
            if length <= _TALLIED_WORDS:
                phrases = phrases.where(may_be_frequent(shard.hashes_of(phrases.words)))
            else:
                is_left_extension = np.zeros(len(index), bool)
                is_left_extension[index.left_extensions(prev_phrases).forward] = True
                phrases = phrases.where(is_left_extension[phrases.forward])
            yield phrases

    def _bitmap_of_frequent_parts(
        self, texts: DataFrame, buckets: HashBuckets
    ) -> np.ndarray:
        """Build a bitmap of the hash slots of all frequent short phrases, with about 1 bit in 64 set unless capped."""

        def count_hashes(shard: _Shard) -> Iterator[Mapping]:
            return map(
                buckets.tally, shard.running_hashes(min(_TALLIED_WORDS, self.max_words))
            )

        hash_counts = self._by_shard(texts, count_hashes, "lane int, tallies binary")
        frequent = checkpoint_table(
            buckets.frequent_slots(hash_counts, self.min_count).hint("rebalance")
        )
        bitmap = np.zeros(
            min(frequent.count() + 1, self.max_bitmap_bytes // 8), np.int64
        )
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (F.col("slot") % 64).cast("int")
        )
        indices, masks = (
            frequent.groupBy(F.shiftright("slot", 6) % len(bitmap))
            .agg(F.bit_or(bit))
            .toArrow()
            .columns
        )
        bitmap[indices.to_numpy()] = masks.to_numpy()
        return bitmap

    def _by_shard(
        self, texts: DataFrame, count_fn: Callable[["_Shard"], Iterable], schema: str
    ) -> DataFrame:
        return map_shards(
            texts, lambda batch: count_fn(_Shard.of(batch)), schema, self.shard_bytes
        )

    def _without_fragments(self, counts: DataFrame) -> DataFrame:
        """Drop fragments. Only one-word extensions need checking, since any longer containing phrase includes one."""
        words = _split_words("phrase")
        candidates = counts.where(F.col("n_words") >= 2)
        subphrases = F.array(
            *[
                F.array_join(F.slice(words, start, F.col("n_words") - 1), " ")
                for start in (1, 2)
            ]
        )
        exploded = candidates.where(F.col("n_words") > 2).select(
            "lang", F.explode(subphrases).alias("phrase"), "count"
        )
        extension_counts = exploded.groupBy("lang", "phrase").agg(
            F.max("count").alias("extended")
        )
        is_maximal = 100 * F.zeroifnull("extended") < self.fragment_percent * F.col(
            "count"
        )
        return (
            candidates.join(extension_counts, ["lang", "phrase"], "left")
            .where(is_maximal)
            .drop("extended")
        )


class _Shard(NamedTuple):
    """A batch of documents encoded as one ``text`` of (language, word) ids, with ``SEPARATOR`` after each segment."""

    text: np.ndarray
    langs: pa.Array
    spellings: pa.Array
    hashes: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Shard":
        texts = pc.ascii_lower(view_as_strings(batch["text"]))
        langs = batch["lang"].dictionary_encode()
        words, (data, offsets) = split_words(
            texts, PHRASE_DELIMITERS + WORD_DELIMITERS
        ), flatten_binary(texts)
        word_langs = np.repeat(
            langs.indices.to_numpy().astype(np.int64), words.per_text
        )
        encoded = pa.array(word_langs << 32 | words.ids).dictionary_encode()
        lang_ids, word_ids = np.divmod(encoded.dictionary.to_numpy(), 2**32)

        segment_ends = np.concatenate(
            [np.flatnonzero(ascii_char_mask(data, PHRASE_DELIMITERS)), offsets]
        )
        text = np.insert(
            encoded.indices.to_numpy() + 1,
            np.unique(np.searchsorted(words.offsets, segment_ends)),
            SEPARATOR,
        )
        hashes = (
            _hash_values(langs.dictionary)[lang_ids] * _HASH_MULTIPLIER
            + _hash_values(words.distinct)[word_ids]
        )
        return cls(
            text,
            langs.dictionary.take(lang_ids),
            words.distinct.take(word_ids).cast(pa.binary()),
            hashes,
        )

    def hashes_of(self, phrases: np.ndarray) -> np.ndarray:
        """Return a non-negative hash for each row of ids. A phrase hashes to the same value in every shard."""
        state = np.zeros(len(phrases), np.uint64)
        for ids in phrases.T:
            state = state * _HASH_MULTIPLIER + self.hashes[ids - 1]
        return (state >> np.uint64(1)).view(np.int64)

    def running_hashes(self, max_words: int) -> Iterator[np.ndarray]:
        """Yield the hash of every phrase occurrence, matching ``hashes_of``, one array per phrase length."""
        word_hashes = np.insert(self.hashes, SEPARATOR, 0)[self.text]
        is_word = self.text != SEPARATOR
        state, is_phrase = word_hashes, is_word
        for length in range(1, max_words + 1):
            yield (state[is_phrase] >> np.uint64(1)).view(np.int64)
            state = state[:-1] * _HASH_MULTIPLIER + word_hashes[length:]
            is_phrase = is_phrase[:-1] & is_word[length:]

    def spelt_out(self, phrases: np.ndarray) -> pa.Array:
        """Decode each row of ids into a phrase key: its language and words, joined by spaces."""
        words = [self.spellings.take(ids - 1) for ids in phrases.T]
        return pc.binary_join_element_wise(
            self.langs.take(phrases[:, 0] - 1), *words, b" "
        )

    def language_totals(self) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the hash, empty-phrase key and total word count of each language."""
        langs = self.langs.dictionary_encode()
        counts = np.bincount(
            langs.indices.to_numpy()[self.text[self.text != SEPARATOR] - 1]
        )
        keys = pc.binary_join_element_wise(langs.dictionary, b"", b" ")
        return _hash_values(langs.dictionary).view(np.int64), keys, counts


def _hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def _bitmap_contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return bitmap[(hashes >> 6) % len(bitmap)] >> (hashes % 64) & 1 == 1


def _split_words(col_name: str) -> Column:
    return F.split(col_name, " ")


def _to_exact_decimal(col_name: str) -> Column:
    """Cast a count column to a decimal type whose products are exact for any corpus under 10**17 words."""
    return F.col(col_name).cast("decimal(17,0)")


def _word_counts_by_language(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("n_words") == 0).select(
        "lang", F.col("count").alias("language_words")
    )
