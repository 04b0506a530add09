"""Semi-join with a Bloom filter that drops most non-matching rows before the shuffle.

Uses a blocked Bloom filter (Putze, Sanders and Singler 2007): each join key hashes to one 64-bit word and sets a few
bits in it. The filter is a regular DataFrame of words, built with an aggregation and probed with a broadcast join,
so it runs entirely in the JVM.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftledger.operators.joins import join_skewed
from liftledger.sources.workspace import materialize

# These settings give a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
BITS_PER_KEY = 5

# Cap the filter at 16 MB. Further keys raise the false positive rate until the filter is not worth broadcasting.
MAX_WORDS = 2**21
MAX_KEYS_PER_WORD = 24


def bloom_semi_join(df: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is in ``wanted``, as a left semi-join would. Null keys never match."""
    keys = materialize(wanted.select(*on).dropna().distinct())
    return join_skewed(apply_bloom_filter(df, keys, on), keys, on, "left_semi")


def apply_bloom_filter(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return all rows whose join key is in the distinct ``keys``, plus false positives. Key types must match."""
    if df.select(*on).dtypes != keys.select(*on).dtypes:
        raise ValueError(
            "Keys of different types have different hashes; cast them to one type first"
        )
    num_keys = keys.count()
    if num_keys > MAX_WORDS * MAX_KEYS_PER_WORD:
        return df
    key_hash = F.col("_hash")
    word_index = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % min(
        num_keys // KEYS_PER_WORD + 1, MAX_WORDS
    )
    mask = reduce(
        Column.bitwiseOR,
        [_bit_mask(F.shiftright(key_hash, 6 * i)) for i in range(BITS_PER_KEY)],
    )
    hashes_by_word = keys.select(F.xxhash64(*on).alias("_hash")).groupBy(
        word_index.alias("_word")
    )
    bloom_filter = F.broadcast(hashes_by_word.agg(F.bit_or(mask).alias("_bits")))
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return (
        df.withColumn("_hash", F.xxhash64(*on))
        .join(bloom_filter, might_contain, "left_semi")
        .drop("_hash")
    )


def _bit_mask(hash_bits: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), hash_bits.bitwiseAND(63).cast("int")
    )
