"""Join helpers that handle data skew."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from liftledger.functions.columns import constant
from liftledger.operators.ranking import deduplicate_by_key
from liftledger.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20

# Lookup tables with at most this many small rows are collected without a separate size check.
FEW_ROWS = 4_096

# Any key outside the top MAX_HOT_KEYS accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
HOT_KEY_SAMPLE = 0.01
ROWS_PER_PIECE = 10_000

_LEFT_DRIVEN_JOINS = ("inner", "left", "left_semi", "left_anti")


def join_small(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join to a lookup table. If it is too large, use ``join_skewed``, or a regular join for streams."""
    lookup_table = _collect_if_broadcastable(right)
    if lookup_table is not None:
        return left.join(
            F.broadcast(left.sparkSession.createDataFrame(lookup_table, right.schema)),
            list(on),
            how,
        )
    if left.isStreaming:
        return left.join(right, list(on), how)
    return join_skewed(left, right, on, how)


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join two large tables using salting, where ``left`` may have hot keys and ``right`` has few rows per key.

    Rows with a hot key, including null, are split into salt buckets, and the matching ``right`` rows are replicated
    once per bucket. Hot keys are detected from a sample of ``probe``, which defaults to ``left``. Sampling only
    affects partitioning: the result is always the same as a regular join.
    """
    if how not in _LEFT_DRIVEN_JOINS:
        raise ValueError(
            f"A salted join must be one of {_LEFT_DRIVEN_JOINS}, not {how!r}"
        )
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(left.schema[name].dataType) for name in on]
    )
    hot_keys = _find_hot_keys(left if probe is None else probe, key_hash)
    if not hot_keys:
        return left.join(right, list(on), how)

    buckets_by_key = F.map_from_arrays(
        constant(list(hot_keys), "array<bigint>"),
        constant(list(hot_keys.values()), "array<int>"),
    )
    num_buckets = F.when(
        key_hash.isin(list(hot_keys)), buckets_by_key[key_hash]
    ).otherwise(1)
    # Salt with the partition ID too, to spread duplicate rows. Unlike a row number, it is stable across task retries.
    hashable_columns = [
        left[f"`{field.name}`"] for field in left.schema if _is_hashable(field.dataType)
    ]
    salted_left = left.withColumn(
        "_piece", F.pmod(F.hash(*hashable_columns, F.spark_partition_id()), num_buckets)
    )
    replicated_right = right.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_left.join(replicated_right, [*on, "_piece"], how).drop("_piece")


def _collect_if_broadcastable(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` if it is within the broadcast limits; otherwise return None.

    Sizes are computed on the executors, so an oversized table is never collected to the driver.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string"))
    row_limit = min(FEW_ROWS, MAX_BROADCAST_ROWS)
    is_small_row = row_bytes <= MAX_BROADCAST_BYTES // row_limit
    masked_columns = [
        F.when(is_small_row, df[i]).alias(name) for i, name in enumerate(df.columns)
    ]
    head = df.select(is_small_row, *masked_columns).limit(row_limit + 1).toArrow()
    if len(head) <= row_limit and all(head.column(0).to_pylist()):
        return head.remove_column(0)
    sizes_df = df.select(row_bytes.alias("size")).limit(MAX_BROADCAST_ROWS + 1)
    num_rows, total_bytes = sizes_df.agg(F.count("*"), F.sum("size")).first()
    return (
        df.toArrow()
        if num_rows <= MAX_BROADCAST_ROWS and (total_bytes or 0) <= MAX_BROADCAST_BYTES
        else None
    )


def _is_hashable(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_hashable(field.dataType) for field in kind)
    if isinstance(kind, ArrayType):
        return _is_hashable(kind.elementType)
    return not isinstance(kind, MapType | VariantType)


def _find_hot_keys(df: DataFrame, key: Column) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets, most frequent key first."""
    samples_per_bucket = ROWS_PER_PIECE * HOT_KEY_SAMPLE
    key_counts = (
        df.sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy(key)
        .count()
        .where(F.col("count") > samples_per_bucket)
    )
    top_keys = key_counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    max_buckets = 8 * get_shuffle_partitions(df.sparkSession)
    return {
        key_hash: min(max_buckets, math.ceil(count / samples_per_bucket))
        for key_hash, count in top_keys
    }


def join_deduplicated(
    left: DataFrame, right: DataFrame | None, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Deduplicate ``right`` on the join key before joining, so the join cannot fan out.

    The first row per key in ascending order, nulls last, is kept. Null keys never match.
    If ``right`` is None, ``left`` is returned unchanged.
    """
    if right is None:
        return left
    return join_small(
        left, deduplicate_by_key(right.dropna(subset=list(on)), on), on, how
    )


def join_date_ranges(
    daily_df: DataFrame,
    ranges_df: DataFrame,
    first_day: Column,
    last_day: Column,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each row of ``daily_df`` to the rows of the small table ``ranges_df`` whose range contains its ``date``.

    Each range is exploded into one row per month it overlaps, which turns the range join into an equi-join.
    """
    months = F.sequence(
        F.trunc(first_day, "month"), last_day, F.expr("INTERVAL 1 MONTH")
    )
    monthly_ranges = ranges_df.where(first_day <= last_day).withColumn(
        "_month", F.explode(months)
    )
    joined_df = join_small(
        daily_df.withColumn("_month", F.trunc("date", "month")),
        monthly_ranges,
        [*on, "_month"],
    )
    return joined_df.where(F.col("date").between(first_day, last_day)).drop("_month")
