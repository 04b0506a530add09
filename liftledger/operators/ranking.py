"""Deduplication, running totals and top-N ranking without sorting a whole table or hot key in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftledger.functions.columns import constant
from liftledger.sources.workspace import materialize


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], newest: str | None = None
) -> DataFrame:
    """Keep one complete row per key.

    If ``newest`` is given, keep the row with the latest value in that column. Ties are broken by the remaining columns
    in schema order, ascending with nulls last, so the result does not depend on duplicates or input order. Spark also
    applies the one-row-per-key limit before the shuffle, so each task emits only one row for a hot key.
    """
    sort_order = [
        F.asc_nulls_last(name) for name in rows.columns if name not in (*keys, newest)
    ]
    if newest:
        sort_order.insert(0, F.desc_nulls_last(newest))
    if not sort_order:
        return rows.distinct()
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_order))
    return (
        rows.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def with_preceding_total(
    rows: DataFrame, order: Sequence[Column], count: Column, into: str
) -> tuple[DataFrame, int]:
    """Add the exclusive running total of the integer column ``count`` as ``into``, and also return the grand total.

    With a count of 1, this gives each row's zero-based index. Rows are range-partitioned, and each partition's running
    total is offset by the sum of the preceding partitions. ``order`` must not contain ties.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )
    partition_totals = dict(
        partitioned_df.groupBy("_slice").agg(F.sum(count)).collect()
    )
    offsets = list(
        accumulate(
            (
                partition_totals.get(i, 0)
                for i in range(max(partition_totals, default=0) + 1)
            ),
            initial=0,
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_total = (
        constant(offsets, "array<bigint>")[F.col("_slice")]
        + F.sum(count).over(running_window)
        - count
    )
    return partitioned_df.withColumn(into, preceding_total).drop("_slice"), offsets[-1]


def rank_top_n(
    rows: DataFrame, sort_columns: Sequence[Column], count: int, into: str
) -> DataFrame:
    """Return the first ``count`` rows in ascending order of ``sort_columns``, with a 1-based rank in ``into``."""
    top_df = rows.orderBy(*sort_columns).limit(count)
    sorted_rows = F.sort_array(
        F.collect_list(
            F.struct(F.struct(*sort_columns), F.struct(*rows.columns).alias("row"))
        )
    )
    ranked_df = top_df.agg(sorted_rows.alias("best")).select(
        F.posexplode("best.row").alias("position", "row")
    )
    return ranked_df.select((F.col("position") + 1).alias(into), "row.*")
