"""Distributed vector sums, used to compute the sufficient statistics for least squares.

Each task reduces its Arrow batches to a few vectors whose length depends only on the model, and Spark sums
these partial results. Folds, resamples and campaigns are grouping keys in a single pass rather than separate passes.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftledger.errors import SizeLimitError
from liftledger.session import get_shuffle_partitions
from liftledger.sources.workspace import ship_package

# Above this many shuffle partitions, use two-stage aggregation so that no task has to read every partial sum.
MERGE_LANES = 256

# Maximum number of values that a task accumulates at a time (128 MB).
MAX_SUMS_PER_PASS = 2**24

# Maximum length of a single vector to sum and collect (1 GB, or all pairs of 11,585 dates or cities).
MAX_SUMS_PER_KEY = 2**27


def plan_passes(vector_lengths: Mapping[int, int]) -> list[list[int]]:
    """Group campaigns into one or more passes so that each pass's total vector length fits in a task."""
    passes, pass_size = [[]], 0
    for key, length in vector_lengths.items():
        if length > MAX_SUMS_PER_KEY:
            raise SizeLimitError(
                f"The model of campaign {key} needs {length:,} sums; at most {MAX_SUMS_PER_KEY:,} fit"
            )
        if passes[-1] and pass_size + length > MAX_SUMS_PER_PASS:
            passes, pass_size = [*passes, []], 0
        passes[-1].append(key)
        pass_size += length
    return passes


def sum_vectors(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
) -> DataFrame:
    """Sum the vectors that ``batch_fn`` yields for each batch, returning one ``total`` per ``key``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for key, vector in batch_fn(batch):
                totals[key] = totals.get(key, 0.0) + vector
        for key, total in totals.items():
            yield pa.record_batch(
                {
                    "key": [int(key)],
                    "total": pa.ListArray.from_arrays([0, total.size], total),
                }
            )

    ship_package(df.sparkSession)
    partial_df = df.mapInArrow(aggregate_partition, "key bigint, total array<double>")
    partial_df = partial_df.withColumn("total", array_to_vector(F.col("total")))
    sum_expr = Summarizer.sum(F.col("total")).alias("total")
    if get_shuffle_partitions(df.sparkSession) > MERGE_LANES:
        partial_df = (
            partial_df.withColumn("lane", F.spark_partition_id() % MERGE_LANES)
            .groupBy("key", "lane")
            .agg(sum_expr)
        )
    return (
        partial_df.groupBy("key")
        .agg(sum_expr)
        .withColumn("total", vector_to_array(F.col("total")))
    )


def vectors_by_key(totals: pa.RecordBatch | pa.Table) -> dict[int, np.ndarray]:
    """Convert the output rows of ``sum_vectors`` to a mapping from key to NumPy array."""
    return {
        key.as_py(): total.values.to_numpy()
        for key, total in zip(totals["key"], totals["total"], strict=True)
    }


def split_batch_by_key(
    batch: pa.RecordBatch, name: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Group a batch by the column ``name``, yielding each distinct key with its rows."""
    return (
        (key, batch.filter(pc.equal(batch[name], key)))
        for key in batch[name].unique().to_pylist()
    )


def to_double_array(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Return a numeric column of a batch as a float64 NumPy array."""
    return batch[name].cast(pa.float64()).to_numpy(zero_copy_only=False)
