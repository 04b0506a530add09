"""Helpers for running NumPy and Arrow code inside Spark tasks on size-bounded slices."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftledger.llm.text import document_text
from liftledger.sources.workspace import ship_package

# Intermediate arrays are a few dozen times the size of their input text, so this bounds a Python worker's memory.
SLICE_BYTES = 2 * 2**20

_SUMS_PER_ROW = 32


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes, the format that tasks receive."""
    return document_text().cast("binary").alias("text")


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over slices of whole texts, each exceeding ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and each value's start offset followed by the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` into binary values at the given element offsets. Inverse of ``flatten_binary``."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def view_as_strings(values: pa.Array) -> pa.Array:
    """View binary values as unvalidated strings, rebased to offset 0 as some Arrow ASCII functions require."""
    return unflatten_binary(*flatten_binary(values)).view(pa.large_string())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert consecutive run lengths to each element's run index and position within its run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def per_text(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | None = None,
) -> Column:
    """Apply ``func`` as an Arrow UDF to UTF-8 slices of ``text_col`` (default: document text), one value per row."""
    ship_package(spark)

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )

    input_col = (
        text_bytes()
        if text_col is None
        else F.coalesce(text_col, F.lit("")).cast("binary")
    )
    # Mark the UDF nondeterministic, or Spark would evaluate it a second time in any filter on its result.
    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()(input_col)


def map_batches(
    df: DataFrame, transform: Callable[[pa.RecordBatch], Iterable[Mapping]], schema: str
) -> DataFrame:
    """Map each batch to zero or more column dicts. Batches with a ``text`` column are split by ``iter_text_slices``."""
    return map_shards(df, transform, schema, shard_bytes=0)


def map_shards(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[Mapping]],
    schema: str,
    shard_bytes: int,
) -> DataFrame:
    """Like ``map_batches``, but first coalesce each task's slices into batches of about ``shard_bytes``."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(_slice_batches(batches), shard_bytes):
            for columns in transform(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(transform_partition, spark_schema)


def sum_arrays(
    df: DataFrame,
    add_batch: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum a fixed-shape array over a table. Each task accumulates a partial sum, and Spark aggregates the results."""
    ship_package(df.sparkSession)
    size = math.prod(shape)
    sum_cols = [f"sum_{col_idx}" for col_idx in range(_SUMS_PER_ROW)]
    padded_shape = (math.ceil(size / _SUMS_PER_ROW), _SUMS_PER_ROW)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(padded_shape)
        for batch in _slice_batches(batches):
            add_batch(batch, sums.reshape(-1)[:size].reshape(shape))
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        for row_indices in np.array_split(
            nonzero_rows, len(nonzero_rows) * sums[0].nbytes // SLICE_BYTES + 1
        ):
            yield pa.record_batch(
                [row_indices, *np.ascontiguousarray(sums[row_indices].T)],
                ["place", *sum_cols],
            )

    partial_sums_df = df.mapInArrow(
        sum_partition,
        ", ".join(["place long", *(f"{name} double" for name in sum_cols)]),
    )
    row_indices, *columns = (
        partial_sums_df.groupBy("place").sum(*sum_cols).toArrow().columns
    )
    total = np.zeros(padded_shape)
    total[row_indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in columns]
    )
    return total.reshape(-1)[:size].reshape(shape)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if "text" in batch.schema.names:
            yield from (
                batch[text_slice] for text_slice in iter_text_slices(batch["text"])
            )
        elif batch.num_rows:
            yield batch
        # Python workers are reused across tasks and would otherwise hold on to their peak memory allocation.
        pa.default_memory_pool().release_unused()


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffered = [first_batch]
        buffered_bytes = first_batch.nbytes
        while (
            buffered_bytes < min_bytes
            and (next_batch := next(batches, None)) is not None
        ):
            buffered.append(next_batch)
            buffered_bytes += next_batch.nbytes
        yield pa.concat_batches(buffered) if len(buffered) > 1 else first_batch
