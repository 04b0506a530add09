"""Aggregate counts across tasks when most keys are rare and map-side aggregation saves little.

Each task hash-partitions its counts into buckets (the ``lane`` column) and emits one row of arrays per bucket. This
avoids a Spark hash table entry and a shuffle record for every count. Each bucket is then aggregated batch by batch, so
a task holds only the distinct keys of one bucket, even when there are hot keys.

When an upper bound is sufficient, hashes are counted by hash table *slot* instead, using four bytes per slot.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import StructField, StructType

from liftledger.llm.batches import unflatten_binary, flatten_binary
from liftledger.session import get_shuffle_partitions

_MIN_ROWS_PER_MERGE = 2**20

# A packed counter holds the slot's index within its bucket, followed by its count. Counts saturate at the maximum.
_SLOT_BITS, _COUNT_BITS = 24, 8
_SATURATED_COUNT = 2**_COUNT_BITS - 1


@dataclass(frozen=True)
class HashBuckets:
    """Hash partitioning into ``count`` buckets. Use enough buckets that each one's distinct keys fit in a task."""

    count: int

    def deal(
        self, hashes: np.ndarray, columns: Mapping[str, np.ndarray | pa.Array]
    ) -> dict[str, pa.Array]:
        """Partition entries by hash within a task. Return one row per non-empty bucket, with one array per column."""
        buckets, order = np.divmod(
            np.sort(hashes % self.count << 32 | np.arange(len(hashes))), 2**32
        )
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        offsets = np.append(starts, len(order))
        arrays = {
            name: pa.ListArray.from_arrays(offsets, values.take(order))
            for name, values in columns.items()
        }
        return {"lane": buckets[starts], **arrays}

    def sum(self, bucketed_df: DataFrame, min_count: int) -> DataFrame:
        """Sum ``count`` by key over the output of ``deal``, keeping totals of at least ``min_count``.

        All columns other than ``lane`` and ``count`` form the key.
        """
        schema = StructType(
            [
                StructField(field.name, field.dataType.elementType)
                for field in bucketed_df.drop("lane").schema
            ]
        )
        names = schema.names

        def merge_counts(tables: list[pa.Table]) -> pa.Table:
            groups = pa.concat_tables(tables).group_by(
                [name for name in names if name != "count"], use_threads=False
            )
            return (
                groups.aggregate([("count", "sum")])
                .rename_columns({"count_sum": "count"})
                .select(names)
            )

        def sum_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = []
            for batch in batches:
                tables.append(pa.table({name: batch[name].flatten() for name in names}))
                if sum(map(len, tables[1:])) > max(len(tables[0]), _MIN_ROWS_PER_MERGE):
                    tables = [merge_counts(tables)]
            totals = merge_counts(tables)
            yield from totals.filter(
                pc.greater_equal(totals["count"], min_count)
            ).to_batches()

        return self._grouped(bucketed_df).applyInArrow(sum_bucket, schema)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to its slot. Each bucket owns a contiguous range of slots."""
        return hashes % (self.count << _SLOT_BITS)

    def tally(self, hashes: np.ndarray) -> dict[str, pa.Array]:
        """Count hashes by slot within a task. Return one row per non-empty bucket, with counters in ``tallies``."""
        slots, counts = np.unique(self.slots(hashes), return_counts=True)
        offsets = np.unique(
            np.searchsorted(slots, np.arange(self.count + 1) << _SLOT_BITS)
        )
        counters = slots.astype(np.uint32) << _COUNT_BITS | np.minimum(
            counts, _SATURATED_COUNT
        ).astype(np.uint32)
        return {
            "lane": slots[offsets[:-1]] >> _SLOT_BITS,
            "tallies": unflatten_binary(counters, offsets),
        }

    def frequent_slots(self, counters_df: DataFrame, min_count: int) -> DataFrame:
        """Return the ``slot`` of every hash that occurs at least ``min_count`` times, given the output of ``tally``.

        The result may include a few false positives.
        """

        def find_frequent_slots(table: pa.Table) -> pa.Table:
            counters = np.concatenate(
                [flatten_binary(chunk)[0] for chunk in table["tallies"].chunks]
            ).view(np.uint32)
            counters.sort()
            slots = counters >> _COUNT_BITS
            counts = counters.astype(np.uint8)
            run_ends = np.flatnonzero(np.append(slots[:-1] != slots[1:], True))
            totals = np.diff(np.cumsum(counts, dtype=np.int64)[run_ends], prepend=0)
            frequent = slots[
                run_ends[(totals >= min_count) | (counts[run_ends] == _SATURATED_COUNT)]
            ]
            return pa.table(
                {
                    "slot": table["lane"][0].as_py() << _SLOT_BITS
                    | frequent.astype(np.int64)
                }
            )

        return self._grouped(counters_df).applyInArrow(find_frequent_slots, "slot long")

    def _grouped(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(
            min(self.count, get_shuffle_partitions(df.sparkSession)), "lane"
        ).groupBy("lane")
