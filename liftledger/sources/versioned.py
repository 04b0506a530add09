"""Versioned result tables with atomic updates on plain Parquet files.

Overwriting a Parquet directory deletes before it writes, so a job that fails midway loses data. Instead, every
update writes to a new directory and then commits a small manifest listing the current partition directories::

    <table>/v000001-3fa85f64/part=7/*.parquet
    <table>/v000002-9c1e07b2/part=7/*.parquet
    <table>/_versions/000002.json

Each update is therefore committed atomically, along with metadata (``notes``) recording what it applied.
Nothing is ever deleted; ``superseded`` lists what a retention job may remove. Concurrent writers are not supported.
"""

from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftledger.errors import SchemaError
from liftledger.sources.files import Location
from liftledger.sources.small import collect_bounded, create_local_dataframe

MIN_BUCKETS = 8
MAX_BUCKETS = 16_384
BYTES_PER_BUCKET = 512 * 2**20


@dataclass(frozen=True)
class BucketSpec:
    """Assigns rows to ``count`` buckets by a hash of ``key`` or, for a single integer key, by ranges of width ``run``."""

    key: list[str]
    count: int = MIN_BUCKETS
    run: int | None = None

    def partition(self) -> Column:
        bucket_key = (
            F.call_function("div", F.col(*self.key), F.lit(self.run))
            if self.run
            else F.xxhash64(*self.key)
        )
        return F.pmod(bucket_key, self.count)


def estimate_bucket_count(source: Location) -> int:
    """Estimate the bucket count for a derived table from the size of its source files."""
    return min(MAX_BUCKETS, max(MIN_BUCKETS, source.size() // BYTES_PER_BUCKET))


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version: partition directories, schema and commit metadata."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    schema: dict[str, Any] | None = None
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A table whose partitions are overwritten atomically.

    ``partition`` is a non-null integer or date expression, or a ``BucketSpec``. A spec applies only to a new table;
    an existing table keeps its stored spec. If omitted, the table is unpartitioned and every write is a full overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | BucketSpec | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        manifest_files = (self.root / "_versions").names()
        version_numbers = [
            int(name.removesuffix(".json"))
            for name in manifest_files
            if name.endswith(".json")
        ]
        self.version = (
            self._load(max(version_numbers)) if version_numbers else TableVersion()
        )
        if isinstance(partition, BucketSpec):
            partition = BucketSpec(
                **self.version.notes.setdefault("buckets", asdict(partition))
            ).partition()
        self._partition = partition

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    def paths(self, partitions: Iterable[Any] | None = None) -> list[str]:
        """Return the directories of the given partitions (default: all)."""
        partition_dirs = self.version.folders
        selected = (
            partition_dirs
            if partitions is None
            else sorted(set(map(str, partitions)) & set(partition_dirs))
        )
        return [f"{self.root.path}/{partition_dirs[name]}" for name in selected]

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the given partitions (default: all). The result is a snapshot, unaffected by later updates."""
        if not self.exists:
            raise FileNotFoundError(f"Nothing has been written to {self.root.path}")
        schema = StructType.fromJson(self.version.schema)
        paths = self.paths(partitions)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )

    def partitions_of(self, df: DataFrame, *agg_exprs: Column) -> dict[str, Row]:
        """Return the row count (``rows``) and any extra aggregates for each table partition present in ``df``."""
        stats_df = df.groupBy(self._partition).agg(
            F.count("*").alias("rows"), *agg_exprs
        )
        return {str(row[0]): row for row in collect_bounded(stats_df, "partitions")}

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Any] = (),
        *,
        rebalance: bool = True,
        **notes: Any,
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop any listed in ``partitions`` that it has no rows for.

        With ``rebalance=False``, each task writes its own rows directly, which avoids a shuffle.
        """
        dropped_partitions = set(map(str, partitions))
        retained_dirs = {
            name: path
            for name, path in self.version.folders.items()
            if name not in dropped_partitions
        }
        if retained_dirs:
            df = self._in_stored_types(df)
        partition_dirs = retained_dirs | self._write_partitions(df, rebalance)
        version = TableVersion(
            self.version.number + 1,
            partition_dirs,
            df.schema.jsonValue(),
            self.version.notes | notes,
        )
        self._version_file(version.number).create_json(asdict(version))
        self.version = version

    def superseded(self) -> list[str]:
        """Return the directories that the current version no longer references, which a retention job may remove."""
        active_dirs = {path.split("/")[0] for path in self.version.folders.values()}
        return [
            f"{self.root.path}/{name}"
            for name in self.root.names()
            if name[0] == "v" and name not in active_dirs
        ]

    def _in_stored_types(self, df: DataFrame) -> DataFrame:
        """Cast to the stored schema. Old and new files must share one schema, but each sum widens decimal precision."""
        stored_schema = StructType.fromJson(self.version.schema)
        if sorted(df.columns) != sorted(stored_schema.names):
            raise SchemaError(
                f"{self.root.path} has the columns {stored_schema.names}, not {df.columns}"
            )
        return df.select(
            [
                F.col(column.name).cast(column.dataType.simpleString())
                for column in stored_schema
            ]
        )

    def _write_partitions(self, df: DataFrame, rebalance: bool) -> dict[str, str]:
        version_dir = f"v{self.version.number + 1:06d}-{uuid4().hex[:8]}"
        if self._partition is None:
            df.write.parquet((self.root / version_dir).path)
            return {"all": version_dir}
        partitioned_df = df.withColumn("part", self._partition)
        # Rebalancing limits the file count for small partitions and splits large ones across several tasks.
        output_df = (
            partitioned_df.hint("rebalance", "part") if rebalance else partitioned_df
        )
        output_df.write.parquet((self.root / version_dir).path, partitionBy="part")
        written_dirs = [
            name
            for name in (self.root / version_dir).names()
            if name.startswith("part=")
        ]
        return {
            name.removeprefix("part="): f"{version_dir}/{name}" for name in written_dirs
        }

    def _load(self, version_number: int) -> TableVersion:
        manifest = self._version_file(version_number).read_json()
        return TableVersion(
            version_number, manifest["folders"], manifest["schema"], manifest["notes"]
        )

    def _version_file(self, version_number: int) -> Location:
        return self.root / f"_versions/{version_number:06d}.json"
