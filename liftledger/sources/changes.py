"""Append-only change logs that readers merge with a standard aggregation.

Each change set is written by a single Parquet job and becomes visible once Spark writes its ``_SUCCESS`` marker::

    <log>/change=0/attempt=3fa85f64/*.parquet
    <log>/change=1/attempt=9c1e07b2/*.parquet

Files are never rewritten or deleted. Concurrent writers are not supported.
"""

from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from liftledger.sources.files import Location

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class ChangeLog:
    """A log of change sets with consecutive versions starting at 0. All share the schema of the first."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)

    def append(self, version: int, df: DataFrame) -> None:
        """Append a change set atomically. Already committed versions are skipped, so batch replays are idempotent."""
        if self._committed(version):
            return
        if version:
            self._folder(version - 1)
            df = df.to(self._schema)
        attempt_dir = self.root / f"change={version}/attempt={uuid4().hex[:8]}"
        df.write.option(_SUCCESS_MARKER_CONF, True).parquet(attempt_dir.path)

    def folders(self) -> list[str]:
        """Return the committed change set paths in order. Raise on a version gap, which would corrupt aggregates."""
        committed_paths = self._committed("*")
        return [
            committed_paths.get(version) or self._folder(version)
            for version in range(len(committed_paths))
        ]

    def read(self, num_sets: int | None = None) -> DataFrame:
        """Read the first ``num_sets`` change sets, or all by default. Later appends do not affect the result."""
        return self._rows_in(self.folders()[:num_sets])

    def read_set(self, version: int) -> DataFrame:
        """Read a single change set. A negative ``version`` indexes from the end."""
        return self._rows_in(
            [self._folder(version)] if version >= 0 else self.folders()[version:][:1]
        )

    @cached_property
    def _schema(self) -> StructType:
        return self.spark.read.parquet(self._folder(0)).schema

    def _rows_in(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _folder(self, version: int) -> str:
        committed_paths = self._committed(version)
        if not committed_paths:
            raise FileNotFoundError(
                f"{self.root.path} lacks its set of changes number {version}"
            )
        return committed_paths[version]

    def _committed(self, version: int | str) -> dict[int, str]:
        markers = self.root.glob(f"change={version}/attempt=*/_SUCCESS")
        return {
            int(path.split("/")[-3].removeprefix("change=")): path.removesuffix(
                "/_SUCCESS"
            )
            for path in markers
        }
