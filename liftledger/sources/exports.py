"""CSV and Parquet exports, stored as plain directories that any tool can read::

    <folder>/export_version=1/part-*.parquet

Exports are idempotent: exporting the same rows again writes nothing, so rerunning a job creates no duplicates. The
library never deletes data: changed data is written as the next ``export_version``, which ``read_export`` then returns.
Other tools see the version as a partition column and should filter on its maximum value.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftledger.functions.columns import checksum
from liftledger.sources.files import Location
from liftledger.sources.workspace import materialize

log = logging.getLogger(__name__)

_VERSION_PREFIX = "export_version="

# This file is written last, so it also serves as the version's commit marker.
_SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its write and read options."""

    name: str
    write_options: Mapping[str, str | int] = field(default_factory=dict)
    read_options: Mapping[str, str | int] = field(default_factory=dict)


_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Null is written as an empty field and an empty string as "". Spark reads both as null unless nullValue is a string
# that never occurs in the data, so the reader uses a random one.
CSV = FileFormat(
    "csv",
    write_options=_CSV_DIALECT,
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    },
)
PARQUET = FileFormat("parquet")
TEXT = FileFormat("text")


def write_export(
    df: DataFrame, export_dir: str, file_format: FileFormat = PARQUET
) -> str:
    """Write ``df`` as the current export in ``export_dir`` and return the path of its version directory.

    The write is atomic: ``read_export`` returns the previous version until this one is committed.
    """
    root = Location(df.sparkSession, export_dir)
    if current := _find_current_version(root):
        df = materialize(df)
        same_format = (current / _SCHEMA_FILE).read_json()["format"] == file_format.name
        if same_format and compute_content_digest(df) == compute_content_digest(
            read_export(df.sparkSession, export_dir, file_format)
        ):
            return current.path
        log.warning(
            "%s holds an export with other rows. It stays, and the new one becomes the next version",
            export_dir,
        )
    target = root / f"{_VERSION_PREFIX}{max(_versions(root), default=0) + 1}"
    df.write.save(target.path, file_format.name, **file_format.write_options)
    (target / _SCHEMA_FILE).create_json(
        {"format": file_format.name, "schema": df.schema.jsonValue()}
    )
    return target.path


def has_export(spark: SparkSession, export_dir: str) -> bool:
    """Return whether ``export_dir`` contains a committed export."""
    return _find_current_version(Location(spark, export_dir)) is not None


def read_export(
    spark: SparkSession, export_dir: str, file_format: FileFormat = PARQUET
) -> DataFrame:
    """Read the current export in ``export_dir``, using the schema saved at write time."""
    if not (current := _find_current_version(Location(spark, export_dir))):
        raise FileNotFoundError(f"Nothing has been exported to {export_dir}")
    schema = StructType.fromJson((current / _SCHEMA_FILE).read_json()["schema"])
    return spark.read.load(
        current.path, file_format.name, schema, **file_format.read_options
    )


def compute_content_digest(df: DataFrame) -> str:
    """Hash a DataFrame's schema and rows, independent of row order and partitioning."""
    row_count, content_checksum = df.agg(F.count("*"), checksum(F.struct("*"))).first()
    return sha256(f"{df.dtypes} {row_count} {content_checksum}".encode()).hexdigest()


def _versions(root: Location) -> list[int]:
    return sorted(
        int(name.removeprefix(_VERSION_PREFIX))
        for name in root.names()
        if name.startswith(_VERSION_PREFIX)
    )


def _find_current_version(root: Location) -> Location | None:
    version_dirs = (
        root / f"{_VERSION_PREFIX}{version}" for version in reversed(_versions(root))
    )
    return next(
        (
            version_dir
            for version_dir in version_dirs
            if (version_dir / _SCHEMA_FILE).exists()
        ),
        None,
    )
