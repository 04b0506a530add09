"""Directory listing and small JSON file I/O on any Hadoop-compatible file system."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._spark = spark
        self._target = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._target.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._target).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._target)

    def is_file(self) -> bool:
        return self.exists() and self._file_system.getFileStatus(self._target).isFile()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._target)
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths under this directory that match a glob pattern."""
        matches = self._file_system.globStatus((self / pattern)._target) or []
        return sorted(match.getPath().toString() for match in matches)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._target).getLength()

    def read_json(self) -> Any:
        stream = self._file_system.open(self._target)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Create the JSON file atomically. An existing file is never overwritten."""
        temp_path = self._target.suffix(f".{uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._target):
            raise FileExistsError(f"{self.path} exists already")
