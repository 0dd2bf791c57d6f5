"""Helpers for folders and small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the relative paths that match the glob pattern, in ascending order."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches the glob pattern, or None."""
        statuses = self._matches(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def partition_values(self, column: str, child_name: str | None = None) -> list[str]:
        """List `column` partition values, optionally only for folders containing `child_name`."""
        if child_name is None:
            names = self.names(f"{column}=*")
        else:
            statuses = self._matches(f"{column}=*/{child_name}")
            names = [status.getPath().getParent().getName() for status in statuses]
        return [name.removeprefix(f"{column}=") for name in names]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"{self.absolute()} was written by another job")

    def _matches(self, pattern: str) -> Sequence:
        return self._system.globStatus(self._path.suffix(f"/{pattern}")) or []


@dataclass(frozen=True)
class Journal:
    """Durable job state, stored as numbered JSON files. The latest file holds the current state."""

    spark: SparkSession
    folder: str

    def last(self) -> dict[str, Any]:
        """Return the latest committed state, or an empty dict if there is none."""
        name = self._last_name()
        return (
            json.loads(Location(self.spark, f"{self.folder}/{name}").read_text())
            if name
            else {}
        )

    def record(self, **state: Any) -> None:
        """Atomically commit `state` as the current state."""
        name = self._last_name()
        version = int(name.removesuffix(".json")) + 1 if name else 1
        Location(self.spark, f"{self.folder}/{version:012d}.json").create_text(
            json.dumps(state)
        )

    def _last_name(self) -> str | None:
        return Location(self.spark, self.folder).last_name("*.json")
