"""Lightweight file operations on any file system that Spark can access.

These use the session's Hadoop client, so they share paths and credentials with Spark's readers
and writers. They are meant for markers and manifests only, never table data.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import SparkSession

# Spark creates this file in the output folder once a write has completed.
SUCCESS_MARKER = "_SUCCESS"
# Writer option that enables the marker regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_VERSION_GLOB = "v" + "[0-9]" * 8


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = os.fspath(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._system.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        matches = self._system.globStatus(self._child(pattern)) or []
        return sorted(match.getPath().getName() for match in matches)

    def exists(self) -> bool:
        """Return whether the folder's path exists."""
        return self._system.exists(self._to_path(self.path))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under an entry."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def versions(self) -> list[str]:
        """Return the paths of a table's committed versions, oldest first."""
        committed = (
            name
            for name in self.names(_VERSION_GLOB)
            if self.has(f"{name}/{SUCCESS_MARKER}")
        )
        return [f"{self.path}/{name}" for name in committed]

    def next_version(self) -> str:
        """Return an unused path for a table's next version."""
        latest = max(
            (int(name.removeprefix("v")) for name in self.names(_VERSION_GLOB)),
            default=0,
        )
        return f"{self.path}/v{latest + 1:08}"

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the caller created."""
        self._system.delete(self._to_path(self.path), True)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        stream = self._system.create(temp_path)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another run")
