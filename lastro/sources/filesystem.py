"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on local disk, HDFS or an object store, using the session's Hadoop config."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(self.location).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subdirectory."""
        return self._files.getContentSummary(self._path(self / name)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names matching a glob; empty if the directory does not exist."""
        matches = self._files.globStatus(
            self._path(f"{escape_glob(self.location)}/{pattern}")
        )
        return sorted(match.getPath().getName() for match in matches or [])

    def create_marker(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._path(self / name), False).close()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory and delete it when the `with` block exits."""
        location = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_path = self._path(location)
        if self._files.exists(temp_path) or not self._files.mkdirs(temp_path):
            raise OSError(f"Could not make {location}")
        try:
            yield location
        finally:
            self._files.delete(temp_path, True)
