"""Marker and manifest file I/O on any Hadoop-compatible file system (HDFS, S3A, local, ...)."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import SparkSession


class FileSystemClient:
    """Thin Hadoop FileSystem wrapper for file operations other than table reads and writes."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path: Any = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Qualify a path with its scheme and authority so it resolves the same in every process."""
        return self._system.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._system.mkdirs(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a path."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob, in alphabetical order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the alphabetically last glob match, or None if none match."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def read_text(self, path: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        parent, _, name = path.rpartition("/")
        temp_path = f"{parent}/_{name}.{uuid.uuid4().hex}.pending"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}.")

    def _matches(self, pattern: str) -> Any:
        return self._system.globStatus(self._path(pattern)) or ()
