"""File operations using the Hadoop FileSystem API, to support any storage that Spark can read."""

from __future__ import annotations

import os
from contextlib import suppress
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the file system that contains a directory. Never overwrites existing files."""

    def __init__(self, spark: SparkSession, directory: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(directory).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def measure(self, directory: str) -> tuple[int, int]:
        """Return the total size in bytes and the number of files under a directory."""
        summary = self._system.getContentSummary(self._path(directory))
        return summary.getLength(), summary.getFileCount()

    def matching(self, directory: str, pattern: str) -> list[str]:
        """List the paths under a directory that match a glob pattern, sorted by name."""
        return [
            status.getPath().toString() for status in self._glob(directory, pattern)
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = f"{path}.{uuid4().hex}.tmp"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        try:
            self._give_name(temp_path, path)
        finally:
            self._system.delete(self._path(temp_path), False)

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def remove_folder(self, directory: str) -> None:
        """Delete recursively. Use only on a uniquely named directory the caller made in this run."""
        self._system.delete(self._path(directory), True)

    def _give_name(self, source: str, target: str) -> None:
        """Hard-link or rename ``source`` to ``target`` without overwriting an existing file.

        On HDFS, a rename fails if the target exists. On a local file system it would overwrite the
        target, so try a hard link first and fall back to renaming if links are unsupported.
        """
        paths = [
            self._system.makeQualified(self._path(path)) for path in (source, target)
        ]
        if self._system.getUri().getScheme() == "file":
            with suppress(OSError):
                os.link(*(path.toUri().getPath() for path in paths))
                return
        if self.exists(target) or not self._system.rename(*paths):
            if self.exists(target):
                raise FileExistsError(target)
            raise OSError(f"could not move {source} to {target}")

    def _glob(self, directory: str, pattern: str):
        return (
            self._system.globStatus(self._path(f"{escape_glob(directory)}/{pattern}"))
            or []
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return "".join(f"\\{char}" if char in "*?[]{}" else char for char in path)
