"""File system operations for any Hadoop-compatible path, using Spark's Hadoop client."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path, or None if the path is only accessible through Hadoop."""
        uri = self._fs.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def children(self, folder: str) -> list[str]:
        """List a folder's entries, skipping names that start with '_' or '.' as Spark does."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def sizes(self, pattern: str) -> list[tuple[str, int]]:
        """Return each path that matches a glob pattern, with its total size in bytes."""
        paths = (
            status.getPath()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        )
        return [
            (path.toString(), self._fs.getContentSummary(path).getLength())
            for path in paths
        ]

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising FileExistsError if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file. The file must not already exist."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def temporary_folder(self, parent: str) -> tuple[str, Callable[[], None]]:
        """Create a folder deleted on Spark exit. Return its path and an early cleanup callback."""
        folder = f"{parent}/scratch-{unique_name()}"
        hadoop_path = self._path(folder)
        self._fs.mkdirs(hadoop_path)
        self._fs.deleteOnExit(hadoop_path)

        def cleanup() -> None:
            self._fs.delete(hadoop_path, True)
            self._fs.cancelDeleteOnExit(hadoop_path)

        return folder, cleanup


def require_input(spark: SparkSession, path: str, description: str) -> None:
    """Raise a descriptive FileNotFoundError if an input path is missing."""
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"no {description} at {path}")


def publish_folder(
    spark: SparkSession, target: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` with a temporary folder path, then rename that folder to ``target``.

    A failed write leaves ``target`` unchanged. Any previous version is archived in
    ``_superseded`` next to the target rather than deleted.
    """
    parent, _, name = target.rstrip("/").rpartition("/")
    parent = parent or "."
    fs = FileSystem(spark, target)
    temp_dir = f"{parent}/_draft-{name}-{unique_name()}"
    write_fn(temp_dir)
    if fs.exists(target):
        fs.make_folder(f"{parent}/_superseded")
        fs.move(target, f"{parent}/_superseded/{name}-{unique_name()}")
    fs.move(temp_dir, target)
