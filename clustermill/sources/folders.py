"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A local or remote directory. Methods take relative paths and never delete anything."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def depth(self) -> int:
        """Return the number of components in the directory's absolute path."""
        return self._files.makeQualified(self._hadoop_path(self.path)).depth()

    def location(self) -> str:
        """Return the fully qualified path with mount points resolved. The directory must exist."""
        return self._files.resolvePath(self._hadoop_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._child(name))

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Lazily yield the base name of each path that matches a glob, in descending path order."""
        statuses = self._files.globStatus(self._child(pattern)) or ()
        return (status.getPath().getName() for status in reversed(statuses))

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._child(name))

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        with closing(self._files.create(self._child(name), False)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._files.open(self._child(name))) as stream:
            return stream.readAllBytes().decode()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
