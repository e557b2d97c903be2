"""Versioned output directories with atomic commits.

Each write goes to a new subdirectory and becomes visible only once its commit marker exists in
``_commits``. A failed job leaves the previous version readable, and a rerun supersedes it without
deleting anything. The protocol needs no renames, so it is also safe on object stores. Concurrent
writers are not supported. Markers are grouped by version number to avoid listing all of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.session import create_small_df
from clustermill.sources.folders import Folder

FULL = "full"
DELTA = "delta"

# Compact a keyed table once it has this many deltas, to limit read amplification.
MAX_DELTAS = 32

# Every Nth delta includes a manifest of earlier versions, so readers can skip their commit markers.
MANIFEST_EVERY = 32


class Version(NamedTuple):
    """A committed write: a full snapshot that supersedes earlier versions, or a delta on top."""

    number: int
    kind: str
    folder: str


class VersionedFolder:
    """A directory of committed versions under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def current(self) -> list[Version]:
        """Return the active versions: the latest full snapshot and all subsequent deltas.

        New readers do not need any other subdirectory, so the rest may be expired.
        """
        active_versions = []
        for version in self._newest_first():
            active_versions.append(version)
            if version.kind == FULL:
                break
        return active_versions[::-1]

    def latest(self) -> str:
        """Return the path of the latest version."""
        for version in self._newest_first():
            return version.folder
        raise FileNotFoundError(f"nothing has been committed to {self.path}")

    def contents(self) -> str:
        """Return ``latest()``, or the path itself if it is an unversioned directory or file."""
        return self.latest() if self._folder.exists("_commits") else self.path

    def has(self, number: int) -> bool:
        """Return whether the given version number has been committed."""
        return any(
            self._folder.names_descending(f"{_get_commit_marker_folder(number)}/*")
        )

    @contextmanager
    def publish(self, number: int | None = None, kind: str = FULL) -> Iterator[str]:
        """Yield a new subdirectory to write to, and commit it if the block succeeds."""
        if number is None:
            number = next((version.number + 1 for version in self._newest_first()), 0)
        name = f"{number:012d}-{kind}-{uuid.uuid4().hex[:8]}"
        self._folder.make("_commits")
        yield f"{self.path}/{name}"
        if _has_manifest(number, kind):
            entries = (
                version.folder.rpartition("/")[2]
                for version in reversed(self.current())
            )
            self._folder.write_text(f"{name}/_manifest", "\n".join(entries))
        self._folder.write_text(f"{_get_commit_marker_folder(number)}/{name}", "")

    def _newest_first(self) -> Iterator[Version]:
        list_names = self._folder.names_descending
        numbers = (
            n
            for group in list_names("_commits/*")
            for n in list_names(f"_commits/{group}/*")
        )
        # A compacted snapshot sorts after the delta with the same version number.
        for name in (
            name
            for n in numbers
            for name in list_names(f"{_get_commit_marker_folder(int(n))}/*")
        ):
            yield (version := self._version(name))
            if _has_manifest(version.number, version.kind):
                yield from map(
                    self._version, self._folder.read_text(f"{name}/_manifest").split()
                )
                return

    def _version(self, name: str) -> Version:
        number, kind, _ = name.split("-")
        return Version(int(number), kind, f"{self.path}/{name}")


class VersionedTable(VersionedFolder):
    """A Parquet table stored in a versioned directory.

    Writing a ``version`` that is already committed is a no-op, so retries after a failure are
    idempotent. New versions must be written in ascending order.

    ``key`` lists the non-null columns that ``upsert`` uses as the merge key.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.key = list(key)

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if nothing has been committed."""
        versions = self.current()
        if not versions:
            return create_small_df(self.spark, [], self.schema)
        if not self.key or len(versions) == 1:
            return self._scan(versions)
        if versions[0].kind == DELTA:
            return self._newest_rows(versions)
        changed_keys_df = self._scan(versions[1:]).select(self.key)
        unchanged_df = self._scan(versions[:1]).join(
            changed_keys_df, self.key, "left_anti"
        )
        return self._newest_rows(versions[1:]).unionByName(unchanged_df)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, version, FULL)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows to an unkeyed table."""
        self._write(df, version, DELTA)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or update rows by key. ``df`` must have at most one row per key."""
        if not self.key:
            raise ValueError("upserts need a table with a key")
        self._write(df, version, DELTA)
        if len(self.current()) > MAX_DELTAS:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as one full snapshot, reusing the last delta's version number."""
        versions = self.current()
        if len(versions) > 1:
            with self.publish(versions[-1].number, FULL) as version_path:
                self.read().write.parquet(version_path)

    def _write(self, df: DataFrame, version: int | None, kind: str) -> None:
        if version is None or not self.has(version):
            with self.publish(version, kind) as version_path:
                df.write.parquet(version_path)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        paths = [version.folder for version in versions]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _newest_rows(self, deltas: Sequence[Version]) -> DataFrame:
        if len(deltas) == 1:
            return self._scan(deltas)
        # Subdirectory names start with the zero-padded version number, so paths sort by version.
        df = self._scan(deltas).selectExpr(
            "struct(*) AS row", "_metadata.file_path AS path"
        )
        by_key = df.groupBy(*(f"row.{column}" for column in self.key))
        return by_key.agg(F.expr("max_by(row, path) AS row")).select("row.*")


def write_table(df: DataFrame, path: str) -> VersionedTable:
    """Overwrite the table at ``path`` with ``df`` and return the table."""
    table = VersionedTable(df.sparkSession, path, df.schema.toDDL())
    table.replace(df)
    return table


def _get_commit_marker_folder(number: int) -> str:
    return f"_commits/{number // 1000:09d}/{number:012d}"


def _has_manifest(number: int, kind: str) -> bool:
    return kind == DELTA and number % MANIFEST_EVERY == MANIFEST_EVERY - 1
