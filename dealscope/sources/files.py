"""Folder operations on any file system accessible to Spark.

The library only deletes data created by the current process: its scratch folders, and old versions of outputs
that it published and that have not been modified since.
"""

from __future__ import annotations

import uuid
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Readers skip names that start with an underscore.
REPLACED_DIR = "_replaced"
KEEP_REPLACED_SETTING = "spark.dealscope.keepReplaced"
DEFAULT_KEEP_REPLACED = 3

# Maps the URI of each entry published by this process to its fingerprint at publish time.
_published: dict[str, tuple[int, ...]] = {}
_own_copies: dict[tuple[str, str], deque[ManagedFolder]] = defaultdict(deque)


class Folder:
    """A folder on a Hadoop-compatible file system. Entry names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, independent of the working directory."""
        return self._system.makeQualified(self._hadoop_path(self.path)).toString()

    def create(self, name: str = "") -> None:
        self._system.mkdirs(self._hadoop_path(self / name))

    def contains(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(self / name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in this folder or ``subdir``, or an empty list if it does not exist."""
        if not self.contains(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._hadoop_path(self / subdir))
        )

    def size(self, name: str) -> int:
        """Return the total size of an entry's files in bytes."""
        return self._system.getContentSummary(
            self._hadoop_path(self / name)
        ).getLength()

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, failing if the target exists. This is atomic on HDFS, ADLS and POSIX file systems."""
        source = self._hadoop_path(self / old_name)
        target = self._hadoop_path(self / new_name)
        if self._system.exists(target) or not self._system.rename(source, target):
            raise OSError(f"cannot move {self / old_name} to {self / new_name}")
        if fingerprint := _published.pop(f"{self.uri}/{old_name}", None):
            _published[f"{self.uri}/{new_name}"] = fingerprint

    def publish(self, staging_name: str, name: str) -> None:
        """Rename an entry staged by this process to its final name, and record its fingerprint."""
        self.rename(staging_name, name)
        _published[f"{self.uri}/{name}"] = self._state(name)

    @contextmanager
    def publishing(self, name: str, replace: bool = False) -> Iterator[str]:
        """Yield a hidden staging path, and publish it as ``name`` if the block succeeds.

        With ``replace``, any existing entry is archived by :meth:`retire` just before publishing. A failed write
        therefore leaves the previous output in place, and a wrong output path causes no data loss.
        """
        staging_name = f"_draft-{uuid.uuid4().hex}"
        yield self / staging_name
        if replace and self.contains(name):
            self.retire([name], name)
        self.publish(staging_name, name)

    def retire(self, names: Sequence[str], retention_key: str) -> None:
        """Archive entries in a new folder under ``_replaced``, which readers ignore.

        Archives of this process's unmodified output are limited to ``spark.dealscope.keepReplaced`` per
        ``retention_key``. Data from other writers or earlier runs is retained indefinitely.
        """
        owned = [
            name
            for name in names
            if _published.pop(f"{self.uri}/{name}", None) == self._state(name)
        ]
        if external := [name for name in names if name not in owned]:
            self._set_aside(external)
        if owned:
            archives = _own_copies[self.uri, retention_key]
            archives.append(self._set_aside(owned))
            while len(archives) > max(
                0,
                int(
                    self._spark.conf.get(
                        KEEP_REPLACED_SETTING, str(DEFAULT_KEEP_REPLACED)
                    )
                ),
            ):
                archives.popleft().remove()

    def _set_aside(self, names: Sequence[str]) -> ManagedFolder:
        archive = ManagedFolder(self._spark, self / REPLACED_DIR, "copy")
        for name in names:
            self.rename(name, f"{REPLACED_DIR}/{archive.name}/{name}")
        return archive

    def _state(self, name: str) -> tuple[int, ...]:
        path = self._hadoop_path(self / name)
        summary = self._system.getContentSummary(path)
        return (
            self._system.getFileStatus(path).getModificationTime(),
            summary.getFileCount(),
            summary.getLength(),
        )


class ManagedFolder(Folder):
    """A newly created folder with a random name. These are the only folders that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self.create()

    def remove(self) -> None:
        self._system.delete(self._hadoop_path(self.path), True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._hadoop_path(self.path))
