"""Small control files (manifests, counters, locks) on any file system that Spark can write to."""

from __future__ import annotations

import contextlib
import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(os.fspath(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def _entry(self, name: str):
        return self._new_path(self._root, name)

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def size_of(self, name: str) -> int:
        """Return the total size of an entry in bytes."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def modified_at(self, name: str) -> float:
        """Return an entry's modification time in epoch seconds."""
        return self._files.getFileStatus(self._entry(name)).getModificationTime() / 1000

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._entry(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def claim(self, name: str, text: str) -> bool:
        """Atomically create a file containing ``text``. Return False if it already exists."""
        temp_name = f"_pending-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        try:
            return self._give_name(self._entry(temp_name), self._entry(name))
        finally:
            self.remove_own(temp_name)

    def _give_name(self, source, target) -> bool:
        if self._files.getScheme() == "file":
            # A POSIX rename silently overwrites its target, whereas a hard link fails if the
            # target exists.
            with contextlib.suppress(OSError):
                os.link(source.toUri().getPath(), target.toUri().getPath())
                return True
        try:
            return not self._files.exists(target) and self._files.rename(source, target)
        except Py4JJavaError:
            if self._files.exists(target):
                return False
            raise

    def remove_own(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries the caller created in this run."""
        self._files.delete(self._entry(name), True)
