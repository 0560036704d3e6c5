"""Hadoop FileSystem helpers for small files on local disk, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration.

    An instance only deletes subdirectories that it allocated with ``new_subfolder``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(root).toString()
        self._own: set[str] = set()

    def new_subfolder(self, parent: str, suffix: str = "") -> str:
        """Allocate a unique relative path under ``parent``."""
        name = f"{parent}/{uuid.uuid4().hex}{suffix}"
        self._own.add(name)
        return name

    def remove_own(self, except_for: Collection[str]) -> None:
        """Delete the subdirectories allocated by this instance, except those in ``except_for``."""
        for name in self._own.difference(except_for):
            if not self._files.delete(self._entry(name), True) and self.exists(name):
                raise OSError(f"cannot remove {self.path_of(name)}")
            self._own.remove(name)

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def is_folder(self, name: str) -> bool:
        return self._files.isDirectory(self._entry(name))

    def names(self, directory: str) -> list[str]:
        """List the entry names in ``directory`` in sorted order."""
        statuses = self._files.listStatus(self._entry(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def size_of(self, name: str) -> int:
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Fail if it already exists."""
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"another job wrote {self.path_of(name)} first")

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))
