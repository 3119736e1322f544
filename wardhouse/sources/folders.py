"""Directory listing and small-file I/O on any file system Spark is configured for."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a shared mount. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        path = self._to_path(location)
        self._files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)

    @property
    def location(self) -> str:
        """The fully qualified path, including the URI scheme."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List the names of the directory's entries in sorted order."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def move(self, name: str, target: str) -> None:
        """Move an entry to ``target``, which must not already exist."""
        self._files.mkdirs(self._to_path(target).getParent())
        self._rename(self._to_path(self._path, name), self._to_path(target))

    def read_file(self, name: str) -> bytes:
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def add_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._to_path(self._path, f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._rename(temp_path, self._to_path(self._path, name))

    def _rename(self, source: JavaObject, target: JavaObject) -> None:
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(target.toString())
