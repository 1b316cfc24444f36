"""Read and write small metadata files on the cluster's configured Hadoop file system."""

from __future__ import annotations

import copy
import json
import time
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through Spark's Hadoop configuration, so it needs no separate credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(path).toString().rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child.uri = self.uri_of(name)
        return child

    def uri_of(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(self.uri_of(name)))

    def create(self) -> None:
        self._fs.mkdirs(self._path(self.uri))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(self.uri))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def age_seconds(self, name: str) -> float:
        status = self._fs.getFileStatus(self._path(self.uri_of(name)))
        return time.time() - status.getModificationTime() / 1000

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._path(self.uri_of(name)))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> bool:
        """Create a JSON file atomically. Return False if the path already exists."""
        if self.exists(name):
            return False
        temp_name = f".{uuid.uuid4().hex}"
        self._write(temp_name, json.dumps(content).encode())
        created = self._fs.rename(
            self._path(self.uri_of(temp_name)), self._path(self.uri_of(name))
        )
        if not created:
            self._fs.delete(self._path(self.uri_of(temp_name)), False)
        return created

    def temporary(self, prefix: str) -> TemporaryPath:
        """Return a unique temporary path in this folder that is deleted when its ``with`` block exits."""
        return TemporaryPath(self, prefix)

    def _write(self, name: str, content: bytes) -> None:
        stream = self._fs.create(self._path(self.uri_of(name)), True)
        try:
            stream.write(content)
        finally:
            stream.close()


class TemporaryPath:
    """Context manager for a randomly named file or folder that is deleted on exit.

    The name is generated internally rather than supplied by the caller, so cleanup can't delete pre-existing data.
    """

    def __init__(self, parent: Folder, prefix: str):
        self._parent = parent
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.uri = parent.uri_of(self.name)

    def touch(self) -> None:
        """Write an empty file at this path, updating its modification time."""
        self._parent._write(self.name, b"")

    def __enter__(self) -> TemporaryPath:
        return self

    def __exit__(self, *_: object) -> None:
        self._parent._fs.delete(self._parent._path(self.uri), True)
