"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Check whether the path or glob pattern matches any file or directory."""
        return bool(self._matches())

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def contains(self, other: Location) -> bool:
        """Check whether ``other`` equals this path or is nested under it."""
        return f"{other.uri()}/".startswith(f"{self.uri()}/")

    def names(self) -> list[str]:
        """List the names of a directory's immediate children, or a file's own name."""
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def first_data_file(self) -> str | None:
        """Return the name of the first file at or under this path that Spark would read, without a full listing."""
        return next((status.getPath().getName() for status in self._data_files()), None)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return sum(
            self._fs.getContentSummary(match.getPath()).getLength()
            for match in self._matches()
        )

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when data is overwritten or appended."""
        # Object stores have no directory modification times, so use a data file's instead.
        file_signatures = (
            f"{status.getPath().getName()} {status.getModificationTime()}"
            for status in self._data_files()
        )
        return f"{self.uri()} {self.size()} {next(file_signatures, '')}"

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes = b"") -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_whole(self, content: bytes) -> bool:
        """Let a new file appear with all its content at once. Returns ``False`` if it exists already."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        )
        temp_file.write_bytes(content)
        return not self.is_file() and self._fs.rename(temp_file._path, self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString().rstrip("/")

    def _matches(self) -> Sequence[JavaObject]:
        return self._fs.globStatus(self._path) or []

    def _data_files(self) -> Iterator[JavaObject]:
        for match in self._matches():
            statuses = self._fs.listFiles(match.getPath(), True)
            while statuses.hasNext():
                status = statuses.next()
                if not status.getPath().getName().startswith(("_", ".")):
                    yield status
