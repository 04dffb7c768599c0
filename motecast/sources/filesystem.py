"""Helpers for any Hadoop-compatible file system: HDFS, an object store or local disk."""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """A file's relative path, size in bytes and modification time in epoch milliseconds."""

    name: str
    size: int
    modified: int


class Folder:
    """A directory accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._files.makeQualified(path).toString().rstrip("/")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return sorted(
            status.getPath().toString()[len(self.uri) + 1 :] for status in statuses
        )

    def count(self, pattern: str) -> int:
        """Return the number of paths that match ``pattern``."""
        return len(self._files.globStatus(self._path(pattern)) or [])

    def files(self) -> Iterator[FileInfo]:
        """Recursively yield every file at this location, including hidden and empty files."""
        pending = [self._new_path(self.uri)]
        while pending:
            for status in self._files.listStatus(pending.pop()):
                path = status.getPath()
                if status.isDirectory():
                    pending.append(path)
                else:
                    yield FileInfo(
                        path.toString()[len(self.uri) + 1 :],
                        status.getLen(),
                        status.getModificationTime(),
                    )

    def read_text(self, name: str) -> str:
        """Return the content of a small UTF-8 file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file; raise if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder; raise if the destination already exists."""
        target = self._path(new_name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.uri}/{new_name}")
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._path(name), target):
            raise OSError(f"Cannot move {name} to {new_name} in {self.uri}.")

    def create_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(name))
        self._files.deleteOnExit(self._path(name))
        return f"{self.uri}/{name}"

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")
