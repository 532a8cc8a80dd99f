"""Directory listing and metadata file utilities for any Hadoop-compatible file system."""

import json
import re
import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class Entry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    def uri_of(self, name: str) -> str:
        """Return the fully qualified, percent-encoded URI for a relative path."""
        return self._files.makeQualified(self._child(name)).toUri().toString()

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._root)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the given relative path."""
        return self._files.exists(self._child(name))

    def entries(self) -> list[Entry]:
        """List direct children sorted by name, or return an empty list if the directory does not exist."""
        statuses = self._files.listStatus(self._root) if self.exists() else []
        return sorted(
            Entry(status.getPath().getName(), status.isDirectory())
            for status in statuses
        )

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def version_of(self, name: str) -> tuple[int, int] | None:
        """Return a path's (size, modification time), preferring its ``_SUCCESS`` marker, or None if it is missing."""
        for candidate in (f"{name}/_SUCCESS", name):
            if self.has(candidate):
                status = self._files.getFileStatus(self._child(candidate))
                return status.getLen(), status.getModificationTime()
        return None

    def empty_files(self, pattern: str, framing: int = 0) -> list[str]:
        """Return the names of files that match a glob pattern and are no larger than ``framing`` bytes."""
        matches = self._files.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return [
            status.getPath().getName()
            for status in matches
            if status.getLen() <= framing
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file."""
        stream = self._files.create(self._child(name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file."""
        self.write_bytes(name, text.encode())

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Move a file or directory to a relative path that must not already exist."""
        target = self._child(new_name)
        if "/" in new_name:
            self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"cannot move {name} to {new_name} in {self.path}")


class Journal:
    """A durable commit log with one numbered JSON file per record. The latest record is the current state.

    Jobs write their data first, then commit it by appending a record.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    @staticmethod
    def _file(sequence_number: int) -> str:
        return f"{sequence_number:010d}.json"

    def _length(self) -> int:
        """Count records with an exponential search, since a long-running stream writes too many files to list."""
        length, step = 0, 1
        while step:
            if self._folder.has(self._file(length + step)):
                length, step = length + step, step * 2
            else:
                step //= 2
        return length

    def latest(self) -> dict[str, Any] | None:
        """Return the latest record, or None if the journal is empty."""
        length = self._length()
        return (
            json.loads(self._folder.read_text(self._file(length))) if length else None
        )

    def append(self, record: dict[str, Any]) -> None:
        """Append a record to the journal."""
        self._folder.create_text(
            self._file(self._length() + 1), json.dumps(record, indent=1)
        )
