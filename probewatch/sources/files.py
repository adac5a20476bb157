"""Minimal Hadoop FileSystem wrapper that works on any file system Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """File system operations on a base path and on entries named relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the full path of an entry, or the base path if ``name`` is empty."""
        return f"{self.path}/{name}" if name else self.path

    def uri(self) -> str:
        """Return the fully qualified URI, percent-encoded like Spark's input file paths."""
        return self._fs.makeQualified(self._at("")).toUri().toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._fs.isFile(self._at(""))

    def is_local(self) -> bool:
        """Return whether the path is on the local file system."""
        return self._fs.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._fs.getContentSummary(self._at("")).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern such as ``a=*/b=*``."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._at(pattern)) or []
        return sorted(
            "/".join(m.getPath().toString().split("/")[-depth:]) for m in matches
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the last matching direct child by name, without fetching the other names."""
        matches = self._fs.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def make(self, name: str = "") -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._at(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not exist."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(
                f"Could not rename {self.child(name)} to {self.child(new_name)}"
            )

    def set_time(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time, raising ``OSError`` if the file system ignores it."""
        self._fs.setTimes(self._at(name), epoch_millis, -1)
        if self._fs.getFileStatus(self._at(name)).getModificationTime() != epoch_millis:
            raise OSError(f"Could not set the time of {self.child(name)}")

    def remove(self, name: str = "") -> None:
        """Recursively delete an entry. Use only on entries the caller created."""
        self._fs.delete(self._at(name), True)

    def remove_on_exit(self) -> None:
        """Delete this folder when the application exits. Use only on folders the caller created."""
        self._fs.deleteOnExit(self._at(""))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small text file. The file must not already exist."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _at(self, name: str):
        return self._new_path(self.child(name))
