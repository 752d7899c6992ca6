"""Directory and small-file access through the Hadoop FileSystem API, for any URI Spark can read."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"([\\*?\[\]{}])")


@dataclass(frozen=True)
class FileSystemPath:
    """A file or directory path on a file system accessible to the Spark session."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> FileSystemPath:
        return FileSystemPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The last path segment."""
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> FileSystemPath:
        """The parent directory."""
        return FileSystemPath(self.spark, self.uri.rstrip("/").rpartition("/")[0])

    @cached_property
    def hadoop_path(self) -> JavaObject:
        """This path as a Hadoop `Path`."""
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)

    @cached_property
    def file_system(self) -> JavaObject:
        """The Hadoop `FileSystem` for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def literal(self) -> str:
        """The URI with glob characters escaped, so Spark readers treat `*` or `[` literally."""
        return _GLOB_CHARACTER.sub(r"\\\1", self.uri)

    @property
    def qualified(self) -> str:
        """The fully qualified URI, which is identical for equivalent forms of a path."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        """Check whether the path exists."""
        return self.file_system.exists(self.hadoop_path)

    def children(self) -> list[str]:
        """List the names of this directory's direct children; empty if it does not exist."""
        entries = self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def has_folders(self) -> bool:
        """Check whether this path has subdirectories."""
        entries = self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        return any(entry.isDirectory() for entry in entries)

    def version(self) -> str:
        """Return a size and mtime fingerprint that changes when the matching files are replaced."""
        matches = self.file_system.globStatus(self.hadoop_path) or []
        size = sum(
            self.file_system.getContentSummary(m.getPath()).getLength() for m in matches
        )
        last_modified = max((m.getModificationTime() for m in matches), default=0)
        return f"{size}@{last_modified}"

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self.file_system.mkdirs(self.hadoop_path)

    def move_to(self, target: FileSystemPath) -> None:
        """Move this file or directory to `target`, which must not already exist."""
        target.parent.make_folder()
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file."""
        stream = self.file_system.create(self.hadoop_path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
