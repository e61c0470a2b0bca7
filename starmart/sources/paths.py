"""File system operations for tables, on any storage that Spark can write to."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class StoragePath:
    """A path on the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path.rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return posixpath.basename(self._text)

    @property
    def parent(self) -> StoragePath:
        """The parent directory."""
        return StoragePath(self._spark, posixpath.dirname(self._text) or ".")

    @property
    def uri(self) -> str:
        """The fully qualified URI, as reported by Spark's readers."""
        qualified = StoragePath(
            self._spark, self._files.makeQualified(self._path).toString()
        )
        return qualified._path.toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def children(self, prefix: str = "") -> list[StoragePath]:
        """List the entries in this directory whose names start with ``prefix``."""
        pattern = StoragePath(self._spark, f"{escape_glob(f'{self}/{prefix}')}*")
        return [
            self / entry.getPath().getName()
            for entry in self._files.globStatus(pattern._path)
        ]

    def touch(self) -> None:
        """Create an empty marker file."""
        self._files.create(self._path, True).close()

    def rename(self, target: StoragePath) -> None:
        """Move this file or directory in a single rename. ``target`` must not already exist."""
        self._files.mkdirs(target.parent._path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}.")

    @contextmanager
    def work_folder(self, prefix: str) -> Iterator[StoragePath]:
        """Yield a temporary subdirectory that is deleted on success and kept on failure."""
        temp_dir = self / f"{prefix}{uuid.uuid4().hex}"
        temp_dir._files.mkdirs(temp_dir._path)
        yield temp_dir
        temp_dir.remove()

    def remove(self) -> None:
        """Delete this path recursively. Use only on directories the caller created in this run."""
        self._files.delete(self._path, True)

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text or "/")

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())
