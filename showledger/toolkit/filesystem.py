"""Small-file I/O and directory listings using Spark's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import closing
from itertools import filterfalse

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for a location: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def qualified(self, location: str) -> str:
        """Return the fully qualified URI of a location, including its scheme."""
        return self._fs.makeQualified(self._path(location)).toString()

    def exists(self, location: str) -> bool:
        return self._fs.exists(self._path(location))

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        entries = (
            self._fs.listStatus(self._path(directory)) if self.exists(directory) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, location: str) -> str:
        with closing(self._fs.open(self._path(location))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def add_file(self, location: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_location = f"{location}.{uuid.uuid4().hex}.draft"
        with closing(self._fs.create(self._path(temp_location), False)) as stream:
            stream.write(bytearray(text.encode()))
        self.move_file(temp_location, location)

    def add_folder(self, location: str) -> None:
        self._fs.mkdirs(self._path(location))

    def move_file(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def new_location(self, prefix: str) -> str:
        """Return a unique location with a random suffix. ``discard_own`` deletes only these."""
        location = f"{prefix}{uuid.uuid4().hex}"
        self._own.add(location)
        return location

    def discard_own(
        self, is_needed: Callable[[str], bool] = lambda location: False
    ) -> None:
        """Recursively delete each location this instance allocated, unless it ``is_needed``."""
        for location in list(filterfalse(is_needed, self._own)):
            self._fs.delete(self._path(location), True)
            self._own.remove(location)
