"""Path utilities for listing, renaming and writing marker files on any file system that Spark can access."""

from __future__ import annotations

import functools

from pyspark.sql import SparkSession


@functools.cache
def _get_java_class(jvm, name: str):
    return getattr(jvm, name)


class StoragePath:
    """A file or folder accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = _get_java_class(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> StoragePath:
        return StoragePath(
            self._spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def overlaps(self, other: StoragePath) -> bool:
        """Return whether the two paths are equal or one is nested inside the other."""
        outer, inner = sorted(
            (
                f"{path._fs.makeQualified(path._path).toString()}/"
                for path in (self, other)
            ),
            key=len,
        )
        return inner.startswith(outer)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            uri.rpartition("/")[2]
            for uri in self._uris(self._fs.listStatus(self._path))
        )

    def matches(self) -> list[str]:
        """Return the fully qualified URI of this path, or of each match if it is a glob. Raises if nothing matches."""
        if self.exists():
            return [self._fs.makeQualified(self._path).toString()]
        if not (statuses := self._fs.globStatus(self._path)):
            raise FileNotFoundError(str(self))
        return self._uris(statuses)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def rename(self, target: StoragePath) -> None:
        """Move to ``target``, which must not exist: Hadoop would otherwise move a folder into it."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def merge_into(self, target: StoragePath) -> None:
        """Rename this folder to ``target``, or move its contents there if ``target`` already exists."""
        if not target.exists():
            self.rename(target)
            return
        for name in self.names():
            (self / name).rename(target / name)

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _uris(self, statuses) -> list[str]:
        """Return the URIs of the file statuses, fetched as a single string to avoid one JVM call per path."""
        paths = _get_java_class(
            self._spark._jvm, "org.apache.hadoop.fs.FileUtil"
        ).stat2Paths(statuses)
        joined_paths = _get_java_class(
            self._spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)[1:-1]
        scheme = f"{self._fs.getUri().getScheme()}:/"
        return [
            scheme + suffix for suffix in f",{joined_paths}".split(f",{scheme}")[1:]
        ]


class ManagedFolder(StoragePath):
    """A new folder created by this run. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)
