"""Hadoop FileSystem operations that PySpark does not expose, for any path that Spark can read."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """List the names of the directory's direct children, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def write_text(self, text: str) -> None:
        """Write `text` to a small UTF-8 file, which must not already exist."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode("utf-8"))

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Move this file or directory to `target` with a single rename. The target must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri()} to {target.uri()}")
