"""Helpers for small files and directories on the cluster's file system.

Paths are never overwritten or deleted. Content is written to a hidden temporary path and then renamed, so
the file system must support atomic renames, as Structured Streaming also requires.
"""

import uuid
from collections.abc import Callable
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A path or URI accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self.hadoop[1].toString()

    def url(self) -> str:
        """Return the fully qualified URI, percent-encoded for use with non-Hadoop libraries."""
        return self.hadoop[1].toUri().toASCIIString()

    def make_folder(self) -> None:
        fs, path = self.hadoop
        fs.mkdirs(path)

    def exists(self) -> bool:
        fs, path = self.hadoop
        return fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self.hadoop
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        fs, path = self.hadoop
        entries = fs.listStatus(path) if fs.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_bytes(self) -> bytes:
        fs, path = self.hadoop
        if not fs.exists(path):
            raise FileNotFoundError(self.uri)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists."""

        def write_content(temp_location: "Location") -> None:
            fs, path = temp_location.hadoop
            stream = fs.create(path, False)
            try:
                stream.write(content)
            finally:
                stream.close()

        self._create(write_content)

    def create_once(self, write_fn: Callable[["Location"], None]) -> None:
        """Call ``write_fn`` on a hidden temporary path, then rename it to this path. No-op if this path exists."""
        if not self.exists():
            self._create(write_fn)

    def _create(self, write_fn: Callable[["Location"], None]) -> None:
        fs, target = self.hadoop
        temp_location = (
            Location(self.spark, target.getParent().toString())
            / f"_unfinished-{uuid.uuid4().hex}"
        )
        write_fn(temp_location)
        # Unlike FileSystem.rename, FileContext.rename fails on an existing target on every file system.
        empty_options = self.spark.sparkContext._gateway.new_array(
            self._java_class("Options$Rename"), 0
        )
        file_context = self._java_class("FileContext").getFileContext(
            fs.getUri(), fs.getConf()
        )
        try:
            file_context.rename(temp_location.hadoop[1], target, empty_options)
        except Py4JJavaError as error:
            if fs.exists(target):
                raise FileExistsError(self.uri) from error
            raise

    @cached_property
    def hadoop(self):
        """The Hadoop ``FileSystem`` and qualified ``Path`` for this location."""
        path = self._java_class("Path")(self.uri)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, fs.makeQualified(path)

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")
