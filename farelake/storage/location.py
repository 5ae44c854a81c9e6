"""Path operations for small table metadata files on any Spark-supported file system."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to the scheme that Arrow file systems expect."""
    return uri.replace("s3a://", "s3://", 1)


class Location:
    """A file or directory accessed with the session's Hadoop configuration and credentials.

    Like Structured Streaming checkpoints, it requires a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, child: str) -> Location:
        child_location = Location(self.spark, f"{self.path}/{child}")
        child_location._file_system = self._file_system
        return child_location

    @property
    def arrow_uri(self) -> str:
        """The fully qualified Arrow URI, resolved against the default file system."""
        uri = self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        return to_arrow_uri(uri)

    def resolve(self, path: str) -> Location:
        """Resolve a path starting with ``../`` against this location; use other paths as given."""
        return self / path if path.startswith("../") else Location(self.spark, path)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def list_folders(self) -> list[str]:
        """List subdirectory names. Intended for small listings, such as a lake's tables."""
        entries = self._file_system.listStatus(self._hadoop_path)
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def create(self, text: str) -> None:
        """Create this file atomically, raising ``FileExistsError`` if it already exists."""
        temp_file = self / f"../.{uuid.uuid4().hex}.tmp"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(self.path)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._hadoop_path.getFileSystem(hadoop_conf)
