"""Path utilities for any file system that Spark supports."""

import uuid
from functools import cached_property

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop file system. Does not support move or delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return type(self)(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._hadoop_path)

    def names(self, prefix: str | None = None) -> list[str]:
        """List the sorted entry names that start with ``prefix``, or by default those not hidden from Spark."""
        entries = self._fs.listStatus(self._hadoop_path) if self.exists() else []
        names = sorted(entry.getPath().getName() for entry in entries)
        if prefix is None:
            return [name for name in names if not name.startswith(("_", "."))]
        return [name for name in names if name.startswith(prefix)]

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def modified_at(self) -> float | None:
        """Return the modification time in epoch seconds, or None if the path does not exist."""
        try:
            return (
                self._fs.getFileStatus(self._hadoop_path).getModificationTime() / 1000
            )
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.io.FileNotFoundException"
            ):
                raise
            return None

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._hadoop_path)

    def qualified(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop_path).toUri().toString()

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file with ``content``."""
        stream = self._fs.create(self._hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small UTF-8 file into memory."""
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small UTF-8 file with ``text``."""
        self.write_bytes(text.encode())

    def draft(self) -> "Owned":
        """Return a unique hidden path in this directory for temporary output that is later renamed into place."""
        return Owned(self.spark, f"{self.path}/_draft-{uuid.uuid4().hex}")

    def claim(self) -> "Owned | None":
        """Atomically create an empty file. Only one concurrent caller succeeds; the others get None."""
        self._fs.mkdirs(self._hadoop_path.getParent())
        if self._fs.getScheme() == "file":
            # Check-and-create is not atomic on Hadoop's local file system, so two callers could both succeed.
            return (
                Owned(self.spark, self.path)
                if self._fs.pathToFile(self._hadoop_path).createNewFile()
                else None
            )
        try:
            self._fs.create(self._hadoop_path, False).close()
        except Py4JJavaError as error:
            if "Already" not in error.java_exception.toString():
                raise
            return None
        return Owned(self.spark, self.path)


class Owned(Location):
    """A temporary path or lock file created by this process. Only these paths are ever moved or deleted.

    When used as a context manager, anything left at the path is deleted on exit.
    """

    def move_to(self, target: Location) -> "Owned":
        """Rename this path to ``target``, which must not already exist."""
        self._fs.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot rename {self.path} to {target.path}")
        return Owned(self.spark, target.path)

    def discard(self) -> None:
        """Delete the file or directory recursively."""
        self._fs.delete(self._hadoop_path, True)

    def __enter__(self) -> "Owned":
        return self

    def __exit__(self, *_) -> None:
        self.discard()
