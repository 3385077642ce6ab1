"""Hadoop file system utilities for directory listings and small marker files."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern))
        if statuses is None:
            return []
        return _jvm_array_to_strings(
            self._jvm,
            getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses),
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        return sorted(path.rpartition("/")[2] for path in self.matching(f"{folder}/*"))

    def partition_values(self, folder: str, column: str) -> list[str]:
        """Return the values of the ``column=value`` partitions directly under a directory."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names(folder)
            if name.startswith(prefix)
        ]

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, for use on executors."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def create_folder(self, path: str) -> str:
        """Create a directory if it does not exist, and return its URI."""
        self._fs.mkdirs(self._path(path))
        return self.uri(path)

    def publish(self, source: str, target: str) -> None:
        """Rename completed output to its final path, which must not already exist."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot publish {source} as {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(
                getattr(self._jvm, "org.apache.commons.io.IOUtils").toByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = _unique_path(path.rpartition("/")[0], ".draft")
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_path, path)

    def create_session_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        folder = _unique_path(parent, prefix)
        self._fs.mkdirs(self._path(folder))
        self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Yield a unique temporary path and delete it recursively when the block exits."""
        folder = _unique_path(parent, prefix)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)


def require_existing_path(spark: SparkSession, root: str) -> str:
    """Return ``root``, raising if it is missing. A mistyped path would read as empty and wipe downstream tables."""
    if not FileSystem(spark, root).exists(root):
        raise FileNotFoundError(f"no such folder: {root}")
    return root


def _unique_path(parent: str, prefix: str) -> str:
    return f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"


def _jvm_array_to_strings(jvm, array) -> list[str]:
    """Convert a JVM array of paths to strings, fetching all elements in one Py4J call."""
    joined = getattr(jvm, "scala.Predef").genericWrapArray(array).mkString("\0")
    return joined.split("\0") if joined else []
