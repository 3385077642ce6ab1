"""Executor-side file I/O. Spark's writers cannot set file names, and its readers would load entire files.

Tasks access storage through pyarrow, which reads its credentials from the executor environment.
The module is pickled by value, so this package does not need to be installed on executors.
"""

import io
import re
import string
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

READ_AHEAD_BYTES = 2**22


def open_file(uri: str) -> io.BufferedReader:
    """Open a file in shared storage as a buffered stream of raw bytes."""
    storage, path = _resolve_uri(uri)
    return io.BufferedReader(storage.open_input_file(path), READ_AHEAD_BYTES)


class TaskFolder:
    """A directory in shared storage, identified by its fully qualified URI."""

    def __init__(self, uri: str):
        self._storage, root = _resolve_uri(uri)
        self._root, self._made = root.rstrip("/"), set()

    def sizes(self, subdir: str) -> dict[str, int]:
        """Return the sizes of all files under ``subdir`` by relative path; empty if it does not exist."""
        base = f"{self._root}/{subdir}"
        entries = self._storage.get_file_info(
            fs.FileSelector(base, allow_not_found=True, recursive=True)
        )
        return {
            entry.path.removeprefix(f"{base}/"): entry.size
            for entry in entries
            if entry.is_file
        }

    @contextmanager
    def create(self, name: str) -> Iterator[BinaryIO]:
        """Open a temporary file for writing and rename it to ``name`` on success, replacing any existing file."""
        target = f"{self._root}/{name}"
        parent = target.rpartition("/")[0]
        if parent not in self._made:
            self._storage.create_dir(parent)
            self._made.add(parent)
        temp_path = f"{parent}/.draft-{uuid4().hex}"
        with self._storage.open_output_stream(temp_path, compression=None) as file:
            yield file
        self._storage.move(temp_path, target)

    def put(self, name: str, text: str) -> None:
        with self.create(name) as file:
            file.write(text.encode())


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI for pyarrow, mapping s3a/s3n to s3 and escaping non-ASCII characters."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri), safe=string.punctuation)
    )
