"""Executor-side file writes and byte-range reads on any shared filesystem that PyArrow supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

MAX_OPEN_FILES = 32


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a new folder and return its fully qualified path, which resolves identically on every executor."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if file_system.exists(path):
        raise FileExistsError(f"{folder} exists already.")
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


@contextmanager
def new_file(name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task retries never leave a partial file at ``name``."""
    file_system, path = _resolve_filesystem(name)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


class RangeReader:
    """Byte-range reader for the files in a folder, with an LRU cache of open file handles."""

    def __init__(self, folder: str):
        self._file_system, self._folder = _resolve_filesystem(folder)
        self._open: dict[str, pa.NativeFile] = {}

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        file = self._open.pop(name, None) or self._file_system.open_input_file(
            f"{self._folder}/{name}"
        )
        self._open[name] = file
        if len(self._open) > MAX_OPEN_FILES:
            self._open.pop(next(iter(self._open))).close()
        return file.read_at(file.size() - offset if length is None else length, offset)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for file in self._open.values():
            file.close()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark path for PyArrow, mapping Hadoop's ``s3a`` to ``s3`` and URL-encoding it."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))
