"""Binary files that tasks read and write themselves, on a file system that all machines share."""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.operators.ordering import POSITION, number_rows

_BUFFER_BYTES = 1 << 18
_READ_BYTES = 1 << 24


class FileTasks:
    """Gives each file of a table with a ``path`` column a task of its own."""

    def __init__(self, files: DataFrame):
        numbered, self._count = number_rows(
            files.select("path").dropna().distinct(), ["path"]
        )
        self.files = numbered.select("path", F.col(POSITION).cast("int").alias("task"))

    def deal(self, rows: DataFrame) -> DataFrame:
        """Send ``files``, or rows joined to them, to their tasks."""
        return rows.repartitionById(max(self._count, 1), "task").drop("task")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", path)
    return fs.FileSystem.from_uri(path)


def read_range(path: str, offset: int, size: int) -> bytes:
    system, location = _resolve_filesystem(path)
    with system.open_input_file(location) as file:
        return file.read_at(size, offset)


def open_stream(path: str) -> io.BufferedReader:
    """The content of a file, decompressed if its name says that it is compressed."""
    system, location = _resolve_filesystem(path)
    return io.BufferedReader(system.open_input_stream(location), _BUFFER_BYTES)


class _TolerantGzipReader(io.RawIOBase):
    """Gzipped content that ends where it can no longer be decompressed. Errors of the file system still raise."""

    def __init__(self, compressed: pa.NativeFile):
        self._compressed = compressed
        self._content = gzip.GzipFile(fileobj=compressed, mode="rb")
        self.damaged = False

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        try:
            return 0 if self.damaged else self._content.readinto1(buffer)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            self.damaged = True
            return 0

    def close(self) -> None:
        self._compressed.close()
        super().close()


def open_salvaging(path: str) -> io.BufferedReader:
    """Like ``open_stream``, but a gzipped file that is cut short or corrupt just ends there; see ``met_damage``."""
    if not path.endswith(".gz"):
        return open_stream(path)
    system, location = _resolve_filesystem(path)
    return io.BufferedReader(
        _TolerantGzipReader(system.open_input_stream(location, compression=None)),
        _BUFFER_BYTES,
    )


def is_stream_corrupt(stream: io.BufferedReader) -> bool:
    return getattr(stream.raw, "damaged", False)


def read_up_to(stream: io.BufferedReader, size: int) -> bytes:
    """Read ``size`` bytes or what is left, without setting aside memory for a size that may be corrupt."""
    parts = []
    while size and (part := stream.read(min(size, _READ_BYTES))):
        parts.append(part)
        size -= len(part)
    return b"".join(parts)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears whole or not at all, so that a task can be run again after a failure."""
    system, location = _resolve_filesystem(path)
    folder, _, name = location.rpartition("/")
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    system.create_dir(folder)
    with system.open_output_stream(
        draft, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    system.move(draft, location)
