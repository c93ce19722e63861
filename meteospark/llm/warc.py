"""Write WARC 1.1 records and read WARC files into a DataFrame."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from meteospark.llm.shared_files import FileTasks, open_stream, read_up_to

# Maps output columns to lowercase WARC header names.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
}
_RECORD_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("path", *_HEADER_COLUMNS, "http_headers")]
    + [("payload", pa.binary()), ("intact", pa.bool_())]
)
_END_OF_HTTP_HEADERS = re.compile(rb"\n\r?\n")
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10


def labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and payload. Any other block is returned entirely as payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _END_OF_HTTP_HEADERS.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def encode_record(
    headers: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a standalone gzip member, adding the block's digest and length to ``headers``."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": str(len(block)),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in all_headers.items()
        if value is not None
    )
    record = b"".join(
        [b"WARC/1.1\r\n", header_lines.encode(), b"\r\n", block, b"\r\n\r\n"]
    )
    return zlib.compress(record, compression_level, _GZIP_WINDOW)


def parse_records(stream: io.BufferedReader) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its block. Bytes between records are skipped."""
    for line in stream:
        if line.startswith(b"WARC/"):
            headers = {}
            while header := stream.readline().strip():
                name, _, value = header.decode(errors="replace").partition(":")
                headers[name.lower()] = value.strip()
            length = headers.get("content-length", "")
            yield headers, read_up_to(stream, int(length) if length.isdecimal() else 0)


def read_warc(files: DataFrame) -> DataFrame:
    """Read the plain or gzipped WARC files listed in the ``path`` column, returning one row per record.

    Each row has the main WARC headers, ``http_headers`` and ``payload``. ``intact`` is true if the block matches its
    declared length and, when present, its SHA-1 digest. Missing headers are null. Null paths are ignored, and
    duplicate paths are read once. Each file is streamed by a single task.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_stream(path) as stream:
                for headers, block in parse_records(stream):
                    rows.append(_as_row(path, headers, block))
                    buffered_bytes += len(block) + _ROW_BYTES
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)

    tasks = FileTasks(files)
    return tasks.deal(tasks.files).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _as_row(path: str, headers: dict[str, str], block: bytes) -> tuple:
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = split_http(block) if is_http else (b"", block)
    digest = headers.get("warc-block-digest", "")
    is_intact = headers.get("content-length") == str(len(block))
    is_intact = is_intact and (
        not digest.startswith("sha1:") or digest == labelled_digest(block)
    )
    return (
        path,
        *map(headers.get, _HEADER_COLUMNS.values()),
        http_headers.decode("latin-1"),
        payload,
        is_intact,
    )
