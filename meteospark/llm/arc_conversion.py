"""Convert ARC files to WARC, deduplicating large payloads.

The first pass computes the payload digest of every response. Spark selects one original per digest, and the second
pass streams each ARC file into a WARC file, writing duplicates as revisit records. Payloads are never shuffled.
"""

import io
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.execution import materialize_as_table
from meteospark.llm.arc import DESCRIPTION_SCHEME, ArcReader, ArcRecord
from meteospark.llm.shared_files import (
    FileTasks,
    create_file,
    is_stream_corrupt,
    open_salvaging,
    open_stream,
)
from meteospark.llm.warc import encode_record, labelled_digest, split_http
from meteospark.operators.lookups import GROUP_ROWS, Lookup
from meteospark.sources.output import OutputFolder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_TYPES = ("warcinfo", "response", "resource", "revisit")
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_CAPTURE_SCHEMA = (
    "path string, number long, record_id string, target_uri string, date string, payload_digest string, "
    "http_headers string"
)
_CAPTURES_PER_BATCH = 2_000

_Opener = Callable[[str], io.BufferedReader]


def convert_arc(
    files: DataFrame,
    out_dir: str | None = None,
    precedence: Column | None = None,
    min_revisit_bytes: int = 1_000,
    compression_level: int = 1,
    salvage: bool = False,
) -> DataFrame:
    """Convert each plain or gzipped ARC file in the ``path`` column to a gzipped WARC file in ``out_dir``.

    The file header becomes a warcinfo record, HTTP responses become response records, and the rest become resource
    records. Record ids are derived from the filename and the record, so reruns produce byte-identical output.

    Non-truncated responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: one is kept
    and the rest become revisit records. The original is the first when ordered by ``precedence``, an expression over
    ``target_uri``, ``date`` and ``http_headers``. By default, and on ties, the earliest capture is kept.

    Returns each output ``path`` with its ``source``, record counts by type, and unparseable ``skipped_bytes``.
    Null paths are ignored and duplicate paths are converted once. The job fails if a file cannot be read or
    decompressed. With ``salvage``, a truncated or corrupt gzip file is instead converted up to the point where the
    error is detected and flagged as ``damaged``; its last records may be incorrect.
    """
    output_root = OutputFolder.for_job(files.sparkSession, out_dir, "convert_arc").root
    tasks = FileTasks(files)
    opener = open_salvaging if salvage else open_stream

    def list_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for rows in batched(
                _read_captures(path, opener, min_revisit_bytes), _CAPTURES_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(rows)

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path, revisits in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("path")
        ):
            yield pa.RecordBatch.from_pylist(
                [_convert_file(path, opener, revisits, output_root, compression_level)]
            )

    captures = materialize_as_table(
        tasks.deal(tasks.files).mapInArrow(list_captures, _CAPTURE_SCHEMA)
    )
    plan = tasks.files.join(
        _find_revisits(captures, F.col("date") if precedence is None else precedence),
        "path",
        "left",
    )
    counts_ddl = ", ".join(f"{name} long" for name in (*_RECORD_TYPES, "skipped_bytes"))
    sorted_plan = tasks.deal(plan).sortWithinPartitions("path", "number")
    return materialize_as_table(
        sorted_plan.mapInArrow(
            convert_partition,
            f"path string, source string, {counts_ddl}, damaged boolean",
        )
    )


def _find_revisits(captures: DataFrame, precedence: Column) -> DataFrame:
    """Return the ``path`` and ``number`` of each duplicate capture, with its original's id, URI and date."""
    original = F.min(
        F.struct(
            precedence.alias("precedence"),
            "date",
            "path",
            "number",
            "record_id",
            "target_uri",
        )
    )
    payloads = captures.groupBy("payload_digest").agg(
        original.alias("original"), F.count("*").alias(GROUP_ROWS)
    )
    duplicate_lookup = Lookup(
        payloads.filter(F.col(GROUP_ROWS) > 1), ["payload_digest"], materialize_as_table
    )
    matches = duplicate_lookup.join_to(
        captures.select("payload_digest", "path", "number", "record_id"), "inner"
    )
    revisits = matches.filter("path != original.path OR number != original.number")
    return revisits.select(
        "path", "number", "original.record_id", "original.target_uri", "original.date"
    )


def _build_warc_headers(
    record: ArcRecord, path: str, record_index: int
) -> dict[str, str | None]:
    """Build WARC headers from an ARC record, its source path and its index in the file."""
    date = record.date.isoformat() + "Z"
    record_key = f"{path.rpartition('/')[2]} {record_index} {date} {record.url}"
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, record_key)}>",
        "WARC-Date": date,
        "Content-Type": record.content_type,
        "WARC-Truncated": "unspecified" if record.truncated else None,
    }
    if record.url.startswith(DESCRIPTION_SCHEME):
        return headers
    http_headers, payload = split_http(record.block)
    return headers | {
        "WARC-Type": "response" if http_headers else "resource",
        "Content-Type": (
            "application/http; msgtype=response"
            if http_headers
            else record.content_type
        ),
        "WARC-Target-URI": _INVALID_HEADER_CHARS.sub(
            lambda match: quote(match[0]), record.url
        ),
        "WARC-IP-Address": (
            None if record.address in ("-", "0", "0.0.0.0") else record.address
        ),
        "WARC-Payload-Digest": labelled_digest(payload),
    }


def _read_captures(path: str, opener: _Opener, min_bytes: int) -> Iterator[dict]:
    with opener(path) as stream:
        for record_index, record in enumerate(ArcReader(stream)):
            http_headers, payload = split_http(record.block)
            if len(payload) < min_bytes or record.truncated:
                continue
            headers = _build_warc_headers(record, path, record_index)
            if headers["WARC-Type"] == "response":
                yield {
                    "path": path,
                    "number": record_index,
                    "record_id": headers["WARC-Record-ID"],
                    "target_uri": headers["WARC-Target-URI"],
                    "date": headers["WARC-Date"],
                    "payload_digest": headers["WARC-Payload-Digest"],
                    "http_headers": http_headers.decode("latin-1"),
                }


def _convert_file(
    source: str,
    opener: _Opener,
    revisits: Iterator[dict],
    out_dir: str,
    compression_level: int,
) -> dict:
    """Convert one ARC file and return its report row. ``revisits`` must be sorted by record number."""
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
    path = f"{out_dir}/{stem}-{xxhash.xxh3_64_hexdigest(source.encode())}.warc.gz"
    counts = Counter(dict.fromkeys(_RECORD_TYPES, 0))
    revisit = next(revisits, None)
    with opener(source) as stream, create_file(path) as target:
        reader = ArcReader(stream)
        for record_index, record in enumerate(reader):
            headers, block = (
                _build_warc_headers(record, source, record_index),
                record.block,
            )
            if revisit is not None and revisit["number"] == record_index:
                headers |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": _REVISIT_PROFILE,
                    "WARC-Refers-To": revisit["record_id"],
                    "WARC-Refers-To-Target-URI": revisit["target_uri"],
                    "WARC-Refers-To-Date": revisit["date"],
                }
                block, revisit = split_http(block)[0], next(revisits, None)
            target.write(encode_record(headers, block, compression_level))
            counts[headers["WARC-Type"]] += 1
    error_stats = {
        "skipped_bytes": reader.skipped_bytes,
        "damaged": is_stream_corrupt(stream),
    }
    return {"path": path, "source": source, **counts, **error_stats}
