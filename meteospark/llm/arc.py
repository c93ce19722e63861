"""Reader for ARC, the web archive format that preceded WARC.

Each record is a header line followed by the number of bytes it declares. The first record describes the file and
specifies the format version, which determines the fields in subsequent header lines.
"""

import io
import re
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from meteospark.llm.shared_files import read_up_to

DESCRIPTION_SCHEME = "filedesc:"

# Version 1: URL, IP address, date, content type, length. Version 2 adds the status code, checksum, redirect
# target, record offset and filename before the length. Some crawlers left unescaped spaces in URLs.
_COMMON_HEADER_FIELDS = rb"(?P<url>\S.*?) (?P<address>\S+) (?P<date>\d{8,17}) (?P<content_type>\S+(?:; \S+)*)"
_HEADER_PATTERNS = {
    b"1": re.compile(_COMMON_HEADER_FIELDS + rb" (?P<length>\d{1,18})\r?\n"),
    b"2": re.compile(
        _COMMON_HEADER_FIELDS + rb" \S+ \S+ \S+ \d+ \S+ (?P<length>\d{1,18})\r?\n"
    ),
}
_MAX_LINE_BYTES = 1 << 24


class ArcRecord(NamedTuple):
    url: str
    address: str
    date: datetime
    content_type: str
    block: bytes
    truncated: bool


class ArcReader:
    """Iterate over the ARC records in a stream, skipping malformed lines until the next valid header.

    ``skipped_bytes`` counts the bytes skipped. An incomplete final record is returned with ``truncated`` set.
    """

    def __init__(self, stream: io.BufferedReader):
        self._stream = stream
        self.skipped_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        version = None
        while line := self._stream.readline(_MAX_LINE_BYTES):
            if line.isspace():
                continue
            is_file_header = line.startswith(DESCRIPTION_SCHEME.encode())
            record = self._read_record(line, None if is_file_header else version)
            if record is None:
                self.skipped_bytes += len(line)
                continue
            if is_file_header:
                version = record.block[:1]
            yield record

    def _read_record(self, line: bytes, version: bytes | None) -> ArcRecord | None:
        patterns = (
            [_HEADER_PATTERNS[version]]
            if version in _HEADER_PATTERNS
            else _HEADER_PATTERNS.values()
        )
        header = next(
            filter(None, (pattern.fullmatch(line) for pattern in patterns)), None
        )
        if header is None or (date := _parse_date(header["date"].decode())) is None:
            return None
        url, address, content_type = (
            header[name].decode(errors="backslashreplace")
            for name in ("url", "address", "content_type")
        )
        block = read_up_to(self._stream, int(header["length"]))
        return ArcRecord(
            url, address, date, content_type, block, len(block) < int(header["length"])
        )


def _parse_date(digits: str) -> datetime | None:
    """Parse a UTC YYYYMMDDhhmmss timestamp, tolerating writers that truncate it or append milliseconds."""
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}")
    except ValueError:
        return None
