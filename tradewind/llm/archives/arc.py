"""Reader for ARC versions 1 and 2. A record is a header line and content of the declared length."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from tradewind.llm.archives.files import read_line, read_up_to

# Header fields that follow the URL, IP address, date and content type.
_TRAILING_FIELDS_BY_VERSION = {
    1: ("length",),
    2: ("status", "checksum", "location", "offset", "filename", "length"),
}
# Old crawlers left spaces in URLs and content types, so parsing anchors on the IP address and date.
_ADDRESS_AND_DATE = re.compile(r" ([0-9A-Fa-f.:]{2,45}|-) (\d{8,17}) ", re.ASCII)
VERSION_BLOCK_PREFIX = "filedesc:"


@dataclass(frozen=True)
class ArcRecord:
    """A capture, or the version block that starts a file. `date` is in ISO 8601."""

    version: int
    url: str
    address: str
    date: str
    content_type: str
    details: dict[str, str]
    content: bytes

    @property
    def truncated(self) -> bool:
        """Whether the file ended before the declared length."""
        return len(self.content) < int(self.details["length"])


class ArcReader:
    """Iterates over the records of a stream. Each version block sets the layout of later headers.

    After corrupt data, reading resumes at the next valid header line. `skipped_bytes` counts the
    bytes discarded.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.skipped_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        version = 1
        while raw_line := read_line(self._stream):
            line = _decode_line(raw_line).strip(" \r\n")
            # A version block's header uses the version declared in its content, so try both.
            is_version_block = line.startswith(VERSION_BLOCK_PREFIX)
            header = (
                _parse_header(line, 2) or _parse_header(line, 1)
                if is_version_block
                else _parse_header(line, version)
            )
            if header is None:
                self.skipped_bytes += len(raw_line) if line else 0
                continue
            content = read_up_to(self._stream, int(header[-1]["length"]))
            if is_version_block:
                version = 2 if content.startswith(b"2 ") else 1
            yield ArcRecord(version, *header, content)


def _parse_header(
    line: str, version: int
) -> tuple[str, str, str, str, dict[str, str]] | None:
    match = _ADDRESS_AND_DATE.search(line)
    field_names = _TRAILING_FIELDS_BY_VERSION[version]
    if not match:
        return None
    content_type, *values = line[match.end() :].rsplit(" ", len(field_names))
    if len(values) < len(field_names) or not re.fullmatch(r"[0-9]{1,18}", values[-1]):
        return None
    url = line[: match.start()]
    details = dict(zip(field_names, values))
    return url, match[1], _iso_date(match[2]), content_type, details


def _iso_date(digits: str) -> str:
    """Convert a GMT YYYYMMDDhhmmss timestamp to ISO 8601.

    Short input is right-padded with zeros. Invalid dates fall back to the Unix epoch.
    """
    digits = digits.ljust(14, "0")
    try:
        timestamp = datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}")
    except ValueError:
        timestamp = datetime(1970, 1, 1)
    return f"{timestamp.isoformat()}Z"


def _decode_line(line: bytes) -> str:
    try:
        return line.decode()
    except UnicodeDecodeError:
        return line.decode("latin-1")
