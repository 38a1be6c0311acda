"""Reader for ARC files, the web archive format that preceded WARC (Burner and Kahle, 1996).

Each record is a header line ending with the content length, followed by the content. The first
record describes the file and declares the version, which determines the fields of later headers.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

# Crawlers wrote spaces into URLs and content types, so the surrounding fields delimit them.
_COMMON_FIELDS_PATTERN = (
    rb"(?P<url>[A-Za-z][A-Za-z0-9+.-]*+:.*?) (?P<ip>[0-9A-Fa-f.:-]++) (?P<date>[0-9]{8,17}+) "
    rb"(?P<content_type>.*?) ?"
)
_V2_FIELDS_PATTERN = (
    rb"(?<= )(?P<result_code>[0-9-]++) (?P<checksum>\S++) (?P<location>\S++) "
    rb"(?P<declared_offset>[0-9]++) (?P<filename>\S++) "
)
_LENGTH_PATTERN = rb"(?<= )(?P<length>[0-9]{1,15}+)\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + _LENGTH_PATTERN),
    2: re.compile(_COMMON_FIELDS_PATTERN + _V2_FIELDS_PATTERN + _LENGTH_PATTERN),
}

_MAX_LINE_BYTES = 1 << 20
_READ_BYTES = 1 << 20


@dataclass(frozen=True)
class ArcRecord:
    """A record at ``offset`` in the uncompressed file. ``extras`` holds the v2-only fields."""

    offset: int
    url: str
    ip: str
    date: datetime
    content_type: str
    extras: dict[str, str]
    content: bytes
    truncated: bool

    @property
    def describes_file(self) -> bool:
        """Whether this is the ``filedesc`` record that starts an ARC file."""
        return self.url.startswith("filedesc:")


class ArcReader:
    """Iterates over the records of an uncompressed stream of one or more concatenated ARC files.

    Content is read by its declared length, without validation. Lines between records that are not
    valid headers are skipped and, unless blank, counted in ``skipped_bytes``. A record cut off by
    the end of the stream is marked as truncated.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self.skipped_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        version, offset = 1, 0
        while line := self._stream.readline(_MAX_LINE_BYTES):
            # The filedesc header precedes the version number, so try both, the stricter v2 first.
            versions = (2, 1) if line.startswith(b"filedesc:") else (version,)
            fields = next(
                filter(None, (_parse_header(line, v) for v in versions)), None
            )
            if fields is None:
                self.skipped_bytes += len(line) if line.strip() else 0
                offset += len(line)
                continue
            length = int(fields.pop("length"))
            content = self._read(length)
            common_fields = [
                fields.pop(name) for name in ("url", "ip", "date", "content_type")
            ]
            record = ArcRecord(
                offset, *common_fields, fields, content, len(content) < length
            )
            if record.describes_file:
                version = 2 if content.startswith(b"2 ") else 1
            offset += len(line) + len(content)
            yield record

    def _read(self, length: int) -> bytes:
        """Read up to ``length`` bytes in chunks, to avoid a huge allocation if it is corrupt."""
        chunks = []
        while length and (chunk := self._stream.read(min(length, _READ_BYTES))):
            chunks.append(chunk)
            length -= len(chunk)
        return b"".join(chunks)


def _parse_header(line: bytes, version: int) -> dict | None:
    if not (match := _HEADER_PATTERNS[version].fullmatch(line)):
        return None
    fields = {
        name: _escape_header_bytes(value) for name, value in match.groupdict().items()
    }
    digits = fields["date"].ljust(14, "0")
    try:
        date = datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}Z")
    except ValueError:
        return None
    return fields | {"url": fields["url"].replace(" ", "%20"), "date": date}


def _escape_header_bytes(value: bytes) -> str:
    """Percent-encode bytes outside printable ASCII, since headers have no declared encoding."""
    return re.sub(rb"[^ -~]", lambda match: b"%%%02X" % match[0][0], value).decode()
