"""Read and write WARC 1.1 records (ISO 28500), and convert ARC records to WARC."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO
from uuid import NAMESPACE_URL, uuid5

from spinlake.llm.arc_format import ArcRecord

HTTP_RESPONSE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")
_UNKNOWN_ADDRESSES = ("-", "0", "0.0.0.0")


@dataclass(frozen=True)
class WarcRecord:
    """Header ``fields`` and a content ``block``. Serialization adds the block length and digest."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def from_arc(cls, record: ArcRecord, arc_name: str) -> WarcRecord:
        """Convert an ARC record to WARC, preserving its content byte for byte.

        The file header becomes ``warcinfo``, HTTP and DNS responses become ``response``, and
        anything else ``resource``. The record id is derived from the URL, date, file name and
        offset, so conversion is deterministic. Fields with no WARC equivalent get an ``ARC-`` prefix.
        """
        record_type = "resource"
        content_type = record.content_type
        if record.describes_file:
            record_type = "warcinfo"
        elif record.url.lower().startswith("dns:"):
            record_type = "response"
        elif record.content.startswith(b"HTTP/"):
            record_type = "response"
            content_type = HTTP_RESPONSE
        date = record.date.isoformat().replace("+00:00", "Z")
        record_uuid = uuid5(
            NAMESPACE_URL, f"{record.url} {date} {arc_name} {record.offset}"
        )
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{record_uuid.urn}>",
            "WARC-Date": date,
            "Content-Type": (
                content_type if "/" in content_type else "application/octet-stream"
            ),
        }
        if record_type != "warcinfo":
            fields["WARC-Target-URI"] = record.url
            fields["WARC-Payload-Digest"] = digest(cls(fields, record.content).payload)
            if record.ip not in _UNKNOWN_ADDRESSES:
                fields["WARC-IP-Address"] = record.ip
        if record.truncated:
            fields["WARC-Truncated"] = "unspecified"
        for name, value in record.extras.items():
            if value != "-":
                fields[f"ARC-{name.replace('_', '-').title()}"] = value
        return cls(fields, record.content)

    @cached_property
    def http_headers(self) -> bytes:
        """The status line and headers of an HTTP response; empty for any other block."""
        if not self.get("Content-Type", "").startswith("application/http"):
            return b""
        delimiter = _END_OF_HTTP_HEADERS.search(self.block)
        return self.block[: delimiter.end()] if delimiter else self.block

    @property
    def payload(self) -> bytes:
        """The block without its HTTP headers."""
        return self.block[len(self.http_headers) :]

    def get(self, name: str, default: str | None = None) -> str | None:
        """Look up a header field by case-insensitive name."""
        return self._by_lower_name.get(name.lower(), default)

    def as_revisit(self, record_id: str, target_uri: str, date: str) -> WarcRecord:
        """Return a revisit record that drops the duplicate payload and references the original."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": target_uri,
            "WARC-Refers-To-Date": date,
        }
        return WarcRecord(self.fields | revisit_fields, self.http_headers)

    def to_bytes(self) -> bytes:
        """Serialize the record as uncompressed WARC."""
        block_fields = {
            "WARC-Block-Digest": digest(self.block),
            "Content-Length": len(self.block),
        }
        header = "".join(
            f"{name}: {value}\r\n"
            for name, value in (self.fields | block_fields).items()
        )
        return f"WARC/1.1\r\n{header}\r\n".encode() + self.block + b"\r\n\r\n"

    @cached_property
    def _by_lower_name(self) -> dict[str, str]:
        return {name.lower(): value for name, value in self.fields.items()}


def digest(content: bytes) -> str:
    """Return the SHA-256 digest in WARC's ``algorithm:value`` format."""
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Parse an uncompressed WARC stream. Raises ``ValueError`` on a truncated or corrupt block."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A record begins with {line[:40]!r}.")
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        unfolded = re.sub(rb"\r?\n[ \t]+", b" ", b"".join(header_lines))
        pairs = (
            field.decode(errors="replace").partition(":")
            for field in unfolded.splitlines()
        )
        header = WarcRecord({name: value.strip() for name, _, value in pairs}, b"")
        length = int(header.get("Content-Length", "0"))
        block = stream.read(length)
        expected_digest = header.get("WARC-Block-Digest", "")
        is_hex_sha256 = re.fullmatch("sha256:[0-9a-f]{64}", expected_digest)
        if len(block) < length or (is_hex_sha256 and expected_digest != digest(block)):
            raise ValueError(f"The block of {header.get('WARC-Record-ID')} is damaged.")
        yield WarcRecord(header.fields, block)
