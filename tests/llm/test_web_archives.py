"""Tests for ARC to WARC conversion. All crawl data, including corrupt records, is synthetic."""

import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from spinlake.llm.arc_format import ArcReader
from spinlake.llm.warc_format import WarcRecord, read_records
from spinlake.llm.web_archives import convert_arc_files, read_warc_files

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# A payload that looks like the end of one record and the header of another.
PAGE_BODY = (
    b"\xff\x00\r\n\r\nhttp://fake.example/ 192.0.2.9 19990101000000 text/html 3\nabc\n"
    * 3
)


def make_arc_record(
    url: str, content: bytes, version: int = 1, date: str = "19961104142103"
) -> bytes:
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def make_arc_header(version: int = 1) -> bytes:
    return make_arc_record(
        "filedesc://old.arc", f"{version} 0 Test\nURL ...\n".encode(), version
    )


def convert_arc_to_warc(content: bytes) -> list[WarcRecord]:
    return [
        WarcRecord.from_arc(record, "old.arc")
        for record in ArcReader(io.BytesIO(content))
    ]


@pytest.mark.parametrize("version", [1, 2])
def test_conversion_preserves_content_and_maps_header_fields(version):
    contents = {
        "http://a.example/b c 1 é": HTTP_HEADERS + PAGE_BODY,
        "dns:a.example": b"A 1",
        "ftp://a.example/": b"",
    }
    arc_bytes = make_arc_header(version) + b"".join(
        make_arc_record(url, body, version, "199611041421")
        for url, body in contents.items()
    )
    warc_bytes = b"".join(
        record.to_bytes() for record in convert_arc_to_warc(arc_bytes)
    )
    info, page, *others = read_records(io.BytesIO(warc_bytes))
    assert [record.block for record in (page, *others)] == list(contents.values())
    record_types = [record.get("warc-type") for record in (info, page, *others)]
    assert record_types == ["warcinfo", "response", "response", "resource"]
    assert page.get("WARC-Target-URI") == "http://a.example/b%20c%201%20%C3%A9"
    assert page.get("WARC-Date") == "1996-11-04T14:21:00Z"
    assert (
        page.get("WARC-Payload-Digest")
        == f"sha256:{hashlib.sha256(PAGE_BODY).hexdigest()}"
    )
    assert page.get("ARC-Result-Code") == {1: None, 2: "200"}[version]
    assert others[0].get("Content-Type") == "text/html"
    with pytest.raises(ValueError, match="damaged"):
        list(read_records(io.BytesIO(warc_bytes.replace(b"abc", b"abd"))))


def test_arc_reader_handles_version_changes_and_skips_corrupt_data():
    corrupt_bytes = b"not a header\nhttp://x/ 192.0.2.1 19961399000000 text/html 0\n"
    truncated = make_arc_record("http://c/", PAGE_BODY, 2)[:-20]
    reader = ArcReader(
        io.BytesIO(
            make_arc_header()
            + corrupt_bytes
            + make_arc_record("http://a/", b"")
            + make_arc_header(2)
            + truncated
        )
    )
    actual = [
        (record.url, record.truncated) for record in reader if not record.describes_file
    ]
    assert actual == [("http://a/", False), ("http://c/", True)]
    assert reader.skipped_bytes == len(corrupt_bytes)


def test_deduplicates_payloads_across_files(spark, tmp_path):
    arc_dir = tmp_path / "old crawl"
    warc_dir = tmp_path / "new"
    (arc_dir / "1997").mkdir(parents=True)
    small_record = make_arc_record("http://small/", HTTP_HEADERS + PAGE_BODY[:99])
    (arc_dir / "a.arc").write_bytes(
        make_arc_header()
        + make_arc_record("http://later/", HTTP_HEADERS + PAGE_BODY, date="19990101")
        * 2
        + small_record * 2
    )
    members = [
        make_arc_header(2),
        make_arc_record("http://first/", b"HTTP/1.1 200\n\n" + PAGE_BODY, 2),
        make_arc_record("http://lost/", PAGE_BODY, 2),
    ]
    (arc_dir / "1997/b.arc.gz").write_bytes(b"".join(map(gzip.compress, members))[:-40])
    (arc_dir / "notes.txt").write_text("no archive")

    corrupt, intact = sorted(
        convert_arc_files(spark, str(arc_dir), str(warc_dir)).collect()
    )
    assert (corrupt.warc_file, corrupt.records, bool(corrupt.error)) == (
        "1997/b.warc.gz",
        2,
        True,
    )
    assert (intact.warc_file, intact.records, intact.revisits, intact.error) == (
        "a.warc",
        5,
        2,
        None,
    )
    records_df = (
        read_warc_files(spark, str(warc_dir))
        .filter("target_uri IS NOT NULL")
        .orderBy("target_uri")
    )
    first, *others = records_df.collect()
    assert first.payload == PAGE_BODY and len({row.record_id for row in others}) == 4
    revisit = ("revisit", first.record_id, b"")
    response = ("response", None, PAGE_BODY[:99])
    assert [(r.record_type, r.refers_to, r.payload) for r in others] == [
        revisit
    ] * 2 + [response] * 2
    assert (others[0].payload_digest, others[0].http_headers) == (
        first.payload_digest,
        HTTP_HEADERS.decode(),
    )

    original_bytes = (warc_dir / "a.warc").read_bytes()
    convert_arc_files(
        spark,
        str(arc_dir),
        str(warc_dir),
        F.nullif(F.col("target_uri"), F.lit("http://later/")),
    )
    assert (warc_dir / "a.warc").read_bytes() == original_bytes


def test_empty_crawl_produces_empty_output(spark, tmp_path):
    assert convert_arc_files(spark, str(tmp_path), str(tmp_path / "new")).isEmpty()
    assert read_warc_files(spark, str(tmp_path / "new")).isEmpty()
