"""Convert a crawl's legacy ARC files to WARC with payload deduplication, and read WARC files.

The ARC files are read twice. The first pass yields only digests, from which Spark picks the
canonical record for each payload. The second converts each ARC file to one WARC file, given the
records to write as revisits. No payload is shuffled, and a task holds one record at a time.
"""

import gzip
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from io import BufferedReader
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spinlake.llm.arc_format import ArcReader
from spinlake.llm.warc_format import WarcRecord, read_records
from spinlake.operators.joins import lookup_join
from spinlake.operators.spreading import shuffle_partitions
from spinlake.sources.feeds import relative_path
from spinlake.sources.filesystem import Location
from spinlake.sources.scratch import materialize
from spinlake.sources.shipping import Batches, map_batches
from spinlake.sources.task_files import TaskFolder

MIN_REVISIT_BYTES = 100

# Maps column names to WARC header fields.
_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "truncated": "WARC-Truncated",
}
_STRING_COLUMNS = dict.fromkeys(["file", *_FIELDS, "http_headers"], pa.string())
_CAPTURE_SCHEMA = pa.schema(_STRING_COLUMNS | {"payload_bytes": pa.int64()})
_RECORD_SCHEMA = pa.schema(_STRING_COLUMNS | {"payload": pa.binary()})
_COUNTER_COLUMNS = ("records", "revisits", "truncated", "skipped_bytes")
_REPORT_SCHEMA = pa.schema(
    dict.fromkeys(("arc_file", "warc_file", "error"), pa.string())
    | dict.fromkeys(_COUNTER_COLUMNS, pa.int64())
)

_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20
_GZIP_MAGIC = b"\x1f\x8b"


def convert_arc_files(
    spark: SparkSession,
    arc_folder: str,
    warc_folder: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write ``NAME.warc.gz`` for each ``NAME.arc.gz`` under a folder, one gzip member per record.

    An uncompressed ``NAME.arc`` becomes ``NAME.warc``. Files starting with ``_`` or ``.`` are
    skipped as incomplete. Among HTTP responses with identical payloads of at least
    ``min_revisit_bytes``, the first stays a response and the duplicates become revisits of it.
    Records are ordered by ``precedence`` (an expression on the string columns of
    :func:`read_warc_files`, nulls last), then by date and record id. Empty payloads and truncated
    records are never deduplicated.

    Returns one row per ``arc_file`` with its ``warc_file``, its counts of ``records``, ``revisits``
    and ``truncated`` records, its ``skipped_bytes``, and the ``error`` if decompression failed;
    records before the failure are still converted. An empty folder yields no rows. The job is
    idempotent: reruns and retries after executor loss write the same bytes to the same paths.
    """
    source = TaskFolder.at(Location(spark, arc_folder))
    Location(spark, warc_folder).make_folder()
    target = TaskFolder.at(Location(spark, warc_folder))
    files = _list_files(spark, arc_folder, "*.{arc,arc.gz}")

    def index_captures(batches: Batches) -> Batches:
        captures = (
            _record_to_row(name, record) | {"payload_bytes": len(record.payload)}
            for name in _iter_file_names(batches)
            for record in _convert_arc_records(source, name, {})
        )
        return _batch_rows(captures, _CAPTURE_SCHEMA)

    def convert_file(plan: pa.Table) -> pa.Table:
        name = plan["file"][0].as_py()
        originals = dict(
            zip(plan["record_id"].to_pylist(), plan["original"].to_pylist())
        )
        report = {
            "arc_file": name,
            "warc_file": re.sub(r"\.arc(?=(\.gz)?\Z)", ".warc", name),
        }
        counters = Counter(dict.fromkeys(_COUNTER_COLUMNS, 0))
        with target.create(report["warc_file"]) as file:
            for record in _convert_arc_records(source, name, report):
                original = originals.get(record.get("WARC-Record-ID"))
                content = (
                    record.as_revisit(**original) if original else record
                ).to_bytes()
                if name.endswith(".gz"):
                    content = gzip.compress(content, compression_level, mtime=0)
                file.write(content)
                is_truncated = record.get("WARC-Truncated") is not None
                counters.update(
                    records=1, revisits=bool(original), truncated=is_truncated
                )
        return pa.Table.from_pylist([{**counters, **report}], _REPORT_SCHEMA)

    captures = materialize(
        map_batches(files, index_captures, from_arrow_schema(_CAPTURE_SCHEMA))
    )
    revisits = _find_revisits(
        captures, F.lit(0) if precedence is None else precedence, min_revisit_bytes
    )
    plans = files.unionByName(revisits, allowMissingColumns=True)
    # A plan is small but its file is large, so AQE must not coalesce these partitions by size.
    by_file = plans.repartition(shuffle_partitions(plans), "file").groupBy("file")
    return materialize(
        by_file.applyInArrow(convert_file, from_arrow_schema(_REPORT_SCHEMA))
    )


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record of the ``.warc`` and ``.warc.gz`` files under a folder.

    The string columns are ``file``, ``record_id``, ``record_type``, ``target_uri``, ``date``,
    ``payload_digest``, ``refers_to``, ``truncated`` and ``http_headers``; missing fields are null.
    The binary ``payload`` of a revisit is empty. A corrupt file fails the job.
    """
    source = TaskFolder.at(Location(spark, folder))

    def read_file(name: str) -> Iterator[dict]:
        with _open_decompressed(source, name) as stream:
            try:
                for record in read_records(stream):
                    yield _record_to_row(name, record) | {"payload": record.payload}
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{name} is damaged: {error}") from error

    def read_partition(batches: Batches) -> Batches:
        return _batch_rows(
            (row for name in _iter_file_names(batches) for row in read_file(name)),
            _RECORD_SCHEMA,
        )

    files = _list_files(spark, folder, "*.{warc,warc.gz}")
    return map_batches(files, read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _find_revisits(
    captures: DataFrame, precedence: Column, min_bytes: int
) -> DataFrame:
    """Return the ``file`` and ``record_id`` of each duplicate response, with its ``original``."""
    candidates = captures.where(
        (F.col("http_headers") != "")
        & F.col("truncated").isNull()
        & (F.col("payload_bytes") >= max(min_bytes, 1))
    )
    sort_key = F.struct(precedence.isNull(), precedence, "date", "record_id")
    original = F.min_by(F.struct("record_id", "target_uri", "date"), sort_key).alias(
        "original"
    )
    payloads = candidates.groupBy("payload_digest").agg(
        original, F.count("*").alias("copies")
    )
    return (
        lookup_join(candidates, payloads.where("copies > 1"), ["payload_digest"])
        .where("record_id != original.record_id")
        .select("file", "record_id", "original")
    )


def _list_files(spark: SparkSession, folder: str, glob_pattern: str) -> DataFrame:
    """List the matching files, partitioned by file size, without reading their content."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=glob_pattern
    )
    name = relative_path(Location(spark, folder), F.col("_metadata.file_path"))
    return reader.load(folder).select(name.alias("file"))


def _iter_file_names(batches: Batches) -> Iterator[str]:
    return (name for batch in batches for name in batch["file"].to_pylist())


@contextmanager
def _open_decompressed(folder: TaskFolder, name: str) -> Iterator[BinaryIO]:
    with folder.open(name) as file:
        stream = BufferedReader(file, _BUFFER_BYTES)
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek().startswith(_GZIP_MAGIC)
            else stream
        )


def _convert_arc_records(
    folder: TaskFolder, name: str, report: dict
) -> Iterator[WarcRecord]:
    """Yield an ARC file's records as WARC, recording errors and skipped bytes in ``report``."""
    with _open_decompressed(folder, name) as stream:
        reader = ArcReader(stream)
        try:
            yield from (WarcRecord.from_arc(record, name) for record in reader)
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["error"] = str(error)
        report["skipped_bytes"] = reader.skipped_bytes


def _record_to_row(name: str, record: WarcRecord) -> dict:
    fields = {column: record.get(field) for column, field in _FIELDS.items()}
    return {
        "file": name,
        **fields,
        "http_headers": record.http_headers.decode("latin-1"),
    }


def _batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row.values() if isinstance(value, str | bytes)
        )
        if buffer_size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
