"""Convert raw files to rows of numbered lines, and restore those rows as loadable files.

Most files are restored to their original path. Other paths are encoded in a way that preserves
directory depth and file extension and that :func:`archived_path` reverses: unsafe characters are
percent-encoded, and a name that would be hidden or allow path traversal becomes ``~0~NAME``. Large
files roll over into chunks named ``~1~NAME``, ``~2~NAME`` etc. so they can be written in parallel.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spinlake.operators.joins import lookup_join
from spinlake.sources.feeds import Feed, relative_path
from spinlake.sources.filesystem import Location
from spinlake.sources.scratch import materialize
from spinlake.sources.shipping import Batches, map_batches
from spinlake.sources.task_files import TaskFolder


def read_numbered_lines(spark: SparkSession, root: Location, feed: Feed) -> DataFrame:
    """Read all lines in a feed's directory as ``file_path``, ``line_no`` and ``raw_line``.

    Large files are split into blocks that are read in parallel. Each task numbers its own lines,
    and those numbers are then offset by the line count of the preceding blocks.
    """
    feed.refuse_hidden_files(root)
    raw_lines = spark.read.text(str(root / feed.folder), recursiveFileLookup=True)
    indexed_lines = materialize(
        raw_lines.select(
            relative_path(root, F.col("_metadata.file_path")).alias("file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("count"),
            F.col("value").alias("raw_line"),
        )
    )
    block_keys = ["file_path", "block"]
    block_stats = indexed_lines.groupBy(*block_keys).agg(
        F.count("*").alias("lines"), F.max("count").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    offsets = materialize(
        block_stats.select(
            *block_keys, (cumulative_lines - F.col("last")).alias("shift")
        )
    )
    line_no = (F.col("count") + F.col("shift")).alias("line_no")
    return lookup_join(indexed_lines, offsets, block_keys).select(
        "file_path", line_no, "raw_line"
    )


def restore_files(
    lines: DataFrame, root: Location, lines_per_piece: int = 100_000
) -> None:
    """Write rows of ``file_path``, ``line_no`` and ``raw_line`` as text files under ``root``.

    Spark's writers generate their own file names, so the tasks write through Arrow instead.
    """
    root.make_folder()
    target = TaskFolder.at(root)

    def write_files(batches: Batches) -> Batches:
        for file_path, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
            with target.create(file_path) as file:
                file.writelines(content for _, content in chunks)
            yield pa.record_batch({"file_path": [file_path]})

    sorted_lines = (
        lines.withColumn(
            "piece", F.floor(F.abs(F.col("line_no") - 1) / lines_per_piece)
        )
        .repartition("file_path", "piece")
        .sortWithinPartitions("file_path", "piece", "line_no")
        .select(
            F.concat_ws("/", "file_path", "piece").alias("piece"),
            F.concat("raw_line", F.lit("\n")).alias("line"),
        )
    )
    written_files = map_batches(sorted_lines, write_files, "file_path string")
    written_files.write.format("noop").mode("overwrite").save()


def archived_path(restored_path: Column) -> Column:
    """Decode a restored file's path to its original ``file_path`` in the archive."""
    return F.url_decode(F.regexp_replace(restored_path, r"~\d+~", ""))


def _iter_file_chunks(batches: Batches) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the output path and concatenated lines for each run of rows with the same ``piece``."""
    for batch in batches:
        runs = pc.run_end_encode(batch["piece"])
        lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["line"])
        contents = pc.binary_join(lines, pa.scalar("", batch["line"].type))
        for chunk_key, content in zip(runs.values.to_pylist(), contents):
            *folders, name, chunk_index = chunk_key.split("/")
            segments = [
                *map(_escape_file_name, folders),
                _escape_file_name(name, int(chunk_index)),
            ]
            yield "/".join(segments), content.as_buffer()


def _escape_file_name(name: str, piece: int = 0) -> str:
    escaped = quote(name, safe="").replace("~", "%7E")
    return f"~{piece}~{escaped}" if piece or name[:1] in ("", ".", "_") else escaped
