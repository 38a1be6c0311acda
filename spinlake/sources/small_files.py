"""Task-side reads and writes for Parquet tables with many small partitions.

Spark's file source has many milliseconds of overhead per file, and a single process commits every
directory and later holds the full file listing. Here Spark distributes the directories across
tasks, which access them through Arrow. The layout is standard, so any Parquet reader can read it.
"""

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinlake.operators.spreading import shuffle_partitions
from spinlake.sources.shipping import Batches, map_batches
from spinlake.sources.task_files import TaskFolder

# The directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Characters that Spark escapes in partition paths, and names that it skips when listing a table.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)

_BATCH_ROWS = 4096
_ENTRY_SCHEMA = "name string, is_folder boolean"


def write_partitions(
    rows: DataFrame, table_dir: TaskFolder, partition_cols: Sequence[str]
) -> None:
    """Write one file per task to each table partition that the task has rows for.

    A retried task must receive the same rows, in which case it overwrites its own files.
    """
    write_id = uuid4().hex

    def write_files(batches: Batches) -> Batches:
        file_name = f"part-{TaskContext.get().partitionId():05d}-{write_id}.parquet"
        file_count = 0
        for partition_path, group in groupby(
            _iter_partition_batches(batches), itemgetter(0)
        ):
            _, first_batch = next(group)
            with (
                table_dir.create(f"{partition_path}/{file_name}") as file,
                pq.ParquetWriter(
                    file, first_batch.schema, store_schema=False
                ) as writer,
            ):
                writer.write_batch(first_batch)
                for _, batch in group:
                    writer.write_batch(batch)
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    keyed_df = rows.withColumn("_folder", _encode_partition_path(partition_cols)).drop(
        *partition_cols
    )
    counts_df = map_batches(
        keyed_df.sortWithinPartitions("_folder"), write_files, "files long"
    )
    counts_df.write.format("noop").mode("overwrite").save()


def read_partitions(
    spark: SparkSession, table_dir: TaskFolder, schema_ddl: str, depth: int
) -> DataFrame:
    """Read a table with ``depth`` partition levels. Columns missing from a file are null.

    Spark cannot estimate the size of the result, so materialize it before joining.
    """
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def list_children(batches: Batches) -> Batches:
        children = (
            child
            for entry in _iter_entries(batches)
            for child in _list_visible_entries(table_dir, *entry)
        )
        for chunk in batched(children, _BATCH_ROWS):
            yield pa.record_batch(list(zip(*chunk)), ["name", "is_folder"])

    def read_files(batches: Batches) -> Batches:
        files = (
            file
            for entry in _iter_entries(batches)
            for file in _walk_files(table_dir, *entry)
        )
        buffer, row_count = [], 0
        for batch in (
            batch
            for file in files
            for batch in _read_file_batches(table_dir, file, schema)
        ):
            buffer.append(batch)
            if (row_count := row_count + len(batch)) >= _BATCH_ROWS:
                yield pa.concat_batches(buffer)
                buffer, row_count = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    entries_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS name", "true AS is_folder"
    )
    for _ in range(depth):
        children_df = map_batches(entries_df, list_children, _ENTRY_SCHEMA)
        entries_df = children_df.repartition(shuffle_partitions(children_df), "name")
    return map_batches(entries_df, read_files, schema_ddl)


def _encode_partition_path(partition_cols: Sequence[str]) -> Column:
    """Build each row's partition path, hex-encoding values so they cannot contain a separator."""

    def encode_segment(key: str) -> Column:
        value = F.nvl(
            F.nullif(F.col(key).cast("string"), F.lit("")), F.lit(NULL_PARTITION)
        )
        return F.concat(F.lit(f"{key}="), F.hex(F.make_valid_utf8(value)))

    return F.concat_ws("/", *map(encode_segment, partition_cols))


def _iter_partition_batches(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches at partition boundaries and yield each slice with its partition path."""

    def decode_and_escape(segment: str) -> str:
        key, hex_value = segment.split("=")
        value = bytes.fromhex(hex_value).decode()
        return f"{key}=" + _ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", value
        )

    for batch in batches:
        runs = pc.run_end_encode(batch["_folder"])
        data = batch.drop_columns(["_folder"])
        run_ends = runs.run_ends.to_pylist()
        for path, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield "/".join(map(decode_and_escape, path.split("/"))), data.slice(
                start, end - start
            )


def _iter_entries(batches: Batches) -> Iterator[tuple[str, bool]]:
    for batch in batches:
        yield from zip(batch["name"].to_pylist(), batch["is_folder"].to_pylist())


def _list_visible_entries(
    table_dir: TaskFolder, path: str, is_dir: bool
) -> list[tuple[str, bool]]:
    """List a directory's non-hidden entries. For a file, return the file itself."""
    if not is_dir:
        return [(path, False)]
    prefix = f"{path}/" if path else ""
    visible = (
        entry
        for entry in table_dir.entries(path)
        if not _HIDDEN_NAME_PATTERN.fullmatch(entry[0])
    )
    return [(prefix + child_name, child_is_dir) for child_name, child_is_dir in visible]


def _walk_files(table_dir: TaskFolder, path: str, is_dir: bool) -> Iterator[str]:
    for child_path, child_is_dir in _list_visible_entries(table_dir, path, is_dir):
        yield from (
            _walk_files(table_dir, child_path, True) if child_is_dir else [child_path]
        )


def _read_file_batches(table_dir: TaskFolder, path: str, schema: pa.Schema) -> Batches:
    """Read a file in batches, adding the partition values parsed from its path."""
    segments = (
        segment.split("=", 1) for segment in path.split("/")[:-1] if "=" in segment
    )
    partition_values = {
        key: None if text == NULL_PARTITION else unquote(text) for key, text in segments
    }
    fields = [(field.name, field.type) for field in schema]
    data_cols = [key for key, _ in fields if key not in partition_values]
    with table_dir.open(path) as file:
        reader = pq.ParquetFile(file, pre_buffer=False)
        for batch in reader.iter_batches(
            _BATCH_ROWS, columns=data_cols, use_threads=False
        ):
            arrays = dict(zip(batch.schema.names, batch.columns))
            columns = [
                (
                    arrays[key]
                    if key in arrays
                    else _constant_array(partition_values.get(key), dtype, len(batch))
                )
                for key, dtype in fields
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)


@lru_cache(maxsize=1024)
def _constant_array(text: str | None, kind: pa.DataType, rows: int) -> pa.Array:
    """Build a constant array. Cached because small files repeatedly need the same arrays."""
    string_array = pa.repeat(pa.scalar(text, pa.string()), rows)
    return string_array if string_array.type == kind else string_array.cast(kind)
