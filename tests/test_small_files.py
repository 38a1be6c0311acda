"""Tests for heavily partitioned tables whose files are written, listed and read in Spark tasks."""

from collections import Counter
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
from pyarrow import fs

from spinlake.sources import small_files
from spinlake.sources.tables import Layout, Table
from spinlake.sources.task_files import TaskFolder
from tests.builders import make_df
from tests.comparison import list_data_files, collect_row_counts

NOTES_LAYOUT = Layout(
    "notes", {"text": "string", "year": "bigint", "id": "string"}, ("year", "id"), True
)
IDS = ["007", "a/b=%", "%41", "..", "_x", "a b+c", "#'*:?\\{}[]^\"\t", None]
ROWS = [(text, year, id) for text in ("x", None) for year in (-1, None) for id in IDS]


def write_table(spark, root: Path, layout: Layout = NOTES_LAYOUT) -> Table:
    table = Table(spark, str(root), layout)
    table.overwrite(make_df(spark, ROWS, **NOTES_LAYOUT.columns))
    return table


def test_task_io_is_compatible_with_spark_partition_layout(spark, tmp_path):
    task_table = write_table(spark, tmp_path / "own")
    native_table = write_table(
        spark, tmp_path / "usual", replace(NOTES_LAYOUT, many_partitions=False)
    )
    partition_dirs = [
        {Path(name).parent for name in list_data_files(table.path)}
        for table in (task_table, native_table)
    ]
    assert partition_dirs[0] == partition_dirs[1]
    assert collect_row_counts(task_table.read()) == Counter(ROWS)
    with patch.object(Table, "_scan", side_effect=AssertionError):
        assert collect_row_counts(task_table.read_whole()) == Counter(ROWS)
        assert collect_row_counts(
            replace(native_table, layout=NOTES_LAYOUT).read_whole()
        ) == Counter(ROWS)


def test_append_supports_schema_evolution(spark, tmp_path):
    table = replace(
        write_table(spark, tmp_path), layout=NOTES_LAYOUT.plus(load_id="string")
    )
    files_before = list_data_files(table.path)
    new_row = ("y", -1, "007", "first")
    table.append(make_df(spark, [new_row], **table.layout.columns))
    assert files_before < list_data_files(table.path)
    assert collect_row_counts(table.read_whole()) == Counter(
        [*((*row, None) for row in ROWS), new_row]
    )


def test_reads_table_written_with_fewer_partition_columns(spark, tmp_path):
    year_partitioned_table = write_table(
        spark, tmp_path, Layout(NOTES_LAYOUT.name, NOTES_LAYOUT.columns, ("year",))
    )
    assert collect_row_counts(
        replace(year_partitioned_table, layout=NOTES_LAYOUT).read_whole()
    ) == Counter(ROWS)


def test_falls_back_to_spark_when_arrow_cannot_open_filesystem(spark, tmp_path):
    with patch.object(TaskFolder, "at", side_effect=OSError):
        assert collect_row_counts(write_table(spark, tmp_path).read_whole()) == Counter(
            ROWS
        )


def test_shared_partition_value_is_converted_once_across_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), NOTES_LAYOUT)
    table.overwrite(
        make_df(spark, [("x", 1987, str(n)) for n in range(20)], **NOTES_LAYOUT.columns)
    )
    folder = TaskFolder(fs.LocalFileSystem(), table.path)
    schema = pa.schema({"text": pa.string(), "year": pa.int64()})
    with patch.object(pa, "repeat", side_effect=pa.repeat) as repeat_spy:
        file_batches = [
            list(small_files._read_file_batches(folder, n, schema))
            for n in list_data_files(table.path)
        ]
    assert [batch.to_pylist() for (batch,) in file_batches] == [
        [{"text": "x", "year": 1987}]
    ] * 20
    assert repeat_spy.call_count == 1
