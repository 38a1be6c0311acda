"""Tests for batch size limits in Python tasks and the scratch tables those tasks write."""

from contextlib import nullcontext

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spinlake.sources.batches import (
    BATCH_BYTES,
    SCAN_ROWS,
    small_batches,
    materialize_batches,
)
from spinlake.sources.filesystem import Location
from spinlake.sources.scratch import materialize_files, release
from spinlake.sources.task_files import TaskFolder
from tests.comparison import measured, collect_row_counts

BATCH_SIZE_CONFIG_KEYS = (
    "spark.sql.execution.arrow.maxBytesPerBatch",
    "spark.sql.parquet.columnarReaderBatchSize",
)


@pytest.mark.parametrize("fails", [False, True])
@pytest.mark.parametrize(
    "given, within",
    [(["32m", "8"], [str(BATCH_BYTES), "8"]), (["4k", "5000"], ["4k", str(SCAN_ROWS)])],
)
def test_small_batches_caps_sizes_and_restores_config_on_exit(
    spark, given, within, fails
):
    session = spark.newSession()
    for key, value in zip(BATCH_SIZE_CONFIG_KEYS, given):
        session.conf.set(key, value)
    with pytest.raises(OSError) if fails else nullcontext(), small_batches(session):
        assert [*map(session.conf.get, BATCH_SIZE_CONFIG_KEYS)] == within
        if fails:
            raise OSError
    assert [*map(session.conf.get, BATCH_SIZE_CONFIG_KEYS)] == given


@pytest.mark.parametrize("reachable", [True, False])
@pytest.mark.parametrize("count", [0, 3])
def test_materialize_batches_preserves_rows_and_writes_directly_if_reachable(
    spark, monkeypatch, count, reachable
):
    """Cover empty partitions, a null string and strings that exceed the batch size."""
    if not reachable:
        monkeypatch.setattr(TaskFolder, "if_reachable", lambda folder: None)
    text_expr = f"nullif(repeat('ab', id * {BATCH_BYTES}), '') AS text"
    input_df = spark.range(count, numPartitions=5).selectExpr("id", text_expr)
    with measured(spark) as metrics, small_batches(spark):
        materialized_df = materialize_batches(
            input_df, lambda batches: batches, "id long, text string"
        )
    assert metrics["rows_written"] == (0 if reachable else count)
    assert collect_row_counts(materialized_df, "id", "md5(text)") == collect_row_counts(
        input_df, "id", "md5(text)"
    )

    files = materialized_df.inputFiles()
    release(materialized_df)
    assert not any(Location(spark, file).exists() for file in files)


def test_ignores_files_from_abandoned_task_attempts(spark):
    def write(location: Location) -> list[str]:
        for name in ("abandoned.parquet", "reported.parquet"):
            with TaskFolder.at(location).create(name) as file:
                pq.write_table(pa.table({"id": [7]}), file)
        return ["reported.parquet"]

    assert collect_row_counts(
        materialize_files(spark, spark.range(0).schema, write)
    ) == {(7,): 1}
