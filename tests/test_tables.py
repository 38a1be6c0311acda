"""Tests for table storage and scratch space."""

from collections import Counter
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from spinlake.sources.filesystem import Location
from spinlake.sources.scratch import (
    materialize,
    new_folder,
    release,
    scratch_scope,
    replace_materialized,
)
from spinlake.sources.tables import NULL_PARTITION, Layout, Table
from spinlake.sources.task_files import s3_options
from tests.builders import make_df
from tests.comparison import list_data_files, measured, collect_row_counts

NOTES_LAYOUT = Layout(
    "notes", {"text": "string", "year": "bigint", "id": "string"}, ("year", "id")
)
INITIAL_ROWS = [("a", 2017, "1"), ("b", 2018, "1"), ("c", 2018, "2"), ("d", None, "1")]


def notes(spark, rows):
    return make_df(spark, rows, **NOTES_LAYOUT.columns)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, str(tmp_path), NOTES_LAYOUT)
    table.overwrite(notes(spark, INITIAL_ROWS))
    return table


def simulate_interrupted_publish(table: Table, *partitions_to_clear: str) -> None:
    """Simulate a rewrite that uppercases the 2018 rows and crashes after clearing one partition."""

    def write_staging_and_fail(_table, writer, *_, **__) -> None:
        writer.partitionBy(*NOTES_LAYOUT.partition_by).parquet(
            f"{table.path}/.spark-staging-stopped"
        )
        raise InterruptedError

    uppercased_df = table.read(["year=2018"]).withColumn("text", F.upper("text"))
    with patch.object(Table, "_save", write_staging_and_fail), pytest.raises(
        InterruptedError
    ):
        table.rewrite(uppercased_df, partitions_to_clear)
    table.overwrite_partition("year=2018/id=1", notes(table.spark, []))


@pytest.mark.parametrize("many_partitions", [False, True])
def test_partition_values_round_trip(spark, tmp_path, many_partitions):
    table = Table(
        spark, str(tmp_path), replace(NOTES_LAYOUT, many_partitions=many_partitions)
    )
    rows = [
        ("x", year, note_id)
        for year in (0, 2**40, None)
        for note_id in ("007", "1e3", "a/b=%", None)
    ]
    table.overwrite(notes(spark, [*rows, ("empty id", 1, "")]))
    assert collect_row_counts(table.read()) == Counter([*rows, ("empty id", 1, None)])
    assert dict(table.read().dtypes) == NOTES_LAYOUT.columns


def test_overwrite_removes_stale_partitions(spark, table):
    table.overwrite(notes(spark, [("z", 2019, "1")]))
    assert collect_row_counts(table.read()) == {("z", 2019, "1"): 1}
    assert len(list_data_files(table.path)) == 1


def test_read_lists_only_requested_partitions(table):
    pruned_df = table.read(["year=2018", "year=1999"])
    assert collect_row_counts(pruned_df) == Counter(INITIAL_ROWS[1:3])
    assert all("year=2018" in path for path in pruned_df.inputFiles())
    assert collect_row_counts(table.read([f"year={NULL_PARTITION}"])) == Counter(
        INITIAL_ROWS[3:]
    )
    assert table.read([]).isEmpty()


def test_rewrite_updates_and_clears_only_target_partitions(table):
    untouched_files = {
        name for name in list_data_files(table.path) if "year=2018" not in name
    }
    uppercased_df = table.read(["year=2018/id=1"]).withColumn("text", F.upper("text"))
    table.rewrite(uppercased_df, ["year=2018/id=1", "year=2018/id=2"])
    assert set(collect_row_counts(table.read(), "text")) == {("a",), ("B",), ("d",)}
    assert untouched_files <= list_data_files(table.path)
    assert not list_data_files(Path(table.root, "_staging"))


def test_rewrite_failing_validation_leaves_table_unchanged(spark, table):
    with pytest.raises(ValueError):
        table.rewrite(
            notes(spark, [("z", 2018, "1")]), verify=Mock(side_effect=ValueError)
        )
    table.recover()
    assert collect_row_counts(table.read()) == Counter(INITIAL_ROWS)


def test_recover_completes_interrupted_rewrite_exactly_once(spark, table):
    simulate_interrupted_publish(table)
    table.recover()
    table.append(notes(spark, [("e", 2018, "1")]))
    table.recover()
    assert collect_row_counts(table.read(), "text") == Counter(
        (text,) for text in "aBCde"
    )


def test_recover_clears_partitions_of_interrupted_rewrite(table):
    simulate_interrupted_publish(table, "year=2017/id=1", "year=2018/id=2")
    table.recover()
    assert collect_row_counts(table.read(), "text") == Counter(
        (text,) for text in "BCd"
    )


def test_rewrite_failing_before_rows_are_staged_leaves_table_unchanged(spark, table):
    failing_df = table.read().withColumn(
        "text", F.raise_error(F.lit("stop")).cast("string")
    )
    with pytest.raises(Exception, match="stop"):
        table.rewrite(failing_df, ["year=2017/id=1"])
    table.recover()
    assert collect_row_counts(table.read()) == Counter(INITIAL_ROWS)


def test_recover_completes_interrupted_rewrite_of_unpartitioned_table(spark, tmp_path):
    unpartitioned_table = Table(
        spark, str(tmp_path), replace(NOTES_LAYOUT, partition_by=())
    )
    unpartitioned_table.overwrite(notes(spark, INITIAL_ROWS))
    with patch.object(Table, "_publish", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            unpartitioned_table.rewrite(
                unpartitioned_table.read().withColumn("text", F.upper("text"))
            )
    unpartitioned_table.recover()
    assert collect_row_counts(unpartitioned_table.read(), "text") == Counter(
        (text,) for text in "ABCD"
    )


def test_rewritten_partitions_are_written_once(spark, table):
    with measured(spark) as metrics:
        table.rewrite(table.read(["year=2018"]).withColumn("text", F.upper("text")))
    assert (metrics["rows_read"], metrics["rows_written"]) == (2, 2)


def test_overwrite_discards_interrupted_rewrite(spark, table):
    simulate_interrupted_publish(table)
    table.overwrite(notes(spark, INITIAL_ROWS))
    table.recover()
    assert collect_row_counts(table.read()) == Counter(INITIAL_ROWS)


def test_append_does_not_publish_uncommitted_files_from_killed_job(spark, table):
    uncommitted_writer = notes(spark, [("lost", 2019, "1")]).write.partitionBy(
        *NOTES_LAYOUT.partition_by
    )
    uncommitted_writer.parquet(f"{table.path}/_temporary/0/task_0")
    table.append(notes(spark, [("e", 2019, "1")]))
    assert collect_row_counts(table.read()) == Counter(
        [*INITIAL_ROWS, ("e", 2019, "1")]
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(notes(spark, INITIAL_ROWS))
    with scratch_scope(spark):
        scoped_file = materialize(outer_df).inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in scoped_file
    assert not Location(spark, scoped_file).exists()
    assert collect_row_counts(outer_df) == Counter(INITIAL_ROWS)


def test_cluster_without_checkpoint_dir_is_rejected():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(cluster_session, "step")


def test_release_deletes_only_scratch_tables(spark, table):
    original_df = materialize(table.read())
    original_file = original_df.inputFiles()[0]
    replacement_df = replace_materialized(original_df, original_df)
    release(table.read(), replacement_df.select("text"))
    assert not Location(spark, original_file).exists()
    assert (
        collect_row_counts(replacement_df)
        == collect_row_counts(table.read())
        == Counter(INITIAL_ROWS)
    )


def test_s3_options_uses_session_settings_with_bucket_overrides():
    # The credentials and endpoint are dummy values.
    settings = {
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.lake.access.key": "own",
        "fs.s3a.secret.key": "secret",
        "fs.s3a.endpoint": "https://store.invalid",
    }
    expected = {
        "access_key": "own",
        "secret_key": "secret",
        "endpoint_override": "https://store.invalid",
    }
    assert s3_options("lake", settings.get) == expected
