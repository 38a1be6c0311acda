"""Scratch tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spinlake.sources.filesystem import Location

_RUN_FOLDER = f"spinlake-{uuid4().hex}"

# On a mounted file system, Hadoop writes a checksum sidecar per file and, without its native
# library, spawns a process for each. Scratch tables rely on Parquet page checksums instead.
_NO_CHECKSUM_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_VERIFY_CHECKSUM_OPTIONS = {"parquet.page.verify-checksum.enabled": "true"}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def run_folder(spark: SparkSession) -> Location:
    """Return this application's scratch directory on shared storage. It is deleted on exit."""
    folder = Location(spark, f"{_shared_folder(spark)}/{_RUN_FOLDER}")
    if not folder.exists():
        folder.make_folder()
        folder.remove_on_exit()
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors. It is deleted on exit."""
    return f"{_scope_folder.get() or run_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the context when it exits."""
    folder = new_folder(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        Location(spark, folder).remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and return a scan of that table.

    This truncates lineage and survives executor loss. Because the table is Parquet, it also has a
    known size and supports column pruning.
    """
    return _write_and_scan(df, new_folder(df.sparkSession, "step"))


def materialize_job_result(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` a job's result and delete its intermediate scratch tables.

    Shuffle files are cleaned up eagerly, so only one step's files are on disk at a time.
    """
    path = new_folder(spark, "step")
    with scratch_scope(spark), _eager_shuffle_cleanup(spark):
        return _write_and_scan(job(), path)


def materialize_files(
    spark: SparkSession,
    schema: StructType,
    write_files: Callable[[Location], list[str]],
) -> DataFrame:
    """Run ``write_files`` on a new scratch directory and scan the Parquet files it reports."""
    path = new_folder(spark, "step")
    folder = Location(spark, path)
    folder.make_folder()
    return _scan(spark, schema, path, *write_files(folder))


def release(*dfs: DataFrame) -> None:
    """Delete :func:`materialize` results that will not be read again. Ignore other DataFrames."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            Location(df.sparkSession, path).remove()


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """:func:`materialize` the next iteration's state, then :func:`release` the previous one."""
    materialized_df = materialize(next_df)
    release(previous_df)
    return materialized_df


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files after each action instead of at garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def _write_and_scan(df: DataFrame, path: str) -> DataFrame:
    df.write.options(
        **_NO_CHECKSUM_FILE_OPTIONS if path.startswith("file:") else {}
    ).parquet(path)
    return _scan(df.sparkSession, df.schema, path)


def _scan(
    spark: SparkSession, schema: StructType, path: str, *file_names: str
) -> DataFrame:
    """Read a scratch directory, or only the given files, and register it for :func:`release`."""
    input_paths = [f"{path}/{name}" for name in file_names] or [path]
    df = (
        spark.read.schema(schema)
        .options(**_VERIFY_CHECKSUM_OPTIONS)
        .parquet(*input_paths)
    )
    _materialized_paths[df] = path
    return df


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_temp_folder().name


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="spinlake-", ignore_cleanup_errors=True)
