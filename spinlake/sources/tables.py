"""Parquet tables with a declared schema and partitioning."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from spinlake.operators.spreading import row_salt, shuffle_partitions
from spinlake.sources.filesystem import Location
from spinlake.sources.schemas import to_ddl
from spinlake.sources.scratch import materialize, new_folder
from spinlake.sources.small_files import (
    NULL_PARTITION,
    read_partitions,
    write_partitions,
)
from spinlake.sources.task_files import TaskFolder

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_NO_SUCCESS_MARKER_OPTIONS = dict.fromkeys(_SUCCESS_MARKER_OPTIONS, "false")

WriterFactory = Callable[[DataFrame], DataFrameWriter]


@dataclass(frozen=True)
class Layout:
    """The name, schema and partition columns of a table.

    ``many_partitions`` marks tables with many small partitions, where write cost is dominated by
    file creation rather than data volume. Tasks write those files directly to the table directory
    whenever Arrow can access it.

    ``recurring`` lists string columns in which a few long values account for most rows.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    many_partitions: bool = False
    recurring: tuple[str, ...] = ()

    def plus(self, **columns: str) -> Layout:
        """Return a copy with additional columns, which read as null from files that lack them."""
        return replace(self, columns={**self.columns, **columns})

    def gather(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and rebalance by partition, splitting skewed partitions."""
        df = df.select(*self.columns)
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df


@dataclass(frozen=True)
class Table:
    """A table stored in the directory ``root/name``.

    Partitions are identified by relative path, such as ``year=2018/month=12``. Methods that return
    or accept these paths are meant for tables partitioned by calendar period or bucket number,
    whose partition count does not grow with data volume. Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str
    layout: Layout

    @property
    def path(self) -> str:
        return f"{self.root.rstrip('/')}/{self.layout.name}"

    def has_stream_log(self) -> bool:
        """Check for a file sink commit log. If one exists, readers see only the files it lists."""
        return Location(self.spark, f"{self.path}/_spark_metadata").exists()

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return Location(self.spark, self.path).exists()

    def create_if_missing(self) -> None:
        """Create the table directory so that it reads as empty before the first write."""
        Location(self.spark, self.path).make_folder()

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others.

        A partition path may omit lower levels, as in ``year=2018``. The declared schema prevents
        type inference on partition values, so the id ``007`` stays a string.
        """
        if partitions is None:
            return self._scan(self.path)
        locations = (Location(self.spark, f"{self.path}/{name}") for name in partitions)
        existing_paths = [str(location) for location in locations if location.exists()]
        return (
            self._scan(*existing_paths, basePath=self.path)
            if existing_paths
            else self._scan()
        )

    def read_whole(self) -> DataFrame:
        """Return the same rows as :meth:`read`, optimized for full table scans.

        A ``many_partitions`` table is listed and read once by tasks, into a scratch table.
        """
        if not (table_dir := self._small_files_folder()):
            return self.read()
        schema_ddl = to_ddl(self.layout.columns)
        depth = len(self.layout.partition_by)
        return materialize(read_partitions(self.spark, table_dir, schema_ddl, depth))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition paths of the rows in ``df``."""
        return sorted(
            name for (name,) in df.select(self._partition()).distinct().collect()
        )

    def within(self, df: DataFrame, partitions: Sequence[str]) -> DataFrame:
        """Filter ``df`` to the given partitions."""
        return df.filter(self._partition().isin(*partitions))

    def overwrite(self, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite the whole table, including stale partitions and files from interrupted writes.

        Set ``gathered`` to skip the shuffle if :meth:`Layout.gather` was already applied to ``df``.
        """
        for staging_dir in self._unfinished_stages():
            (staging_dir / "_CLOSED").write_text("")
        if self.layout.many_partitions:
            self.create_if_missing()
        if table_dir := self._small_files_folder():
            repartitioned_df = self._in_ranges(df)
            self._save(
                self._scan().write,
                "overwrite",
                partitionOverwriteMode="static",
                **_NO_SUCCESS_MARKER_OPTIONS,
            )
            write_partitions(repartitioned_df, table_dir, self.layout.partition_by)
            Location(self.spark, f"{self.path}/_SUCCESS").write_text("")
        else:
            writer = (
                df.select(*self.layout.columns).write if gathered else self._arrange(df)
            )
            self._save(writer, "overwrite", partitionOverwriteMode="static")

    def overwrite_partition(self, partition: str, df: DataFrame) -> None:
        """Overwrite one partition without a shuffle. ``df`` must not be derived from it."""
        data_cols = [
            name for name in self.layout.columns if name not in self.layout.partition_by
        ]
        df.select(*data_cols).write.parquet(
            f"{self.path}/{partition}", mode="overwrite"
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self._refuse_stream_log()
        if table_dir := self._small_files_folder():
            write_partitions(self._in_ranges(df), table_dir, self.layout.partition_by)
            return
        # Hadoop's committer commits all completed task output under its attempt ID, including
        # output left behind by a killed job. A unique attempt ID excludes that stale output.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(uuid4().int % 2**31)
        }
        self._save(self._arrange(df), "append", **attempt_options)

    def rewrite(
        self,
        df: DataFrame,
        partitions: Sequence[str] = (),
        arrange: WriterFactory | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite existing data with ``df``, which may be derived from this table.

        An unpartitioned table is fully overwritten. Otherwise the partitions present in ``df`` are
        overwritten, any of ``partitions`` that receive no rows are truncated, and the rest are
        unchanged. ``arrange`` overrides how rows are distributed across files.

        The table changes only after ``verify`` returns without raising and all rows are staged.
        From that point, :meth:`recover` can complete the commit. Spark writes new partitions once,
        to a hidden staging directory, and then moves them into place. An unpartitioned table has
        no partition directories to move, so its rows are first staged outside the table.
        """
        self._refuse_stream_log()
        if verify:
            verify(df)
        staging_dir = self._stages() / uuid4().hex
        if not self.layout.partition_by:
            df.select(*self.layout.columns).write.parquet(f"{staging_dir}/rows")
            df = self._scan(f"{staging_dir}/rows")
        plan = {
            "old_files": {
                name: file for name in partitions if (file := self._some_file(name))
            },
            "earlier": self._saved_by_spark(),
        }
        (staging_dir / "plan").write_text(json.dumps(plan))
        (staging_dir / "_READY").write_text("")
        self._publish(staging_dir, (arrange or self._arrange)(df))
        (staging_dir / "_READY").remove()
        staging_dir.remove()

    def recover(self) -> None:
        """Complete an interrupted rewrite. Jobs call this before reading a table they modify."""
        for staging_dir in self._unfinished_stages():
            if (staged_df := self._unpublished_rows(staging_dir)) is not None:
                self._publish(staging_dir, self._arrange(staged_df))
            (staging_dir / "_CLOSED").write_text("")

    def _small_files_folder(self) -> TaskFolder | None:
        if not self.layout.many_partitions or self.has_stream_log():
            return None
        return TaskFolder.if_reachable(Location(self.spark, self.path))

    def _refuse_stream_log(self) -> None:
        if self.has_stream_log():
            raise ValueError(
                f"{self.path} is kept by a stream, whose log would hide this change."
            )

    def _publish(self, staging_dir: Location, writer: DataFrameWriter) -> None:
        self._save(
            writer,
            "overwrite",
            partitionOverwriteMode="dynamic",
            **_SUCCESS_MARKER_OPTIONS,
        )
        for name, old_file in json.loads((staging_dir / "plan").read_text())[
            "old_files"
        ].items():
            if Location(self.spark, old_file).exists():
                self.overwrite_partition(name, self.read([]))

    def _unpublished_rows(self, staging_dir: Location) -> DataFrame | None:
        """Return an interrupted rewrite's uncommitted rows, or None if staging never completed."""
        if not self.layout.partition_by:
            return self._scan(f"{staging_dir}/rows")
        plan = json.loads((staging_dir / "plan").read_text())
        spark_staging_paths = set(self._saved_by_spark()).difference(plan["earlier"])
        partition_glob = "/".join(f"{name}=*" for name in self.layout.partition_by)
        pending = {
            path: Location(self.spark, path).glob(partition_glob)
            for path in spark_staging_paths
        }
        if pending:
            # An interrupted recovery leaves another staging directory with a subset of the first.
            most_complete_path = max(pending, key=lambda path: len(pending[path]))
            return self._scan(*pending[most_complete_path], basePath=most_complete_path)
        unchanged = all(
            Location(self.spark, file).exists() for file in plan["old_files"].values()
        )
        return None if unchanged else self.read([])

    def _saved_by_spark(self) -> list[str]:
        """List Spark staging directories that are fully written but not yet fully committed."""
        success_markers = Location(self.spark, self.path).glob(
            ".spark-staging-*/_SUCCESS"
        )
        return [marker.removesuffix("/_SUCCESS") for marker in success_markers]

    def _some_file(self, partition: str) -> str | None:
        """Return one of a partition's files. While it exists, the partition is not overwritten."""
        return min(
            Location(self.spark, f"{self.path}/{partition}").glob("[^_.]*"),
            default=None,
        )

    def _stages(self) -> Location:
        return Location(self.spark, f"{self.root}/_staging/{self.layout.name}")

    def _unfinished_stages(self) -> list[Location]:
        staging_dirs = self._stages().children()
        return [
            d
            for d in staging_dirs
            if (d / "_READY").exists() and not (d / "_CLOSED").exists()
        ]

    def _scan(self, *paths: str, **options: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.layout.columns)).options(**options)
        return reader.parquet(*paths).select(*self.layout.columns)

    def _partition(self) -> Column:
        segments = [
            F.concat(
                F.lit(f"{name}="),
                F.nvl(F.col(name).cast("string"), F.lit(NULL_PARTITION)),
            )
            for name in self.layout.partition_by
        ]
        return F.concat_ws("/", *segments)

    def _arrange(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that minimizes files per partition but splits large ones across tasks."""
        if self.layout.many_partitions:
            return self._in_ranges(df).write
        return self.layout.gather(df).write

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.layout.columns)
        partition_cols = self.layout.partition_by
        salted_df = df.withColumn("_salt", row_salt(df))
        return salted_df.repartitionByRange(
            shuffle_partitions(df), *partition_cols, "_salt"
        ).drop("_salt")

    def _save(self, writer: DataFrameWriter, mode: str, **options: str) -> None:
        partition_by = list(self.layout.partition_by) or None
        writer.options(**options).parquet(
            self.path, mode=mode, partitionBy=partition_by
        )


def create_scratch_table(
    layout: Layout, df: DataFrame, gathered: bool = False
) -> Table:
    """Write ``df`` to a new table in scratch space."""
    table = Table(df.sparkSession, new_folder(df.sparkSession, "lake"), layout)
    table.overwrite(df, gathered)
    return table
