"""Streaming table sinks with exactly-once semantics across restarts."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from spinlake.sources.filesystem import Location
from spinlake.sources.scratch import scratch_scope
from spinlake.sources.tables import Table


def appending_sink(rows: DataFrame, table: Table) -> DataStreamWriter:
    """Append through Spark's file sink, whose commit log makes each batch visible exactly once.

    Each batch is rebalanced first, so it adds one file per partition, or a few for a large one.
    """
    if Location(table.spark, table.path).children() and not table.has_stream_log():
        raise ValueError(
            f"{table.path} has files that a stream's log would hide from readers."
        )
    rows = rows.select(*table.layout.columns)
    partition_cols = table.layout.partition_by
    writer = _checkpointed_writer(
        rows.hint("rebalance", *partition_cols) if partition_cols else rows, table
    )
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    return writer.format("parquet").option("path", table.path)


def batch_sink(
    rows: DataFrame, table: Table, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``process_batch`` with each micro-batch and its batch ID.

    Spark replays the last batch after an interruption, so ``process_batch`` must be idempotent.
    Any interrupted rewrite of the table is recovered first.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.recover()
        with scratch_scope(table.spark):
            process_batch(batch_df, batch_id)

    table.create_if_missing()
    return (
        _checkpointed_writer(rows, table).outputMode("update").foreachBatch(run_batch)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block, so that a micro-batch is computed only once."""
    try:
        yield rows.cache()
    finally:
        rows.unpersist()


def merge_into(
    table: Table, updates_df: DataFrame, combine: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite the affected partitions, merging existing rows and updates with ``combine``."""
    with cached(updates_df):
        partitions = table.partitions_of(updates_df)
        if partitions:
            table.rewrite(combine(table.read(partitions).unionByName(updates_df)))


def _checkpointed_writer(rows: DataFrame, table: Table) -> DataStreamWriter:
    checkpoint_path = f"{table.root}/_checkpoints/{table.layout.name}"
    return rows.writeStream.option("checkpointLocation", checkpoint_path)
