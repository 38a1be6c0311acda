"""Audit a landing directory for data that a streaming job would otherwise skip silently."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spinlake.sources.feeds import LOG_FEED
from spinlake.sources.filesystem import Location
from spinlake.sources.tables import Layout, Table
from spinlake.streaming.sinks import batch_sink, cached
from spinlake.streaming.source import read_landing_events

_log = logging.getLogger(__name__)


def skipped_counts_table(spark: SparkSession, root: str, job_name: str) -> Table:
    """Return the table of a job's skipped event counts, by batch and delivery date."""
    columns = {"file_date": "date", "events": "bigint", "batch_id": "bigint"}
    return Table(
        spark, root, Layout(f"set_aside_by_{job_name}", columns, ("batch_id",))
    )


def audit_landing(
    input_root: str, table: Table, is_accepted: Column
) -> DataStreamWriter:
    """Count and log the events that a job skips, and fail if the input contains a hidden file."""
    spark = table.spark

    def audit_batch(batch_df: DataFrame, batch_id: int) -> None:
        LOG_FEED.refuse_hidden_files(Location(spark, input_root))
        skipped_df = (
            batch_df.filter(~is_accepted)
            .groupBy("file_date")
            .agg(F.count("*").alias("events"))
        )
        with cached(skipped_df):
            if total := skipped_df.agg(F.sum("events")).first()[0]:
                table.overwrite_partition(
                    f"batch_id={batch_id}", skipped_df.coalesce(1)
                )
                _log.warning(
                    "Batch %d set %d events aside; see %s.", batch_id, total, table.path
                )

    return batch_sink(
        read_landing_events(spark, input_root).select("ts", "file_date"),
        table,
        audit_batch,
    )
