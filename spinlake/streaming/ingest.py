"""Ingest landing files into tables: parse raw logs, deduplicate events and match plays."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spinlake.functions.events import FINGERPRINT_COLUMNS, fingerprint, is_play
from spinlake.model import facts
from spinlake.model.layouts import SONGPLAYS
from spinlake.sources.archive import DELIVERY_COLUMNS
from spinlake.sources.schemas import EVENT_COLUMNS, EVENT_NAMES
from spinlake.sources.tables import Layout, Table
from spinlake.streaming.sinks import appending_sink, batch_sink, cached
from spinlake.streaming.source import (
    FILES_PER_BATCH,
    WATERMARK,
    is_on_time,
    read_landing_lines,
)

_LINEAGE_COLUMNS = {"file_path": "string", "batch_id": "bigint"}

INGESTED_EVENTS = Layout(
    "events", EVENT_COLUMNS | _LINEAGE_COLUMNS, partition_by=("batch_id",)
)
REJECTED_LINES = Layout(
    "rejected_lines", {"raw_line": "string"} | _LINEAGE_COLUMNS, ("batch_id",)
)
UNIQUE_EVENTS = Layout("unique_events", EVENT_COLUMNS)
UNTIMELY_EVENTS = Layout("untimely_events", EVENT_COLUMNS | DELIVERY_COLUMNS)


def ingest_log_files(
    spark: SparkSession,
    input_root: str,
    root: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> list[DataStreamWriter]:
    """Parse each raw log file once on arrival, into events and rejected lines.

    Each batch overwrites its own partition in both tables, so retries are idempotent.
    """
    events_table = Table(spark, root, INGESTED_EVENTS)
    rejected_table = Table(spark, root, REJECTED_LINES)
    lines_df = read_landing_lines(spark, input_root, files_per_batch).select(
        "record.*",
        "file_path",
        F.when(~F.col("readable"), F.col("raw_line")).alias("raw_line"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = f"batch_id={batch_id}"
        is_event = F.col("raw_line").isNull()
        with cached(batch_df):
            events_table.overwrite_partition(partition, batch_df.where(is_event))
            rejected_table.overwrite_partition(partition, batch_df.where(~is_event))

    rejected_table.create_if_missing()
    return [
        batch_sink(lines_df.withColumnsRenamed(EVENT_NAMES), events_table, write_batch)
    ]


def ingested_files(spark: SparkSession, root: str, source_file: Column) -> DataFrame:
    """Return event, play and rejected line counts and the maximum ``ts`` per ``source_file``."""
    events_df = Table(spark, root, INGESTED_EVENTS).read()
    lines_df = events_df.unionByName(
        Table(spark, root, REJECTED_LINES).read(), allowMissingColumns=True
    )
    return lines_df.groupBy(source_file.alias("file_path")).agg(
        F.count_if(F.isnull("raw_line")).alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.count("raw_line").alias("rejected"),
        F.max("ts").alias("max_ts"),
    )


def deduplicate_events(events: DataFrame, root: str) -> list[DataStreamWriter]:
    """Write deduplicated on-time events, and route all other events to a side table.

    An event's fingerprint stays in state until the watermark passes it; any later duplicate is no
    longer on time.
    """
    spark = events.sparkSession
    deduplicated_df = (
        _deduplicate_within_batches(
            events.where(is_on_time()).select(*EVENT_COLUMNS, *fingerprint())
        )
        # Add 1 ms: the initial watermark is the epoch, and would drop events with a zero timestamp.
        .withColumn("just_after", F.timestamp_millis(F.col("ts") + 1))
        .withWatermark("just_after", WATERMARK)
        .dropDuplicates([*FINGERPRINT_COLUMNS, "just_after"])
    )
    return [
        appending_sink(deduplicated_df, Table(spark, root, UNIQUE_EVENTS)),
        appending_sink(
            events.where(~is_on_time()), Table(spark, root, UNTIMELY_EVENTS)
        ),
    ]


def match_plays(
    events: DataFrame, root: str, catalogue: DataFrame
) -> list[DataStreamWriter]:
    """Match plays to the catalogue and append them to the fact table, however late they arrive."""
    songplays_df = facts.songplays(events.where(is_play()), catalogue)
    return [appending_sink(songplays_df, Table(events.sparkSession, root, SONGPLAYS))]


def _deduplicate_within_batches(events: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a client stuck
    in a retry loop would otherwise overload a single task.
    """

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_duplicate = batch.select(FINGERPRINT_COLUMNS).to_pandas().duplicated()
            yield batch.filter(~is_duplicate.to_numpy())

    return events.mapInArrow(drop_duplicates, events.schema)
