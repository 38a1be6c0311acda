"""Streaming event sources, the late-data policy, and replay of stored events through a job."""

import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spinlake.functions.calendar import DAY_MS, utc_date
from spinlake.operators.spreading import shuffle_partitions
from spinlake.sources.feeds import LOG_FEED, parse_lines, read_lines
from spinlake.sources.filesystem import Location
from spinlake.sources.schemas import EVENT_NAMES
from spinlake.sources.scratch import new_folder, scratch_scope

FILES_PER_BATCH = 10_000
EVENTS_PER_TASK = 1_000_000
MAX_DELAY_DAYS = 2

# An event from the start of a day may arrive after one from the end of its last allowed delivery
# day. As long as deliveries arrive in order, this watermark never drops an on-time event.
WATERMARK = f"{MAX_DELAY_DAYS + 1} days"

StreamingJob = Callable[[DataFrame, str], Sequence[DataStreamWriter]]

_log = logging.getLogger(__name__)


def read_landing_lines(
    spark: SparkSession, input_root: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream parsed, non-blank lines from raw log files as they land under ``input_root``."""
    # By default Spark ignores a file that is a week older than the newest it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return parse_lines(
        read_lines(reader, Location(spark, input_root), LOG_FEED), LOG_FEED
    )


def read_landing_events(spark: SparkSession, input_root: str) -> DataFrame:
    """Stream events and their ``file_date`` from raw log files as they land."""
    lines = read_landing_lines(spark, input_root).filter("readable")
    return lines.select("record.*", "file_date").withColumnsRenamed(EVENT_NAMES)


def is_on_time() -> Column:
    """Return whether an event was delivered on its UTC event date or at most two days later."""
    delay_days = F.datediff("file_date", utc_date())
    return F.col("ts").isNotNull() & delay_days.between(0, MAX_DELAY_DAYS)


def delivery_watermark() -> Column:
    """Return an aggregate for the earliest ``ts`` that can still be on time in a later delivery."""
    return (F.unix_date(F.max("file_date")) - MAX_DELAY_DAYS).cast("long") * DAY_MS


def filter_on_time_events(events: DataFrame) -> DataFrame:
    """Keep on-time events and add a watermarked ``event_time`` column.

    Filtering first prevents out-of-range timestamps from advancing the watermark.
    """
    on_time_df = events.filter(is_on_time()).withColumn(
        "event_time", F.timestamp_millis("ts")
    )
    return on_time_df.withWatermark("event_time", WATERMARK)


def run_until_caught_up(sinks: Sequence[DataStreamWriter]) -> None:
    """Resume each sink from its checkpoint, process all available data, and stop."""
    queries = []
    try:
        queries.extend(sink.trigger(availableNow=True).start() for sink in sinks)
        for query in queries:
            query.awaitTermination()
            operators = (
                op
                for progress in query.recentProgress
                for op in progress.stateOperators
            )
            if dropped := sum(op.numRowsDroppedByWatermark for op in operators):
                _log.warning(
                    "%d updates were dropped, as their delivery day had passed.",
                    dropped,
                )
    finally:
        for query in queries:
            query.stop()


def replay_events(
    events: DataFrame,
    job: StreamingJob,
    root: str,
    batches: int = 3,
    events_per_task: int = EVENTS_PER_TASK,
) -> None:
    """Replay stored events through a streaming job in delivery order.

    Delivery dates are split into consecutive batches. Each batch is written to a staging directory,
    then the job is resumed from its checkpoint and stopped, as a scheduler would run it. A multi-day
    batch is split further if it exceeds ``events_per_task`` per shuffle partition, because a task
    holds the state for its entire partition until the batch ends.
    """
    spark = events.sparkSession
    daily_counts = sorted(events.groupBy("file_date").count().collect())
    max_events = events_per_task * shuffle_partitions(events)
    periods = batched(daily_counts, ceil(len(daily_counts) / batches) or 1)
    ranges = [
        bounds
        for period in periods
        for bounds in _batch_date_ranges(period, max_events)
    ]
    deliveries = [
        events.filter(F.col("file_date").between(*bounds)) for bounds in ranges
    ]
    with scratch_scope(spark):
        staging_dir = new_folder(spark, "inbox")
        for delivery in deliveries or [events]:
            delivery.write.parquet(staging_dir, mode="append")
            run_until_caught_up(
                job(spark.readStream.schema(events.schema).parquet(staging_dir), root)
            )


def _batch_date_ranges(
    days: Sequence[tuple[date, int]], max_events: int
) -> Iterator[tuple[date, date]]:
    """Yield inclusive date ranges containing at most ``max_events`` events each.

    A single day that exceeds the limit gets its own range.
    """
    (start_date, total), end_date = days[0], days[0][0]
    for day, count in days[1:]:
        if total + count > max_events:
            yield start_date, end_date
            start_date, total = day, 0
        end_date, total = day, total + count
    yield start_date, end_date
