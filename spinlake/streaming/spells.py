"""Sessionize each user's plays into listening sessions with a 30-minute inactivity gap.

Spark's session windows emit a session only after the watermark closes it, three days later, and
keep each user's plays in one task. Here, open sessions are readable from their first play, and
a late-arriving play can still extend a session or merge two sessions.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spinlake.functions.calendar import MINUTE_MS, period_number
from spinlake.functions.events import is_listener, is_play, listening_seconds
from spinlake.sources.tables import Layout, Table
from spinlake.streaming.journal import LateDataTable
from spinlake.streaming.sinks import batch_sink, cached
from spinlake.streaming.source import delivery_watermark, is_on_time

IDLE_MINUTES = 30

LISTENING_SESSIONS = Layout(
    "listening_spells",
    {
        "user_id": "string",
        "first_play": "timestamp",
        "last_play": "timestamp",
        "plays": "bigint",
        "seconds": "double",
        "batch_id": "bigint",
    },
    partition_by=("batch_id",),
)


def listening_spells(
    events: DataFrame, root: str, idle_minutes: int = IDLE_MINUTES
) -> list[DataStreamWriter]:
    """Sessionize all on-time plays. Read the result with :func:`read_listening_spells`.

    Each micro-batch stores only the partial sessions of its own plays. A session is appended to the
    table once, on the first delivery day when no further play can change it.
    """
    sessions = _build_sessions_table(events.sparkSession, root, idle_minutes)
    plays = events.filter(is_on_time() & is_play() & is_listener())

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            min_ts, watermark = batch_df.agg(F.min("ts"), delivery_watermark()).first()
            if min_ts is not None:
                sessions.add(
                    _build_partial_sessions(batch_df, idle_minutes * MINUTE_MS),
                    batch_id,
                    min_ts,
                    watermark,
                )

    return [
        batch_sink(
            plays.select("user_id", "ts", "length", "file_date"),
            sessions.table,
            update_sessions,
        )
    ]


def read_listening_spells(
    spark: SparkSession, root: str, idle_minutes: int = IDLE_MINUTES
) -> DataFrame:
    """Read all open and closed sessions. ``idle_minutes`` must match the job that wrote them."""
    return _build_sessions_table(spark, root, idle_minutes).read()


def _build_sessions_table(
    spark: SparkSession, root: str, idle_minutes: int
) -> LateDataTable:
    idle_ms = idle_minutes * MINUTE_MS
    expiry_ms = F.unix_millis("last_play") + idle_ms
    table = Table(spark, root, LISTENING_SESSIONS)
    return LateDataTable(
        table, partial(_merge_partial_sessions, idle_ms=idle_ms), expiry_ms
    )


def _build_partial_sessions(plays: DataFrame, idle_ms: int) -> DataFrame:
    """Pre-aggregate plays by user and tumbling window of ``idle_ms``.

    Plays in the same window always belong to the same session. This reduces even the busiest
    account to a few dozen rows per day before the window function that merges them.
    """
    return (
        plays.groupBy("user_id", period_number(idle_ms).alias("period"))
        .agg(
            F.timestamp_millis(F.min("ts")).alias("first_play"),
            F.timestamp_millis(F.max("ts")).alias("last_play"),
            F.count("*").alias("plays"),
            F.sum(listening_seconds()).alias("seconds"),
        )
        .drop("period")
    )


def _merge_partial_sessions(pieces: DataFrame, idle_ms: int) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy(F.unix_millis("first_play"))
    previous_end = F.max("last_play").over(
        user_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.unix_millis("first_play") - F.unix_millis(previous_end) > idle_ms
    return (
        pieces.withColumn("after_pause", is_new_session)
        .withColumn("spell", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "spell")
        .agg(
            F.min("first_play").alias("first_play"),
            F.max("last_play").alias("last_play"),
            F.sum("plays").alias("plays"),
            F.sum("seconds").alias("seconds"),
        )
        .drop("spell")
    )
