"""Attribute each like or dislike to the song that was playing, regardless of arrival order.

A stream-stream join would match every reaction to every recent play in its session, and delay
unmatched reactions for days. Instead, a journal retains the last few days of plays and reactions,
and each micro-batch recomputes the attributions that it could affect.
"""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spinlake.functions.calendar import HOUR_MS, MINUTE_MS, period_number
from spinlake.functions.events import SESSION_KEY, is_play
from spinlake.functions.nulls import all_not_null
from spinlake.functions.ordering import first_row
from spinlake.operators.joins import lookup_join
from spinlake.sources.schemas import EVENT_COLUMNS
from spinlake.sources.scratch import materialize
from spinlake.sources.tables import Layout, Table
from spinlake.streaming.journal import Journal, LateDataTable
from spinlake.streaming.sinks import batch_sink
from spinlake.streaming.source import delivery_watermark, is_on_time

REACTION_PAGES = ("Like", "Dislike")

_SEEN_COLUMNS = {
    name: EVENT_COLUMNS[name] for name in (*SESSION_KEY, "ts", "page", "song", "artist")
}

SEEN_EVENTS = Layout("plays_and_reactions", _SEEN_COLUMNS)

PLAY_FEEDBACK = Layout(
    "play_feedback",
    {
        "user_id": "string",
        "session_id": "bigint",
        "reacted_at": "timestamp",
        "reaction": "string",
        "played_at": "timestamp",
        "song": "string",
        "artist": "string",
        "batch_id": "bigint",
    },
    partition_by=("batch_id",),
)

_log = logging.getLogger(__name__)


def play_feedback(
    events: DataFrame, root: str, reach_minutes: int = 10
) -> list[DataStreamWriter]:
    """Store each on-time reaction with its session's latest play in the lookback window, if any.

    Read the results with :func:`read_play_feedback`. Events are evicted once no later delivery date
    can need them, so state is bounded to about three days however long the job runs.
    """
    event_journal = Journal(Table(events.sparkSession, root, SEEN_EVENTS))
    feedback = _feedback_table(events.sparkSession, root)
    lookback_ms = reach_minutes * MINUTE_MS
    is_relevant = F.col("page").isin(*REACTION_PAGES) | (
        is_play() & all_not_null("song", "artist")
    )
    relevant_df = events.filter(is_on_time() & all_not_null(*SESSION_KEY) & is_relevant)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        checkpoint = event_journal.position()
        min_ts, max_ts, watermark = batch_df.agg(
            F.min("ts"), F.max("ts"), delivery_watermark()
        ).first()
        if min_ts is None or batch_id <= checkpoint.batch_id:
            return
        if min_ts < checkpoint.horizon:
            _log.warning(
                "Batch %d is from a day already passed, and may miss older plays.",
                batch_id,
            )
        updates_df = batch_df.drop("file_date")
        state_df = event_journal.read(checkpoint)
        # Reactions before the batch's earliest event cannot change, and may already be finalized.
        in_range_df = state_df.filter(
            F.col("ts").between(min_ts - lookback_ms, max_ts + lookback_ms)
        )
        in_range_df = in_range_df.filter(is_play() | (F.col("ts") >= min_ts))
        related_df = lookup_join(
            in_range_df, updates_df.select(*SESSION_KEY).distinct(), SESSION_KEY, "semi"
        )
        affected_df = related_df.unionByName(updates_df)
        reaction_sessions_df = (
            affected_df.filter(~is_play()).select(*SESSION_KEY).distinct()
        )
        reactions_df = _attribute_reactions(
            lookup_join(affected_df, reaction_sessions_df, SESSION_KEY, "semi"),
            lookback_ms,
        )
        feedback.add(reactions_df, batch_id, min_ts, watermark)

        next_checkpoint = replace(checkpoint, batch_id=batch_id)
        if watermark > checkpoint.horizon:
            updates_df = state_df.unionByName(updates_df).filter(
                F.col("ts") >= watermark - lookback_ms
            )
            next_checkpoint = replace(next_checkpoint, slots=(), horizon=watermark)
        event_journal.write(updates_df, next_checkpoint)

    return [
        batch_sink(
            relevant_df.select(*_SEEN_COLUMNS, "file_date"),
            feedback.table,
            process_batch,
        )
    ]


def read_play_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Read all reactions with their plays, including those that a late play may still change."""
    return _feedback_table(spark, root).read()


def _feedback_table(spark: SparkSession, root: str) -> LateDataTable:
    table = Table(spark, root, PLAY_FEEDBACK)
    return LateDataTable(table, _best_attributions, F.unix_millis("reacted_at"))


def _latest_play() -> Column:
    return first_row("played_at", "song", "artist", greatest=F.unix_millis("played_at"))


def _attribute_reactions(events: DataFrame, lookback_ms: int) -> DataFrame:
    """As-of join reactions to plays by session and hour, copying plays to each hour they cover."""
    last_hour = period_number(
        HOUR_MS, F.col("ts") + F.when(is_play(), lookback_ms).otherwise(0)
    )
    exploded_df = (
        events.select(*_SEEN_COLUMNS)
        .distinct()
        .withColumn("hour", F.explode(F.sequence(period_number(HOUR_MS), last_hour)))
        .withColumn("played_at", F.when(is_play(), F.timestamp_millis("ts")))
    )
    running_window = Window.partitionBy(*SESSION_KEY, "hour").orderBy("ts")
    play = F.when(
        F.col("ts") - F.unix_millis("play.played_at") <= lookback_ms, F.col("play")
    )
    return (
        exploded_df.withColumn("play", _latest_play().over(running_window))
        .filter(~is_play())
        .select(
            *SESSION_KEY,
            F.timestamp_millis("ts").alias("reacted_at"),
            F.col("page").alias("reaction"),
            *(play[name].alias(name) for name in ("played_at", "song", "artist")),
        )
    )


def _best_attributions(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SESSION_KEY, "reacted_at", "reaction").agg(
        *(_latest_play()[name].alias(name) for name in ("played_at", "song", "artist"))
    )
