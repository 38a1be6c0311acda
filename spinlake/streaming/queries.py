"""Queries that replay a feed archive through the streaming jobs and return their output."""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.functions.events import SESSION_KEY
from spinlake.model.layouts import SONGPLAYS, USERS
from spinlake.sources.archive import catalogue, events, lines, restored_input_root
from spinlake.sources.feeds import LOG_FEED
from spinlake.sources.landing import archived_path
from spinlake.sources.scratch import new_folder, scratch_scope
from spinlake.sources.tables import Layout, Table
from spinlake.streaming import feedback, ingest, spells, totals
from spinlake.streaming.source import (
    EVENTS_PER_TASK,
    StreamingJob,
    replay_events,
    run_until_caught_up,
)


def stream_log_ingest(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Ingest the raw log files and return event and rejected line statistics per file."""
    file_count = lines(spark, data_dir, LOG_FEED).select("file_path").distinct().count()
    root = new_folder(spark, "live")
    files_per_batch = ceil(file_count / batches) or 1
    with scratch_scope(spark):
        input_root = restored_input_root(spark, data_dir, LOG_FEED)
        run_until_caught_up(
            ingest.ingest_log_files(spark, input_root, root, files_per_batch)
        )
    return ingest.ingested_files(spark, root, archived_path(F.col("file_path")))


def stream_songplays(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Build the fact table incrementally as plays arrive."""
    events_df = events(spark, data_dir).drop("first_name", "last_name", "gender")
    job = partial(ingest.match_plays, catalogue=catalogue(spark, data_dir))
    return _replay_and_read(events_df, job, SONGPLAYS, batches)


def stream_dedup_events(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Deduplicate on-time events so that downstream jobs count each one once."""
    events_df = events(spark, data_dir)
    return _replay_and_read(
        events_df, ingest.deduplicate_events, ingest.UNIQUE_EVENTS, batches
    )


def stream_hourly_plays(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Aggregate plays and listening time by hour and level for a live dashboard."""
    events_df = _read_event_log(spark, data_dir, "level", "length")
    return _replay_and_read(
        events_df, totals.hourly_plays, totals.HOURLY_PLAYS, batches
    ).drop("month")


def stream_trending_songs(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Return the top five songs in each sliding 24-hour window."""
    events_df = _read_event_log(spark, data_dir, "song", "artist")
    root = new_folder(spark, "live")
    # Each play is counted in four windows.
    replay_events(events_df, totals.trending_songs, root, batches, EVENTS_PER_TASK // 4)
    return Table(spark, root, totals.TRENDING_SONGS).read().drop("month")


def stream_users_upsert(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Return each user's current profile and play count, regardless of arrival order."""
    events_df = _read_event_log(spark, data_dir, *USERS.columns)
    return totals.read_live_users(
        spark, _run_replay(events_df, totals.live_users, batches)
    )


def stream_listening_sessions(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Sessionize each user's plays with a 30-minute inactivity gap, including open sessions."""
    events_df = _read_event_log(spark, data_dir, "user_id", "length")
    return spells.read_listening_spells(
        spark, _run_replay(events_df, spells.listening_spells, batches)
    )


def stream_play_feedback(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Attribute each like and dislike to the song that was playing."""
    events_df = _read_event_log(spark, data_dir, *SESSION_KEY, "song", "artist")
    return feedback.read_play_feedback(
        spark, _run_replay(events_df, feedback.play_feedback, batches)
    )


def _read_event_log(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read all events, selecting only the columns a job needs because replay copies the data."""
    return events(spark, data_dir).select("file_date", "ts", "page", *columns)


def _replay_and_read(
    events_df: DataFrame, job: StreamingJob, output_layout: Layout, batches: int
) -> DataFrame:
    return Table(
        events_df.sparkSession, _run_replay(events_df, job, batches), output_layout
    ).read()


def _run_replay(events_df: DataFrame, job: StreamingJob, batches: int) -> str:
    root = new_folder(events_df.sparkSession, "live")
    replay_events(events_df, job, root, batches)
    return root
