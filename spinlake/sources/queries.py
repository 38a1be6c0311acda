"""Queries that read typed records from a feed archive."""

from pyspark.sql import DataFrame, SparkSession

from spinlake.sources.archive import plays, restored_input_root
from spinlake.sources.feeds import LOG_FEED, SONG_FEED, read_event_log, read_song_feed
from spinlake.sources.schemas import EVENT_COLUMNS


def scan_song_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from the raw JSON song files."""
    return read_song_feed(spark, restored_input_root(spark, data_dir, SONG_FEED))


def scan_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events from the raw JSON log files."""
    return read_event_log(spark, restored_input_root(spark, data_dir, LOG_FEED))


def filter_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song play events with all event columns."""
    return plays(spark, data_dir).select(*EVENT_COLUMNS)
