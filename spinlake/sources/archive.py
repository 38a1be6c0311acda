"""Read and write the feed archive, a directory that stores past deliveries as Parquet tables.

``event_log`` and ``song_feed`` hold the records already loaded, ``event_log_delta`` and
``song_feed_delta`` hold those delivered since the last load, and ``log_lines`` and ``song_lines``
hold the raw files with one row per line. ``file_date`` is a row's delivery date.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.functions.events import is_play
from spinlake.operators.unions import union_by_name
from spinlake.sources.feeds import (
    LOG_FEED,
    SONG_FEED,
    Feed,
    read_event_log,
    read_song_feed,
)
from spinlake.sources.filesystem import Location
from spinlake.sources.landing import read_numbered_lines, restore_files
from spinlake.sources.schemas import (
    EVENT_NAMES,
    FEED_NAMES,
    LOG_FIELDS,
    SONG_FIELDS,
    to_ddl,
)
from spinlake.sources.scratch import new_folder

DELIVERY_COLUMNS = {"file_date": "date"}
LINE_COLUMNS = {"file_path": "string", "line_no": "bigint", "raw_line": "string"}


def archive_feeds(
    spark: SparkSession,
    input_root: str,
    data_dir: str,
    delivery_root: str | None = None,
) -> None:
    """Write a new archive of the raw feeds. Its deltas are empty if ``delivery_root`` is omitted."""

    def write_table(df: DataFrame, table_name: str) -> None:
        df.withColumnsRenamed(FEED_NAMES).write.parquet(
            f"{data_dir}/{table_name}.parquet"
        )

    for table_name, read_feed in {
        "event_log": read_event_log,
        "song_feed": read_song_feed,
    }.items():
        base_df = read_feed(spark, input_root, dated=True)
        delta_df = (
            read_feed(spark, delivery_root, dated=True)
            if delivery_root
            else base_df.limit(0)
        )
        write_table(base_df, table_name)
        write_table(delta_df, f"{table_name}_delta")
    for feed in (SONG_FEED, LOG_FEED):
        write_table(
            read_numbered_lines(spark, Location(spark, input_root), feed),
            f"{feed.name}_lines",
        )


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the previously loaded events for all pages."""
    return _read_events(spark, data_dir, "event_log")


def new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events delivered since the last load."""
    return _read_events(spark, data_dir, "event_log_delta")


def plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the previously loaded song play events."""
    return events(spark, data_dir).filter(is_play())


def new_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the song play events delivered since the last load."""
    return new_events(spark, data_dir).filter(is_play())


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the previously loaded song feed, unfiltered."""
    return _read(spark, data_dir, "song_feed", SONG_FIELDS)


def new_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue records delivered since the last load."""
    return _read(spark, data_dir, "song_feed_delta", SONG_FIELDS | DELIVERY_COLUMNS)


def lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the unparsed lines of a feed's raw files."""
    return _read(spark, data_dir, f"{feed.name}_lines", LINE_COLUMNS)


def restored_input_root(spark: SparkSession, data_dir: str, *feeds: Feed) -> str:
    """Restore the raw files of the given feeds to a scratch directory and return its path."""
    root = Location(spark, new_folder(spark, "input"))
    feed_lines = []
    for feed in feeds:
        (root / feed.folder).make_folder()
        in_folder = F.col("file_path").startswith(f"{feed.folder}/")
        feed_lines.append(lines(spark, data_dir, feed).filter(in_folder))
    restore_files(union_by_name(feed_lines), root)
    return str(root)


def _read_events(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    df = _read(spark, data_dir, table_name, LOG_FIELDS | DELIVERY_COLUMNS)
    return df.withColumnsRenamed(EVENT_NAMES)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, columns: Mapping[str, str]
) -> DataFrame:
    return spark.read.schema(to_ddl(columns)).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
