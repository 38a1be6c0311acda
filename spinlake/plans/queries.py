"""Queries that publish tables from a feed archive to a scratch lake and read them back."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from spinlake.model import dimensions, facts
from spinlake.model import queries as star
from spinlake.model.layouts import (
    ARTISTS,
    RESTATABLE_SONGPLAYS,
    SONGPLAYS,
    SONGS,
    STAR_LAYOUTS,
    TIME,
    USERS,
)
from spinlake.plans import views
from spinlake.plans.usage_report import run_legacy_report, run_usage_report
from spinlake.quality.integrity import check_foreign_keys
from spinlake.sources.archive import (
    catalogue,
    events,
    new_catalogue,
    new_events,
    new_plays,
    plays,
    restored_input_root,
)
from spinlake.sources.feeds import LOG_FEED, SONG_FEED, read_song_feed
from spinlake.sources.scratch import new_folder, scratch_scope
from spinlake.sources.tables import NULL_PARTITION, Table, create_scratch_table

_LOAD_ID = "delta"
_ARTIST_DETAILS = (
    "artist_name",
    "artist_location",
    "artist_latitude",
    "artist_longitude",
    "num_songs",
)


def feed_sql_views(
    spark: SparkSession, data_dir: str, query: str = views.ARTIST_COVERAGE_SQL
) -> DataFrame:
    """Run a SQL query over the two feeds; defaults to catalogue coverage by subscription level."""
    views.register_feed_views(plays(spark, data_dir), catalogue(spark, data_dir))
    return spark.sql(query)


def plays_in_year(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Publish the fact table and read back only the given year's partitions."""
    return _publish_songplays(spark, data_dir).read([f"year={year}"])


def songplays_null_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table and read back the undated plays from its null partition."""
    return _publish_songplays(spark, data_dir).read([f"year={NULL_PARTITION}"])


def songplays_partition_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table partitioned by year and month, and read it back."""
    return _publish_songplays(spark, data_dir).read()


def songs_partition_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip songs partitioned by year and artist; an empty artist id is read back as null."""
    return create_scratch_table(SONGS, star.dim_songs(spark, data_dir)).read_whole()


def time_partition_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the time dimension partitioned by year and month, and read it back."""
    return create_scratch_table(TIME, star.dim_time(spark, data_dir)).read()


def artists_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the artists table and read it back."""
    return create_scratch_table(ARTISTS, star.dim_artists(spark, data_dir)).read()


def users_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the users dimension and read it back."""
    return create_scratch_table(USERS, star.dim_users(spark, data_dir)).read()


def overwrite_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's monthly row counts after overwriting it with the same data."""
    songplays = star.fact_songplays(spark, data_dir)
    table = create_scratch_table(SONGPLAYS, songplays)
    table.overwrite(songplays)
    return table.read().groupBy("year", "month").agg(F.count("*").alias("row_count"))


def _publish_songplays(spark: SparkSession, data_dir: str) -> Table:
    return create_scratch_table(SONGPLAYS, star.fact_songplays(spark, data_dir))
