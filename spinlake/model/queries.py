"""Queries that build the star schema tables from a feed archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.functions.calendar import utc_date
from spinlake.model import dimensions, facts
from spinlake.sources.archive import catalogue, plays


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs dimension: every catalogue record with a song id."""
    return dimensions.songs(catalogue(spark, data_dir))


def preview_songs(spark: SparkSession, data_dir: str, rows: int = 3) -> DataFrame:
    """Return a deterministic preview of the songs dimension."""
    return dimensions.preview(dim_songs(spark, data_dir), rows)


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists dimension at its published grain of one row per song record."""
    return dimensions.artists(catalogue(spark, data_dir))


def dim_artists_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artist, so joins to plays do not fan out."""
    return dimensions.deduplicate_artists(catalogue(spark, data_dir))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users dimension: every distinct user profile in the plays."""
    return dimensions.users(plays(spark, data_dir))


def dim_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest profile, for joins that require one row per user."""
    return dimensions.latest_users(plays(spark, data_dir))


def play_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's epoch-millisecond ``ts`` with its timestamp and UTC date."""
    start_time = F.timestamp_millis("ts").alias("start_time")
    return plays(spark, data_dir).select("ts", start_time, utc_date().alias("datetime"))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension: calendar fields for each distinct play timestamp."""
    return dimensions.time(plays(spark, data_dir))


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table: every play with the ids of each matching catalogue record."""
    return facts.songplays(plays(spark, data_dir), catalogue(spark, data_dir))


def fact_songplays_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated fact table, with one row and one surrogate key per play."""
    return facts.keyed_songplays(plays(spark, data_dir), catalogue(spark, data_dir))


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows for plays with no matching catalogue record."""
    return facts.unmatched_songplays(plays(spark, data_dir), catalogue(spark, data_dir))


def plays_with_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table enriched with song title, duration and release year."""
    enrich_fn = partial(facts.with_songs, songs=dim_songs(spark, data_dir))
    return facts.enriched_songplays(
        plays(spark, data_dir), catalogue(spark, data_dir), enrich_fn
    )


def plays_with_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table enriched with artist names."""
    enrich_fn = partial(facts.with_artist_name, artists=dim_artists(spark, data_dir))
    return facts.enriched_songplays(
        plays(spark, data_dir), catalogue(spark, data_dir), enrich_fn
    )


def enriched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table joined to the songs and artists dimensions."""
    return facts.enriched_plays(plays(spark, data_dir), catalogue(spark, data_dir))
