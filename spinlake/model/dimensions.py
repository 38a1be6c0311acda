"""Dimension tables: songs and artists from the catalogue, users and time from the plays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.functions.calendar import utc_date, utc_hour
from spinlake.functions.ordering import ascending, first_row
from spinlake.model.layouts import ARTISTS, SONGS, USERS

PROFILE_COLUMNS = ["first_name", "last_name", "gender", "level"]


def songs(catalogue: DataFrame) -> DataFrame:
    """Return one row per catalogue record with a song id. Duplicate ids are kept."""
    return catalogue.filter(F.col("song_id").isNotNull()).select(*SONGS.columns)


def artists(catalogue: DataFrame) -> DataFrame:
    """Return one row per catalogue record with an artist id, so an artist appears once per song."""
    return catalogue.filter(F.col("artist_id").isNotNull()).select(*ARTISTS.columns)


def artist_names(artists_df: DataFrame) -> DataFrame:
    """Return the minimum name for each artist id, which prefers 'X' over 'X feat. Y'."""
    return artists_df.groupBy("artist_id").agg(
        F.min("artist_name").alias("artist_name")
    )


def deduplicate_artists(catalogue: DataFrame) -> DataFrame:
    """Return one row per artist id with record and song counts, for joins without fan-out.

    Location and coordinates come from the same record, preferring one with both coordinates.
    """
    location_columns = ["artist_location", "artist_latitude", "artist_longitude"]
    has_coordinates = (
        F.col("artist_latitude").isNotNull() & F.col("artist_longitude").isNotNull()
    )
    return (
        catalogue.filter(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(
            F.min("artist_name").alias("artist_name"),
            first_row(*location_columns, greatest=has_coordinates.cast("int")).alias(
                "home"
            ),
            F.count("*").alias("records"),
            F.count_distinct("song_id").alias("songs"),
        )
        .select(
            "artist_id",
            "artist_name",
            *(f"home.{name}" for name in location_columns),
            "records",
            "songs",
        )
    )


def users(plays: DataFrame) -> DataFrame:
    """Return the distinct user profiles in the plays. A change of name or level adds a row."""
    return plays.filter(F.col("user_id").isNotNull()).select(*USERS.columns).distinct()


def latest_profile() -> Column:
    """Aggregate to the profile with the latest ``last_ts``, breaking ties by the profile values."""
    return first_row(
        "level", "first_name", "last_name", "gender", greatest=F.col("last_ts")
    )


def latest_users(plays: DataFrame) -> DataFrame:
    """Return each user's profile from their latest play, with its timestamp as ``last_ts``."""
    return (
        plays.filter(F.col("user_id").isNotNull())
        .groupBy(*USERS.columns)
        .agg(F.max("ts").alias("last_ts"))
        .groupBy("user_id")
        .agg(latest_profile().alias("latest"), F.max("last_ts").alias("last_ts"))
        .select("user_id", *(f"latest.{name}" for name in PROFILE_COLUMNS), "last_ts")
    )


def time(plays: DataFrame) -> DataFrame:
    """Return UTC calendar fields for each distinct ``ts``, using ISO weeks and Sunday as day 1."""
    play_date = utc_date()
    return (
        plays.select("ts")
        .distinct()
        .select(
            "ts",
            F.timestamp_millis("ts").alias("start_time"),
            utc_hour().alias("hour"),
            F.dayofmonth(play_date).alias("day"),
            F.weekofyear(play_date).alias("week"),
            F.month(play_date).alias("month"),
            F.year(play_date).alias("year"),
            F.dayofweek(play_date).alias("weekday"),
        )
    )


def preview(df: DataFrame, rows: int) -> DataFrame:
    """Return the first ``rows`` rows, sorted by all columns so the result is deterministic."""
    return df.orderBy(*ascending(*df.columns)).limit(rows)
