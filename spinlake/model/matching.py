"""Matching plays to catalogue records.

A play matches the records whose title, artist name and duration exactly equal its track. The
catalogue contains duplicate tracks, so most callers first reduce it to one row per track.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.functions.events import TRACK_COLUMNS
from spinlake.functions.nulls import all_not_null
from spinlake.operators.joins import lookup_join
from spinlake.operators.spreading import materialize_if_needed


def key_by_track(catalogue: DataFrame) -> DataFrame:
    """Rename the join keys to the log's column names and drop records where any key is null."""
    column_mapping = {"title": "song", "artist_name": "artist", "duration": "length"}
    return catalogue.withColumnsRenamed(column_mapping).filter(
        all_not_null(*TRACK_COLUMNS)
    )


def song_ids(catalogue: DataFrame) -> DataFrame:
    """Return the minimum song id for each track that has one."""
    valid_records = key_by_track(catalogue).filter(F.col("song_id").isNotNull())
    return valid_records.groupBy(*TRACK_COLUMNS).agg(F.min("song_id").alias("song_id"))


def artist_ids(catalogue: DataFrame) -> DataFrame:
    """Return the minimum non-empty artist id for each track that has one."""
    valid_records = key_by_track(catalogue).filter(F.col("artist_id") != "")
    return valid_records.groupBy(*TRACK_COLUMNS).agg(
        F.min("artist_id").alias("artist_id")
    )


def with_song_id(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Replace the track columns with the track's minimum song id, dropping rows without one."""
    return lookup_join(df, song_ids(catalogue), TRACK_COLUMNS).drop(*TRACK_COLUMNS)


def with_match_weight(df: DataFrame, records: DataFrame, fan_out: Column) -> DataFrame:
    """Replace the track columns with ``weight``: ``fan_out`` summed over matches, or 1 if none.

    Only tracks with a weight above 1 are joined. They are a few percent of the catalogue, and once
    materialized, their actual size lets Spark decide whether the log needs a shuffle at all.
    """
    weights = materialize_if_needed(
        records.groupBy(*TRACK_COLUMNS)
        .agg(F.sum(fan_out).alias("weight"))
        .filter("weight > 1")
    )
    return (
        lookup_join(df, weights, TRACK_COLUMNS, "left")
        .drop(*TRACK_COLUMNS)
        .fillna({"weight": 1})
    )


def with_song_fan_out(df: DataFrame, songs: DataFrame) -> DataFrame:
    """Add ``copies``: the number of rows a left join to ``songs`` would produce for each row.

    Reports that only need counts can sum this column instead of producing those rows.
    """
    duplicate_counts = (
        songs.groupBy("song_id").agg(F.count("*").alias("copies")).filter("copies > 1")
    )
    return lookup_join(
        df, materialize_if_needed(duplicate_counts), ["song_id"], "left"
    ).fillna({"copies": 1})


def plays_per_track(plays: DataFrame) -> DataFrame:
    """Count ``plays`` per distinct track, including tracks with null fields."""
    return plays.groupBy(*TRACK_COLUMNS).agg(F.count("*").alias("plays"))
