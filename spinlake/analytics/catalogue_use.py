"""Catalogue usage reports by release decade and artist location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlake.functions.events import TRACK_COLUMNS
from spinlake.model import dimensions
from spinlake.model.matching import artist_ids, plays_per_track, song_ids


def summarize_usage_by_decade(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Summarize songs, unplayed songs, plays and the top decile's play share by release decade.

    Songs with equal play counts are interchangeable, so the top decile is computed from a histogram
    of play counts. For N plays, the histogram has fewer than sqrt(2N) + 1 rows per decade.
    """
    release_year = F.min(F.when(F.col("year") > 0, F.col("year")))
    songs = (
        dimensions.songs(catalogue)
        .groupBy("song_id")
        .agg((release_year - release_year % 10).alias("decade"))
    )
    track_counts = plays_per_track(plays).join(song_ids(catalogue), TRACK_COLUMNS)
    histogram = (
        songs.join(
            track_counts.groupBy("song_id").agg(F.sum("plays").alias("each")),
            "song_id",
            "left",
        )
        .fillna({"each": 0})
        .groupBy("decade", "each")
        .agg(F.count("*").alias("songs"))
    )
    decade_window = Window.partitionBy("decade")
    decile_size = F.ceil(F.sum("songs").over(decade_window) / 10)
    higher_ranked_count = F.sum("songs").over(
        decade_window.orderBy(F.desc("each"))
    ) - F.col("songs")
    total_plays = F.sum(F.col("songs") * F.col("each"))
    top_decile_plays = F.sum(F.col("in_top") * F.col("each"))
    return (
        histogram.withColumn(
            "in_top",
            F.least("songs", F.greatest(decile_size - higher_ranked_count, F.lit(0))),
        )
        .groupBy("decade")
        .agg(
            F.sum("songs").alias("songs"),
            F.sum(F.when(F.col("each") == 0, F.col("songs")).otherwise(0)).alias(
                "unplayed_songs"
            ),
            total_plays.alias("plays"),
            F.try_divide(top_decile_plays, total_plays).alias("top_tenth_share"),
        )
    )


def aggregate_by_artist_location(
    plays: DataFrame, catalogue: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Count artists and plays per grid cell. Missing or invalid coordinates map to a null cell."""
    latitude = F.col("artist_latitude")
    longitude = F.col("artist_longitude")
    has_valid_coordinates = latitude.between(-90, 90) & longitude.between(-180, 180)
    artists = (
        catalogue.filter(F.col("artist_id") != "")
        .groupBy("artist_id")
        .agg(
            F.min(F.when(has_valid_coordinates, F.struct(latitude, longitude))).alias(
                "home"
            )
        )
    )
    track_counts = plays_per_track(plays).join(artist_ids(catalogue), TRACK_COLUMNS)
    artist_counts = track_counts.groupBy("artist_id").agg(F.sum("plays").alias("plays"))

    def snap_to_grid(axis: str) -> Column:
        lower_bound = (
            F.floor(F.col(f"home.artist_{axis}") / cell_degrees) * cell_degrees
        )
        return lower_bound.cast("int").alias(f"cell_{axis}")

    return (
        artists.join(artist_counts, "artist_id", "left")
        .fillna({"plays": 0})
        .groupBy(snap_to_grid("latitude"), snap_to_grid("longitude"))
        .agg(F.count("*").alias("artists"), F.sum("plays").alias("plays"))
    )
