"""Usage reports: the most active users and play counts per artist.

These reports count rows of the fact table, or of its join to songs, without materializing those
rows. The catalogue gives each track's join fan-out, and the reports sum it over the plays.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlake.functions.events import TRACK_COLUMNS
from spinlake.model import dimensions
from spinlake.model.matching import (
    key_by_track,
    plays_per_track,
    with_song_fan_out,
    with_match_weight,
)
from spinlake.operators.joins import lookup_join, skew_join
from spinlake.operators.spreading import materialize_if_needed


def count_fact_rows_per_user(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count fact rows per user id as ``play_count``. Null and '' each form their own group."""
    weighted_plays = with_match_weight(
        plays.select("user_id", *TRACK_COLUMNS), key_by_track(catalogue), F.lit(1)
    )
    return weighted_plays.groupBy("user_id").agg(F.sum("weight").alias("play_count"))


def count_enriched_rows_per_user(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count fact rows per user id after the join to songs, as ``song_plays``."""
    weighted_plays = with_match_weight(
        plays.select("user_id", *TRACK_COLUMNS),
        _with_song_row_counts(catalogue),
        F.col("copies"),
    )
    return weighted_plays.groupBy("user_id").agg(F.sum("weight").alias("song_plays"))


def rank_users(counts: DataFrame) -> DataFrame:
    """Add ``user_rank`` by ``play_count``, with ties sharing a rank, and sort by it.

    Ranks are computed per distinct count. N plays allow fewer than sqrt(2N) distinct counts
    (1.4 million for a trillion plays), so the rank table is sorted in one task and broadcast.
    """
    higher_ranked_users = F.sum("users").over(
        Window.orderBy(F.desc("play_count"))
    ) - F.col("users")
    ranks = (
        counts.groupBy("play_count")
        .agg(F.count("*").alias("users"))
        .select("play_count", (higher_ranked_users + 1).alias("user_rank"))
    )
    ranked = counts.join(F.broadcast(ranks), "play_count", "left")
    return ranked.select("user_id", "play_count", "user_rank").orderBy(
        "user_rank", "user_id"
    )


def get_top_users(counts: DataFrame, limit: int) -> DataFrame:
    """Return the users with the highest ``play_count``, breaking ties by smallest id."""
    return counts.orderBy(F.desc("play_count"), F.asc_nulls_last("user_id")).limit(
        limit
    )


def rank_profiles(users: DataFrame, counts: DataFrame, by_level: bool) -> DataFrame:
    """Return user names, or full profiles if ``by_level``, sorted by ``song_plays`` descending.

    A user with several names or profiles gets one row for each, all with the user's total count.
    """
    profiles = (
        users
        if by_level
        else users.select("user_id", "first_name", "last_name").distinct()
    )
    profiles_with_counts = lookup_join(
        materialize_if_needed(profiles), counts, ["user_id"]
    )
    return profiles_with_counts.orderBy(F.desc("song_plays"), *profiles.columns)


def artists_heard(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count enriched plays per artist name as ``n``. Unmatched plays have a null name."""
    by_track_and_artist = _with_song_row_counts(catalogue).groupBy(
        *TRACK_COLUMNS, "artist_id"
    )
    fan_out = materialize_if_needed(
        by_track_and_artist.agg(F.sum("copies").alias("copies"))
    )
    artist_plays = skew_join(
        materialize_if_needed(plays_per_track(plays)), fan_out, TRACK_COLUMNS, "left"
    )
    return count_rows_per_artist_name(
        artist_plays.fillna({"copies": 1}), dimensions.artists(catalogue)
    )


def count_rows_per_artist_name(
    artist_plays: DataFrame, artists: DataFrame
) -> DataFrame:
    """Sum ``plays * copies`` as ``n`` per artist name, looking up names by ``artist_id``."""
    return (
        artist_plays.groupBy("artist_id")
        .agg(F.sum(F.col("plays") * F.col("copies")).alias("n"))
        .join(dimensions.artist_names(artists), "artist_id", "left")
        .groupBy("artist_name")
        .agg(F.sum("n").alias("n"))
    )


def _with_song_row_counts(catalogue: DataFrame) -> DataFrame:
    records = key_by_track(catalogue).select(*TRACK_COLUMNS, "song_id", "artist_id")
    return with_song_fan_out(records, dimensions.songs(catalogue))
