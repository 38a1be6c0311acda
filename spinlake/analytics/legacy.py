"""Reproduce the output of legacy loads and reports for reconciliation with an existing lake.

Legacy loads derived the hour from a play's date, so it was always 0. Legacy reports cross joined
plays with the artists table. The cross join's row counts are computed here by multiplying counts,
without running the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.analytics.usage import count_enriched_rows_per_user, rank_profiles
from spinlake.model import dimensions


def build_time_dim_with_zero_hour(plays: DataFrame) -> DataFrame:
    """Build the time dimension with ``hour`` set to 0 wherever the timestamp is not null."""
    return dimensions.time(plays).withColumn("hour", F.when(F.col("ts").isNotNull(), 0))


def compute_user_cross_join_counts(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute :func:`count_cross_join_rows_per_user` directly from the source feeds."""
    return count_cross_join_rows_per_user(
        count_enriched_rows_per_user(plays, catalogue), dimensions.artists(catalogue)
    )


def compute_artist_cross_join_counts(
    plays: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute :func:`count_cross_join_rows_per_artist` directly from the source feeds."""
    return count_cross_join_rows_per_artist(
        count_enriched_rows_per_user(plays, catalogue), dimensions.artists(catalogue)
    )


def count_cross_join_rows_per_user(
    play_counts: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return ``play_rows``: each user's ``song_plays`` times the artists row count (minimum 1)."""
    play_rows = F.col("song_plays") * F.greatest(
        artists.select(F.count("*")).scalar(), F.lit(1)
    )
    return play_counts.select("user_id", play_rows.alias("play_rows"))


def count_cross_join_rows_per_artist(
    play_counts: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return ``n``: total ``song_plays`` times the row count of each artist name.

    If the artists table is empty, each play is counted once under a null name.
    """
    if artists.isEmpty():
        artists = artists.agg(F.min("artist_name").alias("artist_name"))
    total_plays = play_counts.select(F.sum("song_plays")).scalar()
    name_counts = artists.groupBy("artist_name").count()
    return name_counts.select(
        "artist_name", (F.col("count") * total_plays).alias("n")
    ).dropna(subset="n")


def rank_profiles_by_cross_join_count(
    plays: DataFrame, catalogue: DataFrame, by_level: bool
) -> DataFrame:
    """Rank user names or full profiles by :func:`compute_user_cross_join_counts`."""
    cross_join_counts = compute_user_cross_join_counts(
        plays, catalogue
    ).withColumnRenamed("play_rows", "song_plays")
    return rank_profiles(dimensions.users(plays), cross_join_counts, by_level)
