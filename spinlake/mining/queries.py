"""Run the mining jobs on a feed archive."""

from pyspark.sql import DataFrame, SparkSession

from spinlake.mining import artists, listeners, songs
from spinlake.sources.archive import catalogue, plays


def artist_co_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top ten co-listened artists, ranked by session overlap."""
    return artists.rank_co_listened_artists(plays(spark, data_dir))


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sets of artists that frequently co-occur in a session."""
    return artists.find_frequent_artist_sets(plays(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return communities of co-listened artists as a proxy for the genres the catalogue lacks."""
    return artists.detect_communities(plays(spark, data_dir))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of artist ids that likely refer to the same artist, based on shared names."""
    return artists.find_identity_groups(catalogue(spark, data_dir))


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of users who listen to largely the same artists."""
    return listeners.find_similar_listeners(plays(spark, data_dir))


def song_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's PageRank in the song transition graph."""
    return songs.song_centrality(plays(spark, data_dir), catalogue(spark, data_dir))
