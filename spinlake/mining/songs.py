"""Compute song centrality from song-to-song transitions."""

from pyspark.sql import DataFrame

from spinlake.analytics.sessions import count_song_transitions
from spinlake.operators.graphs import pagerank


def build_transition_graph(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build the song transition graph, weighted by transition count and excluding self-loops."""
    edges = count_song_transitions(plays, catalogue).toDF("source", "target", "weight")
    return edges.filter("source != target")


def song_centrality(
    plays: DataFrame, catalogue: DataFrame, iterations: int = 20
) -> DataFrame:
    """Return each song's PageRank ``score`` in the graph from :func:`build_transition_graph`."""
    scores = pagerank(build_transition_graph(plays, catalogue), iterations)
    return scores.withColumnRenamed("node", "song_id")
