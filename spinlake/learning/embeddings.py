"""Song embeddings learned from the order of plays within sessions.

Each song is initialized with a pseudo-random vector. Every iteration replaces it with the
normalized weighted sum of its neighbours' vectors in the transition graph (Rychalska et al.,
"Cleora", ICONIP 2021), so songs played in similar contexts get similar embeddings. Each iteration
is a join and an aggregation, whereas MLlib's Word2Vec holds a catalogue-sized matrix in a single
process.

Songs are hash-partitioned into blocks, and one task computes all sums for a block. A vector is
therefore shuffled once to each block in which it has neighbours, regardless of how many.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.vectors import dot, l2_normalize
from spinlake.mining.songs import build_transition_graph
from spinlake.operators.graphs import symmetrize_edges
from spinlake.operators.joins import repeated_lookup
from spinlake.sources.scratch import materialize, release, replace_materialized

SUMS_PER_BLOCK = 1 << 25


def train_song_embeddings(
    plays: DataFrame, catalogue: DataFrame, dimensions: int = 64, iterations: int = 4
) -> DataFrame:
    """Train a unit-length ``embedding`` for each song played directly before or after another.

    The dot product of two embeddings is their cosine similarity.
    """
    transitions = materialize(build_transition_graph(plays, catalogue))
    edges = symmetrize_edges(transitions)
    songs = materialize(edges.groupBy("source").agg(F.sum("weight").alias("degree")))
    parallelism = plays.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, ceil(songs.count() * dimensions / SUMS_PER_BLOCK))
    adjacency = replace_materialized(
        transitions, _build_adjacency_lists(edges, songs, num_blocks)
    )

    axes = F.sequence(F.lit(1), F.lit(dimensions))
    vector = F.transform(axes, lambda axis: F.xxhash64("source", axis) / 2.0**63)
    with repeated_lookup(adjacency, ["source"]) as join_neighbours:
        for _ in range(iterations):
            # Generate the initial vectors after repartitioning to avoid shuffling them.
            messages = join_neighbours(songs).repartitionById(num_blocks, "block")
            songs = replace_materialized(
                songs,
                _aggregate_neighbour_vectors(
                    messages.withColumn("vector", vector), dimensions
                ),
            )
            vector = F.col("vector")
    release(adjacency)
    return songs.select(F.col("source").alias("song_id"), vector.alias("embedding"))


def find_similar_songs(
    embeddings: DataFrame, song_id: str, size: int = 10
) -> DataFrame:
    """Return the top songs by ``similarity`` to ``song_id``, or no rows if it has no embedding."""
    is_seed = F.col("song_id") == song_id
    seed_embedding = embeddings.filter(is_seed).select("embedding").scalar()
    return (
        embeddings.filter(~is_seed)
        .withColumn("seed", seed_embedding)
        .select("song_id", dot(F.col("embedding"), F.col("seed")).alias("similarity"))
        .orderBy(F.desc("similarity"), "song_id")
        .limit(size)
        .dropna()
    )


def _build_adjacency_lists(
    edges: DataFrame, songs: DataFrame, num_blocks: int
) -> DataFrame:
    """Collect the weighted ``neighbours`` of each ``source``, grouped by target ``block``."""
    # Add self-loops; otherwise an isolated pair would just swap vectors.
    self_loops = songs.select(
        "source", F.col("source").alias("target"), F.lit(1).alias("weight")
    )
    block = F.pmod(F.xxhash64("target"), F.lit(num_blocks)).cast("int").alias("block")
    neighbours = F.collect_list(F.struct("target", "weight")).alias("neighbours")
    edges_with_block = edges.unionByName(self_loops).select("*", block)
    return (
        edges_with_block.repartition("source", "block")
        .groupBy("source", "block")
        .agg(neighbours)
    )


def _aggregate_neighbour_vectors(messages: DataFrame, dimensions: int) -> DataFrame:
    """Compute each song's next ``vector`` and its ``degree``.

    Popular songs are adjacent to almost everything, so high-degree neighbours are down-weighted.
    """
    edges = messages.select("block", "vector", "degree", F.inline("neighbours"))
    weighted_sum = F.array(
        *(F.sum(F.col("vector")[axis] * F.col("pull")) for axis in range(dimensions))
    )
    return (
        edges.withColumn("pull", F.col("weight") / F.sqrt("degree"))
        .groupBy("block", "target")
        .agg(
            l2_normalize(weighted_sum).alias("vector"),
            (F.sum("weight") - 1).alias("degree"),
        )
        .select(F.col("target").alias("source"), "vector", "degree")
    )
