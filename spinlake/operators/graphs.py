"""Iterative graph algorithms on edge tables.

High-degree nodes are spread across tasks, and lineage is truncated by checkpointing to scratch
tables, so losing an executor costs at most a few iterations.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.ordering import first_row
from spinlake.operators.joins import lookup_join, repeated_lookup
from spinlake.operators.spreading import materialize_if_needed
from spinlake.sources.scratch import materialize, replace_materialized

_ENDPOINT_COLUMNS = ("source", "target")
_CHECKPOINT_INTERVAL = 5

# PageRank adds a virtual hub node. Real node ids are prefixed so they cannot collide with it.
_NODE_PREFIX = ":"
_HUB = "hub"


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions in a single pass, preserving its other columns."""
    directions = [
        F.struct(F.col(src).alias("source"), F.col(dst).alias("target"))
        for src, dst in (_ENDPOINT_COLUMNS, reversed(_ENDPOINT_COLUMNS))
    ]
    return edges.select(
        F.inline(F.array(*directions)), *edges.drop(*_ENDPOINT_COLUMNS).columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    Alternating large-star and small-star steps roughly halve the length of every path (Kiveris et
    al., "Connected Components in MapReduce and Beyond", SoCC 2014). They run until every component
    is a star, with no iteration limit.
    """
    endpoints = [
        F.greatest(*_ENDPOINT_COLUMNS).alias("node"),
        F.least(*_ENDPOINT_COLUMNS).alias("root"),
    ]
    links = materialize(edges.filter("source != target").select(*endpoints).distinct())
    while not _is_star_forest(links):
        links = replace_materialized(links, _small_star(_large_star(links)))
    return links


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in a weighted directed graph.

    ``edges`` has ``source``, ``target`` and ``weight`` columns, and node ids are strings. Scores
    sum to 1. A dangling node (no outgoing edges) distributes its score evenly across all nodes.
    """
    transitions = _build_transitions_with_hub(materialize(edges))
    teleport = F.when(F.col("source") == _HUB, 1 - damping).otherwise(0.0)
    contribution = F.col("share") * (damping * F.col("score") + teleport)

    def sum_contributions(messages: DataFrame) -> DataFrame:
        return messages.groupBy("target").agg(F.sum(contribution).alias("score"))

    initial_scores = transitions.filter(F.col("source") == _HUB).select(
        "target", F.col("share").alias("score")
    )
    scores = _run_message_passing(
        transitions, initial_scores, sum_contributions, iterations
    ).filter(F.col("node") != _HUB)
    return scores.withColumn("node", F.substr("node", F.lit(len(_NODE_PREFIX) + 1)))


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Assign a ``label`` to each ``node`` of an undirected graph whose edges are listed once.

    Each node starts with its own id as its label. In each iteration, all nodes synchronously adopt
    the most frequent label among themselves and their neighbours; ties go to the smallest label.
    """
    neighbours = symmetrize_edges(
        materialize_if_needed(edges.select("source", "target"))
    )
    self_loops = neighbours.select("source", F.col("source").alias("target")).distinct()
    all_edges = materialize(neighbours.union(self_loops))
    most_frequent_label = first_row("label", greatest=F.col("count"))["label"].alias(
        "label"
    )

    def update_labels(messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy("target", "label")
            .count()
            .groupBy("target")
            .agg(most_frequent_label)
        )

    initial_labels = all_edges.filter("source = target").toDF("target", "label")
    return _run_message_passing(all_edges, initial_labels, update_labels, iterations)


def _run_message_passing(
    edges: DataFrame,
    values: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    iterations: int,
) -> DataFrame:
    """Repeatedly send node values along edges and combine them by target with ``aggregate_fn``."""
    last_checkpoint = values
    with repeated_lookup(edges, ["source"]) as send_messages:
        for iteration in range(1, iterations + 1):
            values = aggregate_fn(
                send_messages(values.withColumnRenamed("target", "source"))
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                values = last_checkpoint = replace_materialized(last_checkpoint, values)
    return values.withColumnRenamed("target", "node")


def _build_transitions_with_hub(edges: DataFrame) -> DataFrame:
    """Compute each edge's transition probability (``share``) and add a virtual hub node.

    The hub links to every node with equal probability and receives a copy of every transition into
    a dangling node. Its score is thus the total dangling mass, so no iteration needs a global sum.
    """
    edges = edges.withColumns(
        {name: F.concat(F.lit(_NODE_PREFIX), name) for name in _ENDPOINT_COLUMNS}
    )
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    probability = (F.col("weight") / F.col("leaving")).alias("share")
    edge_transitions = lookup_join(edges, out_weights, ["source"]).select(
        *_ENDPOINT_COLUMNS, probability
    )

    nodes = materialize(
        edges.select(
            F.posexplode(F.array(*_ENDPOINT_COLUMNS)).alias("is_target", "target")
        )
        .groupBy("target")
        .agg((F.min("is_target") == 1).alias("is_dead_end"))
    )
    from_hub = nodes.select(F.lit(_HUB), "target", F.lit(1 / max(nodes.count(), 1)))
    transitions = materialize_if_needed(edge_transitions.union(from_hub))
    to_hub = (
        lookup_join(transitions, nodes.filter("is_dead_end"), ["target"], "semi")
        .groupBy("source", F.lit(_HUB))
        .sum("share")
    )
    return materialize(transitions.union(to_hub))


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "root")
    joined = lookup_join(links, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the node's minimum neighbour."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(links, _min_neighbours(links), ["node"])
    return joined.select(node.alias("node"), F.col("lowest").alias("root")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether no node has multiple roots and no root has a root of its own."""
    occurrences = links.select("node").union(links.select("root").distinct())
    return occurrences.groupBy("node").count().filter("count > 1").isEmpty()
