"""Tests that compare graph algorithms with single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from spinlake.operators.graphs import connected_components, pagerank, propagate_labels
from tests.builders import make_df

EDGE_COLUMNS = {"source": "string", "target": "string"}


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [f"c{n:03}" for n in random.Random(0).sample(range(150), 150)]
    star = [("s99", f"s{n:02}") for n in range(60)]
    edges = [
        *pairwise(chain),
        *star,
        *star[:3],
        ("alone", "alone"),
        ("y", "x"),
        ("x", "y"),
    ]
    roots = dict(connected_components(make_df(spark, edges, **EDGE_COLUMNS)).collect())
    components = [chain, ["s99", *(leaf for _, leaf in star)], ["x", "y"]]
    assert roots == {
        node: min(nodes) for nodes in components for node in nodes if node != min(nodes)
    }


def test_pagerank_matches_power_iteration(large_spark, dense_samples):
    rng = random.Random(0)
    nodes = ["hub", ":hub", "", *(f"n{n}" for n in range(27))]
    # The last ten nodes are dangling (no outgoing edges), and the first has a third of the edges.
    pairs = {(rng.randrange(20), rng.randrange(30)) for _ in range(60)}
    weights = {
        pair: rng.randint(1, 5) for pair in pairs | {(0, n) for n in range(1, 30)}
    }

    transition_matrix = np.zeros((30, 30))
    for pair, weight in weights.items():
        transition_matrix[pair] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.full(30, 1 / 30)
    for _ in range(6):
        scores = 0.15 / 30 + 0.85 * scores @ transition_matrix

    edges = [
        (nodes[source], nodes[target], weight)
        for (source, target), weight in weights.items()
    ]
    ranks_df = pagerank(
        make_df(large_spark, edges, **EDGE_COLUMNS, weight="bigint"), iterations=6
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        dict(zip(nodes, scores)), rel=1e-12
    )


def test_label_propagation_is_synchronous_and_breaks_ties_by_smallest_label(spark):
    rng = random.Random(0)
    edges = list(
        {tuple(sorted(rng.sample("abcdefghijklmnopqrstuvwxyz", 2))) for _ in range(35)}
    )
    neighborhoods = defaultdict(set)
    for edge in edges:
        for endpoint in edge:
            neighborhoods[endpoint].update(edge)
    labels = {node: node for node in neighborhoods}
    for _ in range(3):
        label_counts = {
            node: Counter(labels[neighbor] for neighbor in neighborhoods[node])
            for node in neighborhoods
        }
        labels = {
            node: max(sorted(counts), key=counts.get)
            for node, counts in label_counts.items()
        }
    assert (
        dict(propagate_labels(make_df(spark, edges, **EDGE_COLUMNS), 3).collect())
        == labels
    )
