"""Tests for the sweep-line nearest-match search against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spinlake.operators.ranges import nearest_within
from tests.builders import make_df
from tests.comparison import collect_row_counts


@pytest.mark.parametrize("mark_count", [0, 40, 600])
def test_nearest_within_matches_brute_force(spark, mark_count):
    rng = random.Random(mark_count)
    # Double precision changes at 128, so nominal gaps of 0.5 across it can be just over or under.
    positions = [round(128 + tenths / 10, 1) for tenths in range(-25, 25)]
    positions += [quarters / 4 for quarters in range(-9, 9)] + [-0.0, 1e17, 1e300]
    candidates = [
        (rng.choice("ab"), rng.choice(positions), rng.choice("pqrstuvwxyz"))
        for _ in range(mark_count)
    ]
    points = [(key, pos) for key in "abc" for pos in positions]

    expected = Counter()
    for key, pos in points:
        distances = sorted(
            (abs(other_pos - pos), id)
            for other_key, other_pos, id in candidates
            if other_key == key
        )
        matched_ids = [id for distance, id in distances if distance < 0.5]
        expected[key, pos, next(iter(matched_ids), None), len(set(matched_ids))] += 1

    columns = {"key": "string", "at": "double"}
    input_dfs = make_df(spark, points, **columns), make_df(
        spark, candidates, **columns, id="string"
    )
    assert collect_row_counts(nearest_within(*input_dfs, ["key"], 0.5)) == expected


def test_nearest_within_avoids_join_explosion_on_dense_input(spark):
    """All points are within tolerance of each other, so a range join would yield 10 billion pairs."""
    points_df = spark.range(100_000).select(
        "id", F.lit(0).alias("key"), (F.col("id") / 1e6).alias("at")
    )
    matches_df = nearest_within(
        points_df.withColumnRenamed("id", "own"), points_df, ["key"], 0.5
    )
    assert (
        matches_df.filter("nearest_id = own AND ids_within = 100000").count() == 100_000
    )
