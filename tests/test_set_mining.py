"""Tests for pruned set-similarity search and frequent itemset mining against brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from spinlake.operators.itemsets import frequent_itemsets
from spinlake.operators.neighbours import nearest_sets
from spinlake.operators.overlap import find_overlapping_sets
from spinlake.sources.scratch import materialize
from tests.builders import make_df
from tests.comparison import measured, collect_row_counts


def make_skewed_sets(num_sets: int, largest: int) -> dict[int, set[int]]:
    """Generate random sets over 40 elements, heavily skewed towards the first few elements."""
    rng = random.Random(0)
    weights = [1 / rank for rank in range(1, 41)]
    return {
        set_id: set(rng.choices(range(40), weights, k=rng.randint(1, largest)))
        for set_id in range(num_sets)
    }


def to_membership_rows(sets: dict[int, set[int]]) -> list[tuple]:
    return [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]


@pytest.mark.parametrize(
    "min_shared, min_jaccard, min_size, common_above",
    [(1, 0.0, 1, 2), (3, 0.0, 1, 2), (3, 0.1, 1, 20), (1, 0.4, 5, 1), (1, 1.0, 1, 2)],
)
def test_pruning_preserves_all_qualifying_pairs(
    spark, min_shared, min_jaccard, min_size, common_above
):
    sets = make_skewed_sets(120, largest=25) | {120: {0, 1, 2}, 121: {0, 1, 2}}
    expected = Counter()
    for a, b in combinations(
        (set_id for set_id in sets if len(sets[set_id]) >= min_size), 2
    ):
        shared_count = len(sets[a] & sets[b])
        jaccard = shared_count / len(sets[a] | sets[b])
        if shared_count >= min_shared and jaccard >= min_jaccard:
            expected[a, b, shared_count, jaccard] += 1

    members_df = make_df(
        spark, to_membership_rows(sets), set="bigint", element="bigint"
    )
    pairs_df = find_overlapping_sets(
        members_df, min_shared, min_jaccard, min_size, common_above
    )
    actual = collect_row_counts(
        pairs_df, "least(set_a, set_b)", "greatest(set_a, set_b)", "shared", "jaccard"
    )
    assert expected and actual == expected


def test_element_shared_by_all_sets_does_not_cause_join_explosion(spark):
    """A self-join on the element shared by all sets would produce five billion pairs."""
    elements = F.array(F.lit(-1), F.floor(F.col("id") / 2))
    members_df = (
        spark.range(100_000).select("id", F.explode(elements)).toDF("set", "element")
    )
    assert (
        find_overlapping_sets(materialize(members_df), min_shared=2).count() == 50_000
    )


@pytest.mark.parametrize("large_above", [4, 48])
def test_finds_frequent_itemsets_of_every_size(spark, large_above):
    baskets = make_skewed_sets(150, largest=9) | {
        150 + n: {0, 1, 30, 31, 32} for n in range(4)
    }
    support_counts = Counter(
        items
        for basket in baskets.values()
        for size in range(2, len(basket) + 1)
        for items in combinations(sorted(basket), size)
    )
    basket_items_df = make_df(
        spark, to_membership_rows(baskets), basket="bigint", item="bigint"
    )
    actual = frequent_itemsets(
        basket_items_df, min_support=4, large_above=large_above
    ).collect()
    assert sorted((tuple(items), support) for items, support in actual) == sorted(
        (items, support) for items, support in support_counts.items() if support >= 4
    )


@pytest.mark.parametrize(
    "min_shared, common_above", [(1, 12), (3, 25), (2, 1), (2, 1000)]
)
def test_nearest_sets_match_brute_force_top_k(spark, min_shared, common_above):
    sets = make_skewed_sets(160, largest=14)
    expected = Counter()
    for set_id, elements in sets.items():
        scores = [
            (-len(elements & s) / len(elements | s), other_id, len(elements & s))
            for other_id, s in sets.items()
        ]
        top_k = sorted(
            score for score in scores if score[1] != set_id and score[2] >= min_shared
        )[:3]
        expected.update(
            (set_id, other_id, n, -neg_jaccard, rank)
            for rank, (neg_jaccard, other_id, n) in enumerate(top_k, 1)
        )
    members_df = make_df(
        spark, to_membership_rows(sets), set="bigint", element="bigint"
    )
    assert (
        collect_row_counts(nearest_sets(members_df, 3, min_shared, common_above))
        == expected
    )


@pytest.mark.parametrize("artists", [2000, 4000])
def test_nearest_sets_scales_linearly_with_artists_in_oversized_sessions(
    spark, artists
):
    members_df = (
        spark.range(artists)
        .select("id", F.explode(F.lit([1, 2, 3])))
        .toDF("set", "element")
    )
    with measured(spark) as metrics:
        assert (
            nearest_sets(materialize(members_df), 10, min_shared=3).count()
            == 10 * artists
        )
    assert (
        metrics["rows_written"] < 10 * artists
        and metrics["rows_shuffled"] < 60 * artists
    )


def test_single_oversized_basket_generates_no_candidate_triples(spark):
    """Item 0 forms frequent pairs with 400 higher-support items that co-occur only once."""
    paired_items = range(1, 401)
    rows = [
        (0, 0),
        *((0, p) for p in paired_items),
        *((p, item) for p in paired_items for item in (0, p)),
    ]
    singletons_df = spark.range(1000, 1000 + 400 * 400).select(
        "id", 1 + F.col("id") % 400
    )
    basket_items_df = materialize(
        make_df(spark, rows, basket="bigint", item="bigint").union(singletons_df)
    )
    with measured(spark) as pair_metrics:
        find_overlapping_sets(
            basket_items_df.toDF("element", "set"), min_shared=2
        ).count()
    with measured(spark) as itemset_metrics:
        assert frequent_itemsets(basket_items_df, min_support=2).count() == 400
    assert (
        itemset_metrics["rows_written"]
        < pair_metrics["rows_written"] + basket_items_df.count() + 2000
    )
