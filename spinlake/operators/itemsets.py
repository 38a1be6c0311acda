"""Frequent itemset mining by pattern growth, adding one item per iteration.

MLlib's FP-growth collects all frequent items in one process and needs each basket as one array.
With an absolute support threshold the item list grows with the data, and one oversized basket can
exceed array limits. Here an itemset starts from its rarest item, its *anchor*, and is extended with
further items in sorted order.

A small basket generates its own extensions from a short array of its remaining candidate items. A
large basket is never collected into an array and generates no extensions: it is only checked for
the candidate itemsets, which are built from subsets already known to be frequent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.operators.joins import lookup_join, skew_join
from spinlake.operators.overlap import find_overlapping_sets
from spinlake.sources.scratch import materialize, release, replace_materialized

# In baskets with at most this many items, pairs are enumerated with a self-join.
LARGE_BASKET_THRESHOLD = 48

_EXTENSION_KEYS = ["items", "item"]


def frequent_itemsets(
    basket_items: DataFrame, min_support: int, large_above: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return every sorted set of two or more ``items`` with ``support`` >= ``min_support`` baskets.

    ``basket_items`` must have distinct, non-null (``basket``, ``item``) rows and is read repeatedly.
    """
    memberships = basket_items.select(
        F.col("item").alias("set"), F.col("basket").alias("element")
    )
    pairs = materialize(
        find_overlapping_sets(
            memberships, min_shared=min_support, common_above=large_above
        )
        .select("set_a", "set_b", "shared")
        .toDF("anchor", "item", "support")
    )
    paired_items = pairs.select(
        F.explode(F.array("anchor", "item")).alias("item")
    ).distinct()
    filtered_items = materialize(
        lookup_join(basket_items, paired_items, ["item"], "semi")
    )
    large_baskets = materialize(
        filtered_items.groupBy("basket").count().filter(F.col("count") > large_above)
    )
    large_basket_items = (
        None
        if large_baskets.isEmpty()
        else materialize(lookup_join(filtered_items, large_baskets, ["basket"], "semi"))
    )

    all_frequent = frequent = pairs.select(
        F.array("anchor").alias("items"), "item", "support"
    )
    projections = materialize(
        _extend_itemsets(
            _project_baskets(
                lookup_join(filtered_items, large_baskets, ["basket"], "anti"), pairs
            )
        )
    )
    while True:
        partial_counts = projections.select(
            "items", F.explode("rest").alias("item"), "baskets"
        )
        if large_basket_items is not None:
            partial_counts = partial_counts.union(
                _find_supporting_baskets(
                    _generate_candidates(frequent, pairs), large_basket_items
                )
            )
        support_counts = partial_counts.groupBy(*_EXTENSION_KEYS).agg(
            F.sum("baskets").alias("support")
        )
        frequent = materialize(support_counts.filter(F.col("support") >= min_support))
        if frequent.isEmpty():
            break
        all_frequent = all_frequent.unionByName(frequent)
        projections = replace_materialized(
            projections,
            _extend_itemsets(_prune_infrequent_extensions(projections, frequent)),
        )
    release(projections)
    return all_frequent.select(
        F.sort_array(F.array_append("items", F.col("item"))).alias("items"), "support"
    )


def _project_baskets(basket_items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Project each small basket on each of its items.

    ``rest`` holds the basket's more common items that form a frequent pair with that anchor.
    """
    cooccurrences = basket_items.withColumnRenamed("item", "anchor").join(
        basket_items, "basket"
    )
    return (
        lookup_join(cooccurrences, pairs, ["anchor", "item"], "semi")
        .groupBy("anchor", "basket")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .select(F.array("anchor").alias("items"), "rest", F.lit(1).alias("baskets"))
    )


def _prune_infrequent_extensions(
    projections: DataFrame, frequent: DataFrame
) -> DataFrame:
    """Filter each ``rest`` array to the items that are frequent extensions of its itemset."""
    extensions = projections.select(
        "items", "rest", "baskets", F.explode("rest").alias("item")
    )
    return (
        lookup_join(extensions, frequent, _EXTENSION_KEYS, "semi")
        .groupBy("items", "baskets", F.col("rest").alias("tried"))
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
    )


def _extend_itemsets(projections: DataFrame) -> DataFrame:
    """Extend each itemset with each item in its ``rest``, then merge identical projections."""
    extended_items = F.array_append("items", F.col("item"))
    remaining_items = F.slice("rest", F.col("index") + 2, F.size("rest"))
    return (
        projections.select("*", F.posexplode("rest").alias("index", "item"))
        .select(extended_items.alias("items"), remaining_items.alias("rest"), "baskets")
        .filter(F.size("rest") > 0)
        .groupBy("items", "rest")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _generate_candidates(frequent: DataFrame, pairs: DataFrame) -> DataFrame:
    """Merge two frequent extensions of an itemset when their added items form a frequent pair.

    Joining to ``pairs`` on the rarer item avoids enumerating all pairs of extensions.
    """
    joined = skew_join(
        frequent.select("items", F.col("item").alias("anchor")), pairs, ["anchor"]
    )
    candidates = lookup_join(joined, frequent, _EXTENSION_KEYS, "semi")
    extended_items = F.array_append("items", F.least("anchor", "item")).alias("items")
    return materialize(
        candidates.select(extended_items, F.greatest("anchor", "item").alias("item"))
    )


def _find_supporting_baskets(
    candidates: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate and basket containing it, checking only its anchor's baskets."""
    with_anchor = candidates.withColumn("anchor", F.col("items")[0])
    candidate_baskets = skew_join(
        with_anchor, basket_items.withColumnRenamed("item", "anchor"), ["anchor"]
    )
    non_anchor_items = F.array_append(
        F.slice("items", 2, F.size("items")), F.col("item")
    )
    required_items = candidate_baskets.withColumn("other", F.explode(non_anchor_items))
    matched_items = lookup_join(
        required_items,
        basket_items.withColumnRenamed("item", "other"),
        ["other", "basket"],
        "semi",
    )
    full_matches = (
        matched_items.groupBy(*_EXTENSION_KEYS, "basket")
        .count()
        .filter(F.col("count") == F.size("items"))
    )
    return full_matches.select(*_EXTENSION_KEYS, F.lit(1).alias("baskets"))
