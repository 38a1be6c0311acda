"""Exact top-k set similarity search that scales to thousands of sets sharing the same few elements.

Three outlier sessions make all their artists qualify as each other's neighbours, but only the top k
per artist are needed. Sets with the same *common* elements form an equivalence class. For a given
set, class members that share no rare element with it differ only in size and name, so only the
first few by size and name need to be considered. Pairs that do share a rare element are few, and
are scored individually.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.operators.graphs import symmetrize_edges
from spinlake.operators.joins import lookup_join, skew_join
from spinlake.operators.overlap import COMMON_ELEMENT_THRESHOLD, find_overlapping_sets
from spinlake.operators.windows import top_per_group
from spinlake.sources.scratch import materialize

_SCORED_PAIR_COLUMNS = ["source", "target", "shared", "jaccard"]


def nearest_sets(
    members: DataFrame,
    limit: int,
    min_shared: int = 1,
    common_above: int = COMMON_ELEMENT_THRESHOLD,
) -> DataFrame:
    """Return the top ``limit`` ``target`` sets per ``source`` set with ``shared >= min_shared``.

    Targets are ranked by descending ``jaccard``, then by name; ``position`` is the 1-based rank.
    ``members`` must have distinct, non-null (``set``, ``element``) rows and is read several times.
    """

    def select_top_pairs(scored_pairs: DataFrame) -> DataFrame:
        qualified = scored_pairs.filter(F.col("shared") >= min_shared)
        return top_per_group(
            qualified, ["source"], [F.desc("jaccard"), "target"], limit
        )

    common_elements = materialize(
        members.groupBy("element").count().filter(F.col("count") > common_above)
    )
    flagged = lookup_join(members, common_elements, ["element"], "left").withColumn(
        "is_common", ~F.isnull("count")
    )
    set_stats = flagged.groupBy("set").agg(
        F.count("*").alias("size"), _common_elements_fingerprint()
    )
    sets = materialize(set_stats.filter(F.col("size") >= min_shared))
    enriched_members = materialize(lookup_join(flagged.drop("count"), sets, ["set"]))
    class_elements = materialize(
        enriched_members.filter("is_common").select("class", "element").distinct()
    )

    pairs = _find_pairs_by_rare_elements(enriched_members.filter("NOT is_common"))
    if class_elements.isEmpty():
        return select_top_pairs(symmetrize_edges(_score_pairs(pairs)))
    rare_pairs = select_top_pairs(
        symmetrize_edges(
            _score_pairs(_add_common_overlap(materialize(pairs), class_elements))
        )
    )
    class_pairs = select_top_pairs(
        _score_pairs(
            _find_pairs_by_class(sets, class_elements, limit, min_shared, common_above)
        )
    )
    # Take the higher score for a pair found both ways: only rare_pairs counts its rare elements.
    max_scores = [F.max(name).alias(name) for name in ("shared", "jaccard")]
    return select_top_pairs(
        rare_pairs.union(class_pairs).groupBy("source", "target").agg(*max_scores)
    )


def _common_elements_fingerprint() -> Column:
    """Aggregate a set's common elements into a 128-bit fingerprint, or null if it has none."""
    hash_halves = (
        F.bit_xor(F.when(F.col("is_common"), F.xxhash64(F.lit(seed), "element")))
        for seed in (0, 1)
    )
    return F.concat(*(F.lpad(F.hex(half), 16, "0") for half in hash_halves)).alias(
        "class"
    )


def _score_pairs(pairs: DataFrame) -> DataFrame:
    union_size = F.col("source_size") + F.col("target_size") - F.col("shared")
    return pairs.withColumn("jaccard", F.col("shared") / union_size).select(
        *_SCORED_PAIR_COLUMNS
    )


def _rename_for_side(side: str, df: DataFrame, *extra_columns: str) -> DataFrame:
    renames = {"set": side, "size": f"{side}_size", "class": f"{side}_class"}
    return df.select(*renames, *extra_columns).withColumnsRenamed(renames)


def _find_pairs_by_rare_elements(rare_members: DataFrame) -> DataFrame:
    joined = _rename_for_side("source", rare_members, "element").join(
        _rename_for_side("target", rare_members, "element"), "element"
    )
    pairs = joined.filter("source < target").drop("element")
    return pairs.groupBy(*pairs.columns).agg(F.count("*").alias("shared"))


def _add_common_overlap(pairs: DataFrame, class_elements: DataFrame) -> DataFrame:
    """Add each pair's class overlap to ``shared``, looking up the smaller set's common elements."""
    classes = F.array("source_class", "target_class")
    ordered = F.when(F.col("source_size") <= F.col("target_size"), classes).otherwise(
        F.reverse(classes)
    )
    keys = ["class", "other"]
    keyed_pairs = pairs.withColumns(dict(zip(keys, (ordered[0], ordered[1]))))
    probe_elements = skew_join(
        materialize(keyed_pairs.select(*keys).dropna().distinct()),
        class_elements,
        ["class"],
    )
    shared_elements = lookup_join(
        probe_elements,
        class_elements.toDF("other", "element"),
        ["other", "element"],
        "semi",
    )
    with_counts = lookup_join(
        keyed_pairs, materialize(shared_elements.groupBy(*keys).count()), keys, "left"
    )
    return with_counts.withColumn("shared", F.col("shared") + F.zeroifnull("count"))


def _find_pairs_by_class(
    sets: DataFrame,
    class_elements: DataFrame,
    limit: int,
    min_shared: int,
    common_above: int,
) -> DataFrame:
    """Pair each set with the top members of classes overlapping its own by ``min_shared`` or more."""
    members = class_elements.toDF("set", "element")
    overlaps = find_overlapping_sets(
        members, min_shared, common_above=common_above
    ).drop("jaccard")
    self_overlaps = (
        class_elements.groupBy("class").count().filter(F.col("count") >= min_shared)
    )
    class_overlaps = (
        symmetrize_edges(overlaps.toDF("source", "target", "shared"))
        .union(self_overlaps.select("class", "class", "count"))
        .toDF("source_class", "class", "shared")
    )

    # Keep limit + 1, since a set may be among the top members of its own class.
    top_members = top_per_group(
        sets.dropna(subset="class"), ["class"], ["size", "set"], limit + 1
    )
    target_struct = F.struct(
        F.col("size").alias("target_size"), F.col("set").alias("target")
    )
    targets_by_class = top_members.groupBy("class").agg(
        F.collect_list(target_struct).alias("leaders")
    )
    group_keys = ["source_class", "shared"]
    candidates = lookup_join(class_overlaps, targets_by_class, ["class"]).select(
        *group_keys, F.inline("leaders")
    )
    # At equal overlap, the smaller target scores higher for every member of the source class.
    top_candidates = materialize(
        top_per_group(candidates, group_keys, ["target_size", "target"], limit + 1)
    )
    return skew_join(
        _rename_for_side("source", sets), top_candidates, ["source_class"]
    ).filter("source != target")
