"""Exact set similarity join that avoids a full self-join on the element.

A self-join would pair all listeners of a popular artist, or all artists of an outlier session. But
if two sets must share k elements, each can exclude its k - 1 most common ones (its suffix) and the
two still match on another (prefix filtering: Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", WWW 2008). Candidate pairs are therefore generated from rare elements, and the
suffix elements are looked up afterwards, only for pairs that could still reach the threshold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlake.operators.joins import lookup_join, skew_join
from spinlake.operators.spreading import materialize_if_needed
from spinlake.sources.scratch import materialize

# Elements that occur in at most this many sets are cheaper to join on than to look up afterwards.
COMMON_ELEMENT_THRESHOLD = 48

_NO_CUTOFF = 2**63 - 1


def find_overlapping_sets(
    members: DataFrame,
    min_shared: int = 1,
    min_jaccard: float = 0.0,
    min_size: int = 1,
    common_above: int = COMMON_ELEMENT_THRESHOLD,
) -> DataFrame:
    """Return all pairs of sets that meet both thresholds, with exact ``shared`` and ``jaccard``.

    ``members`` must have distinct, non-null (``set``, ``element``) rows and is read several times.
    Each pair appears once, with ``set_a`` the smaller set and ``set_b`` the larger.
    """
    sizes = members.groupBy("set").agg(F.count("*").alias("size"))
    sizes = sizes.filter(F.col("size") >= max(min_size, min_shared))
    frequencies = members.groupBy("element").agg(F.count("*").alias("frequency"))
    is_common = F.col("frequency") > common_above
    # Only common elements can be in a suffix, so all others can be treated as equally rare.
    common_elements = materialize(frequencies.filter(is_common))
    with_frequency = lookup_join(members, common_elements, ["element"], "left").fillna(
        {"frequency": 0}
    )

    def get_min_overlap(fraction: float) -> Column:
        return F.greatest(
            F.ceil(F.col("size") * fraction * (1 - 1e-12)), F.lit(min_shared)
        )

    # The smaller set of a pair must share a greater fraction of its elements than the larger.
    min_overlaps = {
        "a": get_min_overlap(2 * min_jaccard / (1 + min_jaccard)),
        "b": get_min_overlap(min_jaccard),
    }
    sets = materialize_if_needed(
        _with_cutoffs(sizes, with_frequency.filter(is_common), min_overlaps)
    )
    indexed = materialize(lookup_join(with_frequency, sets, ["set"]))

    def meets_thresholds(shared: Column) -> Column:
        return (shared >= min_shared) & (_jaccard(shared) >= min_jaccard)

    max_overlap = F.least(F.col("shared") + F.col("held"), "size_a")
    candidates = materialize(
        _pairs_below_cutoffs(indexed, min_jaccard).filter(meets_thresholds(max_overlap))
    )
    pair_columns = ["set_a", "set_b", "size_a", "size_b"]
    suffix_matches = _find_shared_suffix_elements(candidates, indexed.filter(is_common))
    return (
        candidates.select(*pair_columns, "shared")
        .unionByName(suffix_matches.select(*pair_columns, F.lit(1).alias("shared")))
        .groupBy(*pair_columns)
        .agg(F.sum("shared").alias("shared"))
        .filter(meets_thresholds(F.col("shared")))
        .select("set_a", "set_b", "shared", _jaccard(F.col("shared")).alias("jaccard"))
    )


def _jaccard(shared: Column) -> Column:
    return shared / (F.col("size_a") + F.col("size_b") - shared)


def _with_cutoffs(
    sizes: DataFrame, common_members: DataFrame, min_overlaps: dict[str, Column]
) -> DataFrame:
    """Add each set's suffix length (``held``) and lowest suffix frequency (``cutoff``) per side.

    The window runs over a set's distinct frequencies, fewer than sqrt(2N) for N input rows.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("set").orderBy(F.desc("frequency"))
    )
    frequency_counts = (
        common_members.groupBy("set", "frequency")
        .count()
        .withColumn("held", cumulative_count)
    )
    aggregations = []
    for side, min_overlap in min_overlaps.items():
        in_suffix = F.col("held") < min_overlap
        cutoff = F.min(F.when(in_suffix, F.col("frequency")).otherwise(_NO_CUTOFF))
        suffix_length = F.max(F.when(in_suffix, F.col("held")).otherwise(0))
        aggregations += [
            cutoff.alias(f"cutoff_{side}"),
            suffix_length.alias(f"held_{side}"),
        ]
    return (
        sizes.join(frequency_counts, "set", "left")
        .groupBy("set", "size")
        .agg(*aggregations)
    )


def _pairs_below_cutoffs(indexed: DataFrame, min_jaccard: float) -> DataFrame:
    """Return candidate pairs with the number of elements they share below both cutoffs.

    Any other shared element is in the suffix of the set with the lower cutoff, the ``holder``.
    """
    prefix_a, prefix_b = (
        indexed.filter(F.col("frequency") < F.col(f"cutoff_{side}"))
        .withColumnsRenamed({"set": f"set_{side}", "size": f"size_{side}"})
        .select(
            "element", *(f"{name}_{side}" for name in ("set", "size", "cutoff", "held"))
        )
        for side in "ab"
    )
    prefix_matches = (
        skew_join(prefix_a, prefix_b, ["element"])
        .filter(F.struct("size_a", "set_a") < F.struct("size_b", "set_b"))
        .filter(F.col("size_a") / F.col("size_b") >= min_jaccard)
        .drop("element")
    )

    def select_by_cutoff(name: str, sides: str = "ab") -> Column:
        first, second = (F.col(f"{name}_{side}") for side in sides)
        return F.when(F.col("cutoff_a") <= F.col("cutoff_b"), first).otherwise(second)

    return prefix_matches.groupBy(*prefix_matches.columns).agg(
        F.count("*").alias("shared"),
        select_by_cutoff("set").alias("holder"),
        select_by_cutoff("set", "ba").alias("other"),
        select_by_cutoff("cutoff").alias("cutoff"),
        select_by_cutoff("held").alias("held"),
    )


def _find_shared_suffix_elements(
    candidates: DataFrame, common_members: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and suffix element present in both sets."""
    suffix_members = common_members.filter(
        F.col("frequency") >= F.least("cutoff_a", "cutoff_b")
    )
    holder_elements = suffix_members.select(
        F.col("set").alias("holder"), "element", "frequency"
    )
    other_elements = common_members.select(F.col("set").alias("other"), "element")
    probe_elements = skew_join(
        candidates.filter(F.col("held") > 0), holder_elements, ["holder"]
    )
    return lookup_join(
        probe_elements.filter("frequency >= cutoff"),
        other_elements,
        ["other", "element"],
        "semi",
    )
