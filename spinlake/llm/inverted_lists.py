"""Generate candidate groups of similar shingle sets from an inverted index of their values.

Each set, a ``node``, is assigned to ``anchor`` nodes such that any two matching sets share an
anchor. In a large corpus most nodes on a posting list have only a phrase in common, so each list is
filtered by sketch bitmaps and only similar nodes are grouped together. A very long list is never
expanded into pairs: all its nodes are assigned to the lowest node, which also merges the many lists
that a group of near-duplicates has in common.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlake.llm.bottom_k import SimilarityConfig
from spinlake.operators.joins import lookup_join
from spinlake.operators.unions import union_by_name
from spinlake.sources.scratch import materialize, release
from spinlake.sources.shipping import Batches, map_batches

MAX_SHORT_LIST_SIZE = 8
MAX_SCREENED_LIST_SIZE = 1024

# Postings are larger than their source texts, so large inputs are shuffled in sequential passes.
NODES_PER_LOT = 150_000
MAX_PASSES = 4

_ENTRIES_AT_ONCE = 1 << 16

PassFilter = Callable[[str], Column]


def assign_candidate_groups(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct ``anchor`` and ``node`` assignments from materialized sketches.

    Each input row has a ``node``, its ``size``, its ``sketch`` and the sketch bitmap (``outline``).
    """
    num_passes = min(1 + sketches.count() // NODES_PER_LOT, MAX_PASSES)

    def is_in_pass(pass_index: int, column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(num_passes)) == pass_index

    def run_in_passes(step: Callable[[PassFilter], DataFrame]) -> list[DataFrame]:
        return [materialize(step(partial(is_in_pass, i))) for i in range(num_passes)]

    shared = run_in_passes(partial(_find_shared_postings, sketches))
    postings = union_by_name(
        run_in_passes(
            partial(_apply_prefix_filter, union_by_name(shared), sketches, similarity)
        )
    )
    release(*shared)

    frequent_postings = postings.filter(F.col("count") > MAX_SCREENED_LIST_SIZE).select(
        "value", "node"
    )
    list_stats = frequent_postings.groupBy("value").agg(
        F.count("*").alias("length"), F.min("node").alias("anchor")
    )
    long_lists = materialize(
        list_stats.filter(F.col("length") > MAX_SCREENED_LIST_SIZE)
    )

    def group_remaining_lists(lot: PassFilter) -> DataFrame:
        return _group_by_bitmap_filter(
            lookup_join(postings.filter(lot("value")), long_lists, ["value"], "anti"),
            similarity,
        )

    long_list_groups = lookup_join(frequent_postings, long_lists, ["value"]).select(
        "anchor", "node"
    )
    return union_by_name(
        [long_list_groups, *run_in_passes(group_remaining_lists)]
    ).distinct()


def split_oversized_groups(
    groups: DataFrame, postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Regroup the nodes of oversized groups, given a posting for every shingle ``value`` they have.

    Pages built from one template share an anchor even when their distinct content puts them below
    the threshold, by a margin too narrow for sketches. Shingles on short posting lists are *rare*
    (counted in ``own``). Two nodes that share enough rare shingles are grouped as a pair. Any other
    two differ in all of them, so a node stays in its group only if it could match the ``typical``
    member, the one with the fewest.
    """
    short_lists = (
        postings.groupBy("value").count().filter(F.col("count") <= MAX_SHORT_LIST_SIZE)
    )
    rare_postings = materialize(lookup_join(postings, short_lists, ["value"]))
    rare_counts = rare_postings.groupBy("node").agg(F.count("*").alias("own"))
    size = F.col("size")
    num_rare = F.col("own")
    percent = similarity.percent

    # A matching pair differs in at most this fraction of its combined size.
    max_difference = F.ceil(size * (100 - percent) / (100 + percent))
    shared_postings = lookup_join(
        rare_postings.filter("count > 1"), rare_counts, ["node"]
    ).withColumn("sure", num_rare - max_difference)
    pair_groups = _group_candidate_pairs(shared_postings, similarity).withColumn(
        "typical", F.lit(False)
    )

    members = lookup_join(groups, rare_counts, ["node"], "left").fillna({"own": 0})
    representatives = members.groupBy("anchor").agg(
        F.min(F.struct("own", "node")).alias("best")
    )
    retained = (
        lookup_join(members, representatives, ["anchor"])
        .filter(100 * (size - num_rare) >= percent * (size + F.col("best.own")))
        .select(
            "anchor", "node", (F.col("node") == F.col("best.node")).alias("typical")
        )
    )
    return (
        retained.union(pair_groups)
        .groupBy("anchor", "node")
        .agg(F.max("typical").alias("typical"))
    )


def _find_shared_postings(sketches: DataFrame, lot: PassFilter) -> DataFrame:
    """Return the postings of values shared by multiple nodes, with the list length as ``count``."""
    postings = sketches.select("node", F.explode("sketch").alias("value")).filter(
        lot("value")
    )
    return lookup_join(
        postings, postings.groupBy("value").count().filter("count > 1"), ["value"]
    )


def _apply_prefix_filter(
    shared: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    lot: PassFilter,
) -> DataFrame:
    """Drop the postings of each node's most frequent values, and add its ``size`` and ``outline``.

    If a matching pair shares n values, both sketches have at least n - 1 values more frequent than
    the rarest of them. That many can be dropped from each, and the pair still shares a list.
    """
    nodes = sketches.filter(lot("node")).select("node", "size", "outline")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "value")
    return (
        shared.filter(lot("node"))
        .withColumn("place", F.row_number().over(frequency_window))
        .join(nodes, "node")
        .filter(F.col("place") >= similarity.least_overlap(F.col("size")))
        .drop("place")
    )


def _group_by_bitmap_filter(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Group each posting list into components of candidate pairs, anchored at their lowest node."""

    def group_batches(batches: Batches) -> Batches:
        for batch in _align_batches_to_lists(batches):
            nodes = batch["node"].to_numpy()
            labels = _label_candidate_components(batch, similarity)
            in_group = np.bincount(labels)[labels] > 1
            yield pa.record_batch(
                {"anchor": nodes[labels[in_group]], "node": nodes[in_group]}
            )

    min_overlap = similarity.least_overlap(F.col("size")).alias("needed")
    sorted_postings = postings.repartition("value").sortWithinPartitions(
        "value", "node"
    )
    filter_input = sorted_postings.select(
        "value", "node", "size", "outline", min_overlap
    )
    return map_batches(filter_input, group_batches, "anchor long, node long")


def _align_batches_to_lists(batches: Batches) -> Batches:
    """Rebatch input sorted by ``value`` so that no posting list is split across batches."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _ENTRIES_AT_ONCE:
            postings = pa.concat_batches(buffered)
            values = postings["value"].to_numpy()
            if last_list_start := int(np.searchsorted(values, values[-1])):
                yield postings.slice(0, last_list_start)
            buffered = [postings.slice(last_list_start)]
    if any(map(len, buffered)):
        yield pa.concat_batches(buffered)


def _label_candidate_components(
    postings: pa.RecordBatch, similarity: SimilarityConfig
) -> np.ndarray:
    """Label each posting with the lowest index in its list reachable by bitmap-filtered pairs."""
    values, sizes, min_overlaps = (
        postings[name].to_numpy() for name in ("value", "size", "needed")
    )
    bitmaps = np.frombuffer(
        b"".join(postings["outline"].to_pylist()), np.uint64
    ).reshape(len(postings), -1)
    sketch_sizes = np.minimum(sizes, similarity.sketch_size)
    list_ends = np.searchsorted(values, values, "right")
    labels = np.arange(len(postings))
    indices = np.arange(len(postings))
    offset = 1
    while len(indices := indices[indices + offset < list_ends[indices]]):
        left = indices[similarity.sizes_fit(sizes[indices], sizes[indices + offset])]
        left = left[labels[left] != labels[left + offset]]
        right = left + offset
        max_difference = (
            sketch_sizes[left]
            + sketch_sizes[right]
            - 2 * np.maximum(min_overlaps[left], min_overlaps[right])
        )
        is_candidate = (
            np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(axis=1, dtype=np.int64)
            <= max_difference
        )
        labels = _union_labels(labels, left[is_candidate], right[is_candidate])
        offset += 1
    return labels


def _union_labels(labels: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the components of the given index pairs, labelling each with its lowest index."""
    while (unmerged := labels[one] != labels[other]).any():
        low, high = np.sort([labels[one[unmerged]], labels[other[unmerged]]], axis=0)
        labels[high] = low
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
    return labels


def _group_candidate_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Group size-compatible pairs under their lower node if they share enough posting lists.

    The required overlap is the smaller of the two nodes' ``sure`` values.
    """

    def pair_with_following(member: Column, index: Column) -> Column:
        following = F.slice("members", index + 2, MAX_SHORT_LIST_SIZE)
        size_compatible = F.filter(
            following, lambda other: similarity.sizes_fit(member["size"], other["size"])
        )
        return F.transform(
            size_compatible,
            lambda other: F.struct(
                member["node"].alias("low"),
                other["node"].alias("high"),
                F.least(member["sure"], other["sure"]).alias("sure"),
            ),
        )

    sorted_members = F.sort_array(
        F.collect_list(F.struct("node", "size", "sure"))
    ).alias("members")
    posting_lists = postings.groupBy("value").agg(sorted_members)
    cooccurrences = posting_lists.select(
        F.inline(F.flatten(F.transform("members", pair_with_following)))
    )
    pairs = cooccurrences.groupBy("low", "high", "sure").count().filter("count >= sure")
    return pairs.select("low", F.explode(F.array("low", "high"))).toDF("anchor", "node")
