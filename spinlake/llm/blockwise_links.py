"""Find similarity edges within groups of any size by comparing blocks of bounded size.

Members are first compared within each block. A few *pivots* are replicated to every block, which
connects a large group of near-duplicates in linear time. *Unmatched* members, those left outside
their group's largest component, are then compared with all of its blocks, so no match is missed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.llm.bottom_k import SimilarityConfig, merge_similar_sets
from spinlake.operators.joins import lookup_join
from spinlake.operators.spreading import explode_range
from spinlake.sources.scratch import materialize
from spinlake.sources.shipping import ship_library

BLOCK_MEMBERS = 128
SHINGLES_PER_BLOCK = 1 << 20
RANDOM_PIVOTS = 6


def compute_group_sizes(members: DataFrame) -> DataFrame:
    """Return the member count (``total``) and block count (``blocks``) for each ``anchor``."""
    total_weight = F.sum(F.greatest("size", F.lit(SHINGLES_PER_BLOCK // BLOCK_MEMBERS)))
    num_blocks = F.least(F.ceil(total_weight / SHINGLES_PER_BLOCK), F.count("*"))
    return members.groupBy("anchor").agg(
        F.count("*").alias("total"), num_blocks.alias("blocks")
    )


def build_similarity_edges(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``source``/``target`` key edges giving the same components as all pairs per group.

    ``members`` has an ``anchor``, ``key`` and ``size``; rows flagged ``typical`` are always pivots.
    ``sets`` has the ``shingles`` of each key.
    """
    assignments = lookup_join(members, compute_group_sizes(members), ["anchor"]).select(
        *("anchor", "key", "size", "blocks"),
        _hash_bucket("blocks").alias("home"),
        (F.col("typical") | (_hash_bucket("total") < RANDOM_PIVOTS)).alias("pivot"),
        F.lit(True).alias("probe"),
        F.col("key").alias("root"),
    )
    first_block = F.expr("if(pivot, 0, home)")
    last_block = F.expr("if(pivot, blocks - 1, home)")
    blocks = explode_range(assignments, first_block, last_block, "block")
    intra_block = materialize(
        _compare_within_cells(blocks, ["anchor", "block"], sets, similarity)
    )

    edges = intra_block.select("key", "root")
    multi_block_members = intra_block.filter("blocks > 1 AND block = home")
    if not multi_block_members.isEmpty():
        cells = _pair_unmatched_with_blocks(multi_block_members)
        cross_block = _compare_within_cells(
            cells, ["anchor", "strays", "block"], sets, similarity
        )
        edges = edges.union(cross_block.select("key", "root"))
    return edges.toDF("source", "target")


def _pair_unmatched_with_blocks(members: DataFrame) -> DataFrame:
    """Pair each block of unmatched probes (``strays``) with each ``block`` of its group."""
    component_sizes = members.groupBy("anchor", "root").count()
    largest_components = component_sizes.groupBy("anchor").agg(
        F.max(F.struct("count", "root"))["root"].alias("bulk")
    )
    is_unmatched = F.col("root") != F.col("bulk")
    flagged = lookup_join(members, largest_components, ["anchor"]).withColumn(
        "stray", is_unmatched
    )
    unmatched_sizes = compute_group_sizes(flagged.filter("stray")).selectExpr(
        "anchor", "blocks AS stray_blocks"
    )

    # Every member stays in its home block; unmatched members also probe every block.
    is_probe = F.col("probe")
    probe_flags = F.array_distinct(F.array(F.lit(False), "stray"))
    exploded = lookup_join(flagged, unmatched_sizes, ["anchor"]).withColumn(
        "probe", F.explode(probe_flags)
    )
    num_cells = F.when(is_probe, F.col("blocks")).otherwise(F.col("stray_blocks"))
    return explode_range(exploded, F.lit(0), num_cells - 1, "cell").select(
        *("anchor", "key", "size", "pivot", "probe", "root"),
        F.when(is_probe, _hash_bucket("stray_blocks"))
        .otherwise(F.col("cell"))
        .alias("strays"),
        F.when(is_probe, F.col("cell")).otherwise(F.col("home")).alias("block"),
    )


def _hash_bucket(count: str) -> Column:
    """Return a member's deterministic hash bucket. ``count`` names the bucket count column."""
    return F.pmod(F.xxhash64("anchor", "key", F.lit(count)), F.col(count))


def _compare_within_cells(
    members: DataFrame,
    cell: Sequence[str],
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compare each cell's probes with all its members and assign one ``root`` per component.

    A pivot's root takes precedence, so that roots are consistent across the blocks of a group.
    """
    ship_library(members.sparkSession)
    columns = members.columns

    def compare_block(block: pa.Table) -> pa.Table:
        rows = block.select(["probe", "pivot", "root"]).to_pylist()
        roots = [tuple(row["root"].values()) for row in rows]
        order = sorted(
            range(len(rows)),
            key=lambda i: (not rows[i]["probe"], not rows[i]["pivot"], roots[i]),
        )
        block, label_by_root = block.take(order), {}
        labels = merge_similar_sets(
            [np.frombuffer(value.as_buffer(), np.int64) for value in block["shingles"]],
            block["least_overlap"].to_numpy(),
            np.array(
                [label_by_root.setdefault(roots[i], pos) for pos, i in enumerate(order)]
            ),
            sum(row["probe"] for row in rows),
            similarity,
        )
        merged_roots = block["root"].take(labels)
        return block.select(columns).set_column(
            columns.index("root"), "root", merged_roots
        )

    return (
        lookup_join(members, sets, ["key"])
        .withColumn("least_overlap", similarity.least_overlap(F.col("size")))
        .groupBy(*cell)
        .applyInArrow(compare_block, members.schema.toNullable())
    )
