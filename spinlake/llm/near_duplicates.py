"""Cluster near-duplicate documents with bottom-k MinHash, without enumerating a cluster's pairs.

1. Sketch every document and collapse identical shingle sets into one *equivalence class*.
2. Build an inverted index from sketch values to classes. Similar classes share most of their sketch
   values, so each class is kept only in its shortest posting lists, which are guaranteed to include
   a shared one. Common phrases therefore generate no candidates. Classes in the same posting list
   with similar sketches form candidate groups.
3. Build full shingle sets for the candidates only. Compare each group in blocks of bounded size,
   prefiltering on the union sketch and verifying with exact Jaccard similarity.
4. Compute connected components over the resulting edges.

Words are delimited by ASCII whitespace, and only A to Z are lowercased.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.llm.blockwise_links import compute_group_sizes, build_similarity_edges
from spinlake.llm.bottom_k import (
    SimilarityConfig,
    build_sketch_bitmaps,
    build_shingle_sets,
)
from spinlake.llm.inverted_lists import assign_candidate_groups, split_oversized_groups
from spinlake.llm.support import documents
from spinlake.llm.support.arrays import to_binary_array, lengths_to_offsets, text_chunks
from spinlake.llm.support.bloom import BloomFilter
from spinlake.operators.graphs import connected_components
from spinlake.operators.joins import lookup_join
from spinlake.sources.batches import small_batches, materialize_batches
from spinlake.sources.scratch import (
    materialize,
    materialize_job_result,
    replace_materialized,
)
from spinlake.sources.shipping import Batches, map_batches

# Above this many blocks, splitting a group is cheaper than comparing its blocks pairwise.
CROWD_BLOCKS = 8

_SKETCH_COLUMNS = ("sketch", "outline")


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The component ID is the smallest document ID in the component, and that document is kept. A text
    shorter than the shingle size is a single shingle. A null text or one with no words has no
    shingles and matches nothing. Texts are never truncated. Duplicate rows get identical results,
    null IDs sort last, and ties between connected texts with the same ID are broken by hash. Empty
    input returns no rows.
    """
    with small_batches(docs.sparkSession):
        assignments = materialize_job_result(
            docs.sparkSession, lambda: _assign_components(docs, similarity)
        )
    return assignments.select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
        (F.col("key") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per component. Ties on ID and text are broken by JSON sort order."""

    def find_duplicate_keys() -> DataFrame:
        grouped = _assign_components(docs, similarity).groupBy(
            "key", F.expr("key = leader AS leads")
        )
        return grouped.count().filter("NOT leads OR count > 1")

    with small_batches(docs.sparkSession):
        duplicate_keys = materialize_job_result(docs.sparkSession, find_duplicate_keys)
    rows = documents.to_keyed_rows(docs)
    tied_keys = duplicate_keys.filter("leads")
    deduplicated = lookup_join(rows, duplicate_keys, ["key"], "anti")
    if not tied_keys.isEmpty():
        first_row = F.min_by("row", F.to_json(F.col("row").dropFields("text")))
        deduplicated = deduplicated.union(
            lookup_join(rows, tied_keys, ["key"], "semi").groupBy("key").agg(first_row)
        )
    return deduplicated.select("row.*")


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``key`` and ``size``, with its component's smallest key as ``leader``."""
    texts = docs.select(documents.key(), documents.text())
    sketches = _build_sketches(texts, similarity)
    classes = materialize(
        sketches.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("key").alias("key"),
            *(F.first(name).alias(name) for name in _SKETCH_COLUMNS),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    sketches = replace_materialized(sketches, sketches.drop(*_SKETCH_COLUMNS))
    candidates = materialize_job_result(
        docs.sparkSession, lambda: assign_candidate_groups(classes, similarity)
    )
    classes = replace_materialized(classes, classes.drop(*_SKETCH_COLUMNS))
    node_metadata = classes.select("node", "key", "size")
    candidates = candidates.selectExpr("*", "node = anchor AS typical")
    members = materialize(lookup_join(candidates, node_metadata, ["node"]))
    shingle_sets = materialize(_full_sets(texts, members, similarity))

    oversized_groups = materialize(
        compute_group_sizes(members).filter(F.col("blocks") > CROWD_BLOCKS)
    )
    if not oversized_groups.isEmpty():
        members_to_split = lookup_join(members, oversized_groups, ["anchor"], "semi")
        nodes = members_to_split.select(*node_metadata.columns).distinct()
        regrouped = split_oversized_groups(
            members_to_split,
            _explode_postings(nodes.join(shingle_sets, "key")),
            similarity,
        )
        other_members = lookup_join(members, oversized_groups, ["anchor"], "anti")
        members = materialize(
            other_members.unionByName(lookup_join(regrouped, node_metadata, ["node"]))
        )
    components = connected_components(
        build_similarity_edges(members, shingle_sets, similarity)
    )

    class_roots = classes.select("digest", F.col("key").alias("node")).join(
        components, "node", "left"
    )
    representatives = class_roots.select(
        "digest", F.coalesce("root", "node").alias("leader")
    )
    assignments = lookup_join(
        sketches.select("key", "size", "digest"), representatives, ["digest"], "left"
    )
    return assignments.select(
        "key", "size", F.coalesce("leader", "key").alias("leader")
    )


def _build_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize each shingle set's ``size``, 128-bit ``digest``, ``sketch`` and ``outline``."""

    def sketch_batches(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            shingle_sets = build_shingle_sets(chunk["text"], similarity.shingle_words)
            sketches = [hashes[: similarity.sketch_size] for hashes in shingle_sets]
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "size": [len(hashes) for hashes in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "sketch": pa.array(sketches, pa.list_(pa.int64())),
                    "outline": build_sketch_bitmaps(sketches),
                }
            )

    sketch_schema = "size long, digest binary, sketch array<long>, outline binary"
    return materialize_batches(
        texts, sketch_batches, f"key {documents.KEY_TYPE}, {sketch_schema}"
    )


def _full_sets(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute ``shingles`` for a superset of the member keys, without shuffling the texts."""
    member_filter = BloomFilter.of(members, F.xxhash64("key"))

    def shingle_batches(batches: Batches) -> Batches:
        candidate_batches = (
            batch.filter(member_filter.may_contain(batch["hash"].to_numpy()))
            for batch in batches
        )
        for chunk in text_chunks(candidate_batches):
            shingle_sets = build_shingle_sets(chunk["text"], similarity.shingle_words)
            offsets = lengths_to_offsets(
                np.array([len(hashes) for hashes in shingle_sets])
            )
            shingles = to_binary_array(np.concatenate(shingle_sets), offsets)
            yield pa.record_batch({"key": chunk["key"], "shingles": shingles})

    hashed = texts.withColumn("hash", F.xxhash64("key"))
    shingle_sets = map_batches(
        hashed, shingle_batches, f"key {documents.KEY_TYPE}, shingles binary"
    )
    return shingle_sets.dropDuplicates(["key"])


def _explode_postings(shingle_sets: DataFrame) -> DataFrame:
    """Explode full shingle sets into one row of ``node``, ``size`` and ``value`` per shingle."""

    def explode_batches(batches: Batches) -> Batches:
        for chunk in text_chunks(batches, column="shingles"):
            row_indices = np.repeat(np.arange(len(chunk)), chunk["size"].to_numpy())
            hashes = np.frombuffer(b"".join(chunk["shingles"].to_pylist()), np.int64)
            yield chunk.select(["node", "size"]).take(row_indices).append_column(
                "value", hashes
            )

    return materialize(
        map_batches(shingle_sets, explode_batches, "node long, size long, value long")
    )
