"""Tests for near-duplicate candidate generation and shuffle file cleanup."""

import random
import time
from pathlib import Path
from unittest.mock import DEFAULT, patch

import pyarrow as pa

from spinlake.llm import inverted_lists, near_duplicates
from spinlake.llm.bottom_k import SimilarityConfig
from spinlake.sources.scratch import materialize, materialize_job_result
from tests.llm import brute_force
from tests.llm.samples import documents, edited, words


def test_texts_without_rare_shingles_are_candidates_only_if_similar(spark, monkeypatch):
    monkeypatch.setattr(inverted_lists, "NODES_PER_LOT", 400)
    rng = random.Random(0)
    texts = [words(rng, 150, vocabulary=50) for _ in range(600)]
    texts = [*map(" ".join, texts + [edited(rng, text, 2) for text in texts[:10]])]
    with patch.object(
        near_duplicates, "_full_sets", wraps=near_duplicates._full_sets
    ) as full_sets_spy:
        candidate_counts = []
        full_sets_spy.side_effect = (
            lambda _, members, __: candidate_counts.append(members.count()) or DEFAULT
        )
        result_df = near_duplicates.find_near_duplicates(
            documents(spark, texts), SimilarityConfig(2)
        )
    expected = brute_force.near_duplicates(dict(enumerate(texts)), 2)
    assert sorted(map(tuple, result_df.collect())) == expected
    assert candidate_counts == [20]


def test_inverted_lists_are_not_split_across_batches(monkeypatch):
    monkeypatch.setattr(inverted_lists, "_ENTRIES_AT_ONCE", 2)
    batches = (
        pa.record_batch({"value": values}) for values in ([1, 1], [1, 2], [2, 3], [3])
    )
    actual = [
        batch["value"].to_pylist()
        for batch in inverted_lists._align_batches_to_lists(batches)
    ]
    assert actual == [[1, 1, 1], [2, 2], [3, 3]]


def test_intermediate_shuffle_files_are_deleted_before_job_ends(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for directory in local_dirs
            for file in Path(directory).rglob("shuffle_*.data")
        }

    def run_job():
        initial_files = list_shuffle_files()
        materialized_df = materialize(spark.range(100).repartition(2))
        deadline = time.monotonic() + 10
        while list_shuffle_files() - initial_files and time.monotonic() < deadline:
            time.sleep(0.05)
        assert list_shuffle_files() <= initial_files
        return materialized_df

    assert materialize_job_result(spark, run_job).count() == 100
