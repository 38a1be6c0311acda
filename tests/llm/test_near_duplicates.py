"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from spinlake.llm import blockwise_links, near_duplicates
from spinlake.llm.bottom_k import SimilarityConfig, count_shared_bottom_k
from spinlake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from spinlake.llm.support.arrays import CHUNK_BYTES, text_chunks
from tests.comparison import measured, collect_row_counts
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    make_documents_df,
    with_clashing_columns,
    words,
)


def make_edge_case_corpus(rng: random.Random) -> list[str | None]:
    """Generate duplicates, an edit chain, a near-threshold cluster, a shared passage and short texts."""
    long_text = words(rng, 3000)
    cluster_base = words(rng, 300)
    passage = words(rng, 60)
    edit_chain = [words(rng, 100)]
    for _ in range(12):
        edit_chain.append(edited(rng, edit_chain[-1], 2))
    texts = [
        *edit_chain,
        *[long_text] * 3,
        *(edited(rng, long_text, n_edits) for n_edits in (20, 66, 70, 165, 180, 600)),
        *(edited(rng, cluster_base, rng.randint(1, 18)) for _ in range(150)),
        *(passage + words(rng, rng.randrange(40)) for _ in range(80)),
        *(words(rng, rng.randint(1, 9), vocabulary=3) for _ in range(60)),
        *(words(rng, 200) for _ in range(20)),
    ]
    rng.shuffle(texts)
    return [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    "width, crowd, session", [(2, 99, "large_spark"), (2, 1, "spark"), (5, 4, "spark")]
)
def test_connected_components_match_brute_force(
    request, monkeypatch, width, crowd, session
):
    # Use small blocks so that most edges cross block boundaries.
    monkeypatch.setattr(blockwise_links, "BLOCK_MEMBERS", 16)
    monkeypatch.setattr(blockwise_links, "RANDOM_PIVOTS", 1)
    monkeypatch.setattr(near_duplicates, "CROWD_BLOCKS", crowd)
    texts = make_edge_case_corpus(random.Random(width))
    docs = with_clashing_columns(documents(request.getfixturevalue(session), texts))
    result_df = find_near_duplicates(docs, SimilarityConfig(width))
    assert sorted(map(tuple, result_df.collect())) == brute_force.near_duplicates(
        dict(enumerate(texts)), width
    )


def test_shuffled_rows_scale_linearly_for_near_duplicates_and_templated_pages(spark):
    """The templated pages are 71% similar, and 10% of them have a near-duplicate."""
    rng, rows_shuffled = random.Random(0), []
    original = words(rng, 100, 10**9)
    template = words(rng, 100, 10**9)
    for count in (1500, 6000):
        pages = [template + words(rng, 20, 10**9) for _ in range(count)]
        texts = pages + [page[:-1] for page in pages[::10]]
        texts += [edited(rng, original, rng.randint(1, 2)) for _ in range(count)]
        with measured(spark) as metrics:
            result_df = find_near_duplicates(
                documents(spark, [*map(" ".join, texts)]), SimilarityConfig(2)
            )
        assert result_df.filter("kept").count() == count + 1
        rows_shuffled.append(metrics["rows_shuffled"])
    assert rows_shuffled[1] < 4.2 * rows_shuffled[0]


def test_keeps_one_row_per_cluster_despite_duplicate_or_null_ids(spark):
    text = " ".join(words(random.Random(1), 14))
    shorter, too_short = (text.rsplit(" ", n_removed)[0] for n_removed in (2, 4))
    rows = [
        (5, text),
        (5, text),
        (7, shorter),
        (8, too_short),
        (None, text),
        (5, "other"),
        (None, "own"),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, [*rows, (9, None), (10, None)])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (5, text),
        (8, too_short),
        (5, "other"),
        (None, "own"),
        (9, None),
        (10, None),
    ]
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        expected, 1
    )


@pytest.mark.parametrize(
    "kept_of",
    [lambda docs: find_near_duplicates(docs).filter("kept"), drop_near_duplicates],
    ids=["find", "drop"],
)
def test_batch_size_is_bounded_for_long_texts(spark, monkeypatch, kept_of):
    """One task reads 6 MB of text, and the near-duplicates' shingle sets span several batches."""
    oversized_batches = spark.sparkContext.accumulator(0)

    def text_chunks_spy(batches, **options):
        for batch in batches:
            oversized_batches.add(int(batch.nbytes > 2 * CHUNK_BYTES))
            yield from text_chunks([batch], **options)

    monkeypatch.setattr(near_duplicates, "text_chunks", text_chunks_spy)
    rng = random.Random(2)
    texts = [words(rng, 10_000, 10**9) for _ in range(20)]
    texts += [edited(rng, texts[0], 10) for _ in range(40)]
    deduplicated_df = kept_of(documents(spark, [*map(" ".join, texts)]).coalesce(1))
    assert sorted(row.doc_id for row in deduplicated_df.select("doc_id").collect()) == [
        *range(20)
    ]
    assert oversized_batches.value == 0


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_count_shared_bottom_k_matches_brute_force():
    rng = np.random.default_rng(0)
    sketches = np.sort([rng.choice(40, 16, replace=False) for _ in range(50)])
    first = set(sketches[0])
    expected = [
        len(first & set(row) & set(sorted(first | set(row))[:16])) for row in sketches
    ]
    assert count_shared_bottom_k(sketches[0], sketches).tolist() == expected


def test_sketch_false_negative_rate_is_negligible_at_threshold(spark):
    min_overlap_df = spark.range(1, 3000).select(
        "id", SimilarityConfig().least_overlap(F.col("id"))
    )
    for size, min_overlap in min_overlap_df.collect():
        n_unshared = size // 4
        sample_size = min(128, size + n_unshared)
        n_misses = sum(
            comb(size, overlap) * comb(n_unshared, sample_size - overlap)
            for overlap in range(min_overlap)
        )
        assert n_misses / comb(size + n_unshared, sample_size) <= (
            2e-7 if size >= 170 else 0
        )
