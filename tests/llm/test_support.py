"""Tests for the helpers shared by the corpus operators."""

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spinlake.llm.support import bloom
from spinlake.llm.support.arrays import text_chunks
from spinlake.llm.support.columns import (
    extract_substrings,
    find_match_spans,
    prefix_scan,
)
from spinlake.llm.support.word_memo import WordCache
from spinlake.llm.support.words import WordBatch, build_normalization_table
from tests.llm import brute_force
from tests.llm.samples import documents

TEXT_FRAGMENTS = st.sampled_from(["a", "A", "b", "é", "\x00", " ", "\n", "abcdefgh"])
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS, max_size=20).map("".join), min_size=1, max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, width):
    word_lists = [brute_force.lowercase_ascii(text).split() for text in texts]
    ngrams = [
        tuple(words[start : start + width])
        for words in word_lists
        for start in range(len(words))
    ]
    batch = WordBatch.of(
        pa.array(["ignored", *texts])[1:], build_normalization_table(r"\s")
    )
    hashes = batch.gram_hashes(width).tolist()
    assert batch.counts.tolist() == [len(words) for words in word_lists]
    assert len(set(zip(ngrams, hashes))) == len(set(ngrams)) == len(set(hashes))


@settings(database=None, deadline=None)
@given(TEXTS)
def test_chunking_with_full_cache_preserves_all_words(texts):
    cache = WordCache(pc.utf8_length, memory_bytes=40)
    lengths = []
    for chunk in text_chunks(iter([pa.record_batch({"text": texts})]), limit=10):
        values, indices, offsets = cache.look_up(chunk["text"])
        lengths += np.add.reduceat(values.to_numpy()[indices], offsets[:-1]).tolist()
    assert lengths == [len("".join(text.split())) for text in texts]


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(spark):
    numbers = F.slice(F.sequence(F.lit(1), F.lit(70)), 1, F.col("id").cast("int"))
    for size, sums in (
        spark.range(70).select("id", prefix_scan(numbers, lambda a, b: a + b)).collect()
    ):
        assert sums == list(accumulate(range(1, size + 1)))


def test_match_spans_and_substrings_use_code_point_offsets(spark):
    texts = ["", "none", "1", "😀12\n😀😀3 " * 200 + "4" * 700]
    spans = find_match_spans(F.col("text"), "[0-9]+")
    result_df = documents(spark, texts).select(
        "text", spans, extract_substrings(F.col("text"), spans)
    )
    for text, actual_spans, substrings in result_df.collect():
        assert [span[:2] for span in actual_spans] == [
            m.span() for m in re.finditer("[0-9]+", text)
        ]
        assert substrings == re.findall("[0-9]+", text)


def test_bloom_filter_has_no_false_negatives_even_when_undersized(spark, monkeypatch):
    hashes = spark.range(20_000).select(F.xxhash64("id")).toArrow()[0].to_numpy()
    hits = bloom.BloomFilter.of(spark.range(5000), F.xxhash64("id")).may_contain(hashes)
    assert hits[:5000].all() and hits[5000:].mean() < 0.01
    monkeypatch.setattr(bloom, "MAX_CELLS", 4)
    assert (
        bloom.BloomFilter.of(spark.range(5000), F.xxhash64("id"))
        .may_contain(hashes[:5000])
        .all()
    )
