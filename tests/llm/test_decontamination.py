"""Tests for benchmark decontamination against a brute-force search of all word windows."""

import random

import pyarrow as pa
import pytest

from spinlake.llm.decontamination import drop_contaminated, find_contamination, winnow
from spinlake.llm.support.words import WordBatch, build_normalization_table
from tests.builders import make_df
from tests.comparison import collect_row_counts
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    with_clashing_columns,
    words,
)


def benchmark(spark, items):
    return make_df(spark, items, item_id="bigint", text="string")


@pytest.mark.parametrize("gram, session", [(7, "spark"), (2, "large_spark")])
def test_find_contamination_matches_brute_force(request, gram, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(gram)
    passages = [words(rng, length) for length in (*range(1, 14), 40, 40)]
    passages += [words(rng, 14, vocabulary=2) for _ in range(8)] + [["la"] * 12]
    items = [(index % 20, " ".join(passage)) for index, passage in enumerate(passages)]
    items += [(None, "ÉCOLE İi"), (30, None), (31, "?!"), (32, items[14][1])]

    def generate_text() -> str:
        excerpts = [
            p[rng.choice([0, 0, 1]) : rng.choice([9, 10, 11, 99])]
            for p in rng.sample(passages, 3)
        ]
        parts = [
            *excerpts[0],
            *words(rng, rng.randrange(30), vocabulary=2),
            *excerpts[1],
            *excerpts[2],
        ]
        return "".join(
            rng.choice([w, w.upper()]) + rng.choice([" ", ", ", "\n_"]) for w in parts
        )

    texts = [*EDGE_CASE_TEXTS, *(generate_text() for _ in range(200)), "la " * 20_000]
    texts += [" ".join(passages[13][:5]), " ".join(passages[13][5:10])]
    docs = with_clashing_columns(documents(spark, texts))
    results = sorted(
        find_contamination(docs, benchmark(spark, items), gram=gram).collect()
    )
    hits = [
        [pos for start, end in row.hit_spans for pos in range(start, end)]
        for row in results
    ]
    actual = [
        (row.doc_id, row.n_words, hit, row.item_ids) for row, hit in zip(results, hits)
    ]
    assert actual == brute_force.contamination(dict(enumerate(texts)), items)
    assert [(row.n_hit, row.contaminated) for row in results] == [
        (len(h), bool(h)) for h in hits
    ]


def test_winnowing_covers_every_window_at_expected_density():
    batch = WordBatch.of(
        pa.array([" ".join(words(random.Random(0), 5000))]),
        build_normalization_table(" "),
    )
    positions, _ = winnow(batch, span=10, gram=5)
    assert max(positions[1:] - positions[:-1]) <= 6
    assert len(positions) == pytest.approx(5000 * 2 / 7, rel=0.1)


def test_drops_only_contaminated_rows_despite_duplicate_or_null_ids(large_spark):
    spark = large_spark
    clean_rows = [(1, "fine"), (1, "fine"), (None, "fine"), (2, None)]
    docs = with_clashing_columns(
        make_documents_df(spark, [*clean_rows, (1, "A leak!"), (None, "a leak")])
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, "a leak")]))
    assert clean_df.columns == docs.columns
    assert collect_row_counts(clean_df, "doc_id", "text") == collect_row_counts(
        make_documents_df(spark, clean_rows)
    )


def test_handles_empty_benchmark_or_corpus(spark):
    (row,) = find_contamination(
        documents(spark, ["two words"]), benchmark(spark, [])
    ).collect()
    assert tuple(row) == (0, 2, 0, [], [], False)
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
