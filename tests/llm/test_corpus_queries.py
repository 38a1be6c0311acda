"""End-to-end tests of the corpus queries and pipeline on complete corpus directories."""

import random
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spinlake.crosscheck import load_query_sql
from spinlake.llm import queries
from spinlake.llm.support.tokens import TOKEN_ID_DTYPE
from tests.builders import make_df
from tests.comparison import assert_same_table
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    make_documents_df,
    with_clashing_columns,
)

QUERIES = (
    queries.near_duplicates,
    queries.url_verdicts,
    queries.packed_sequences,
    queries.quality_verdicts,
    queries.token_shards,
    queries.benchmark_overlap,
    queries.license_notices,
    queries.personal_data_spans,
    queries.language_predictions,
)


@pytest.fixture(scope="module")
def folder(samples):
    return samples / "sf0.01"


@pytest.fixture(scope="module")
def results(spark, folder) -> dict:
    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(
            zip(
                QUERIES,
                pool.map(lambda query: query(spark, str(folder)).toArrow(), QUERIES),
            )
        )


@pytest.fixture(scope="module")
def texts(folder) -> dict:
    return dict(columns(pq.read_table(folder / "documents.parquet"), "doc_id", "text"))


def columns(table, *names) -> list[tuple]:
    return sorted(
        zip(*(table[name].to_pylist() for name in names or table.column_names))
    )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, TOKEN_ID_DTYPE))


def test_near_duplicates(results, texts):
    assert columns(results[queries.near_duplicates]) == brute_force.near_duplicates(
        texts, 2
    )


def test_near_duplicates_with_same_id_are_all_marked_as_kept(spark, tmp_path):
    docs = make_documents_df(spark, [(3, "a b c"), (3, "A b c"), (4, "a b c")])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.near_duplicates(spark, str(tmp_path))
    assert sorted(actual.collect()) == [
        (3, 2, 3, True),
        (3, 2, 3, True),
        (4, 2, 3, False),
    ]


def test_every_page_gets_a_verdict(results, folder):
    verdicts = results[queries.url_verdicts]
    assert columns(verdicts, "page_id") == columns(
        pq.read_table(folder / "pages.parquet"), "page_id"
    )
    assert set(columns(verdicts, "verdict")) == {("allow",), ("block",)}


def test_packed_sequences(results, texts):
    packed = results[queries.packed_sequences]
    encoded = {
        doc_id: brute_force.encode_text(text, 2) for doc_id, text in texts.items()
    }
    assert columns(packed, "doc_id", "start", "ids_crc32", "doc_tokens") == [
        (doc_id, start, checksum(ids[start : start + 4096]), len(ids))
        for doc_id, ids in encoded.items()
        for start in range(0, len(ids), 4096)
    ]
    assert sum(map(len, encoded.values())) > 0.99 * 4096 * len(
        packed["sequence_id"].unique()
    )


def test_quality_verdicts_match_labels(results, texts, folder):
    verdicts = columns(results[queries.quality_verdicts])
    assert [row[1:7] for row in verdicts] == list(
        map(brute_force.quality_measures, texts.values())
    )
    labels = dict(
        columns(pq.read_table(folder / "labels.parquet"), "doc_id", "quality")
    )
    correct = [
        row[7] == labels[row[0]]
        for row in verdicts
        if row[0] in labels and row[1] >= 50
    ]
    assert np.mean(correct) > 0.97


def test_token_shards(results, texts):
    encoded = [brute_force.encode_text(text, 1) for text in texts.values()]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = list(zip(texts, offsets, map(len, encoded), map(checksum, encoded)))
    assert columns(results[queries.token_shards]) == expected


def test_benchmark_overlap_matches_reference_sql(results, folder):
    with duckdb.connect() as connection:
        for path in folder.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(
            load_query_sql(queries.benchmark_overlap)
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(results[queries.benchmark_overlap], expected)


def test_license_notices(results, texts):
    actual = dict(columns(results[queries.license_notices], "doc_id", "licenses"))
    phrases = {"MIT": "under the MIT License", "CC-BY-NC-4.0": "under CC BY-NC 4.0"}
    for name, phrase in phrases.items():
        expected_ids = {doc_id for doc_id, text in texts.items() if phrase in text}
        assert expected_ids and expected_ids == {
            doc_id for doc_id, names in actual.items() if name in names
        }


def test_personal_data_spans(results, texts):
    actual = columns(results[queries.personal_data_spans])
    for row, text in zip(actual, texts.values(), strict=True):
        spans = brute_force.find_base_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = (
            sum(span[0] == pii_type for span in spans)
            for pii_type in brute_force.BASE_PATTERNS
        )
        assert row[1:6] == (*counts, brute_force.sha256(",".join(serialized_spans)))
        assert set(serialized_spans) <= set(row[6].split(","))


def test_language_prediction_accuracy_on_held_out_documents(results, folder):
    labels = dict(
        columns(pq.read_table(folder / "documents.parquet"), "doc_id", "lang")
    )
    predictions = columns(results[queries.language_predictions])
    assert [row[1] for row in predictions] == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    ]
    correct = [
        labels[doc_id] == lang for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert np.mean(correct) > 0.98


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    plain, page_body, contaminated, pii_body = (
        generate_prose(rng, 12) for _ in range(4)
    )
    # The email address is synthetic.
    input_texts = [
        plain,
        f"Menu\n{page_body}",
        f"{plain} One more.",
        contaminated,
        f"Ask ada@example.org.\n{pii_body}",
    ]
    docs = with_clashing_columns(documents(spark, input_texts + EDGE_CASE_TEXTS))
    docs.union(docs).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = make_df(
        spark, [(1, contaminated.splitlines()[3])], item_id="bigint", text="string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    packed = corpus_pipeline.run_pipeline(spark, str(tmp_path)).toArrow()
    expected_texts = {0: plain, 1: page_body, 4: f"Ask <EMAIL>.\n{pii_body}"}
    expected = [
        (doc_id, checksum(brute_force.encode_text(text, 2)), 0)
        for doc_id, text in expected_texts.items()
    ]
    assert columns(packed, "doc_id", "ids_crc32", "sequence_id") == expected


def test_cli_writes_each_stage_and_prints_output_paths(
    spark, samples, tmp_path, capsys
):
    corpus_pipeline.main(
        ["--corpus", str(samples / "sf0.001"), "--into", str(tmp_path)]
    )
    stdout_lines = capsys.readouterr().out.splitlines()
    stage_paths = dict(
        line.split(": file:") for line in stdout_lines if ": file:" in line
    )
    assert list(stage_paths) == [name for name, _ in corpus_pipeline.STAGES]
    cleaned, deduplicated, decontaminated, masked, packed = (
        set(columns(pq.read_table(path), "doc_id")) for path in stage_paths.values()
    )
    assert cleaned > deduplicated > decontaminated == masked == packed


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], item_id="bigint", text="string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
