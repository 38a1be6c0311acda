"""Tests for invalid UTF-8 input, which Spark does not reject. All test texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spinlake.llm import corpus, queries
from spinlake.llm.personal_data import redact_personal_data
from tests.llm.samples import generate_prose

INVALID_UTF8_TEXTS = [
    b"caf\xe9 noir, ask ada@example.org today",
    b"cut \xf0\x9f short and released under the MIT License \xc3",
    b"\xff\xfe",
    generate_prose(random.Random(0), 12).encode().replace(b"a ", b"\xe4 "),
]


def write_corpus(directory, texts: list[bytes]) -> str:
    ids = range(len(texts))
    text_array = pa.array(texts).view(pa.string())
    documents = pa.table(
        {"doc_id": ids, "text": text_array, "lang": ["fr", "en", "en", "de"]}
    )
    pq.write_table(documents, directory / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": ids, "text": text_array}), directory / "benchmark.parquet"
    )
    return str(directory)


@pytest.fixture(scope="module")
def damaged(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("damaged"), INVALID_UTF8_TEXTS)


@pytest.fixture(scope="module")
def repaired(tmp_path_factory) -> str:
    texts = [text.decode(errors="replace").encode() for text in INVALID_UTF8_TEXTS]
    return write_corpus(tmp_path_factory.mktemp("repaired"), texts)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.packed_sequences,
        queries.quality_verdicts,
        queries.token_shards,
        queries.benchmark_overlap,
        queries.license_notices,
        queries.personal_data_spans,
        queries.language_predictions,
    ],
)
def test_invalid_bytes_are_treated_as_replacement_characters(
    spark, damaged, repaired, query
):
    assert sorted(query(spark, damaged).collect()) == sorted(
        query(spark, repaired).collect()
    )


def test_redaction_offsets_are_correct_after_invalid_bytes(spark, damaged):
    redacted_df = redact_personal_data(corpus.documents(spark, damaged)).filter(
        "doc_id = 0"
    )
    assert redacted_df.first().text == "caf� noir, ask <EMAIL> today"
