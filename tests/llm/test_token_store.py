"""Tests for wavelet matrices and the sharded token store."""

import random
from itertools import accumulate

import numpy as np
import pytest

from spinlake.llm.queries import TOKENIZER_FILE
from spinlake.llm.support.tokens import TOKEN_ID_DTYPE, DocumentEncoder
from spinlake.llm.token_store import Shard, TokenStore
from spinlake.llm.wavelet_matrix import WaveletMatrix
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    make_documents_df,
    with_clashing_columns,
)


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 150_000])
@pytest.mark.parametrize("alphabet", [1, 2, 37, 70_000, 2**32])
def test_wavelet_matrix_queries_match_numpy(size, alphabet):
    ids = (
        np.random.default_rng(size).integers(alphabet, size=size).astype(TOKEN_ID_DTYPE)
    )
    matrix = WaveletMatrix.of(ids)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(0, size, 2)), ids[::2])
    for token in {0, alphabet, 2 * alphabet + 5, *ids[:3].tolist()}:
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))
        assert matrix.count(token, size // 3, size) == np.sum(ids[size // 3 :] == token)


def test_store_round_trip_token_queries_and_corruption_detection(spark, tmp_path):
    rng = random.Random(0)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(rng, 300),
                *(generate_prose(rng, 3) for _ in range(80)),
            ],
            -5,
        )
    )
    rows += [rows[-1], (None, "no id")]
    store = TokenStore(spark, str(tmp_path / "a store"))
    docs = with_clashing_columns(make_documents_df(spark, rng.sample(rows, len(rows))))
    store.write(
        docs, DocumentEncoder.load(spark, TOKENIZER_FILE, end_id=1), shard_tokens=500
    )

    encoded = [brute_force.encode_text(text, 1) for _, text in rows]
    offsets = list(accumulate(map(len, encoded), initial=0))
    all_tokens = sum(encoded, [])
    stored_rows = store.documents().orderBy("start").collect()
    assert [(row.doc_id, row.start) for row in stored_rows] == [
        (r[0], offset) for r, offset in zip(rows, offsets)
    ]
    assert [
        np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() for row in stored_rows
    ] == encoded
    assert store.manifest().count() == len(list(tmp_path.glob("*/*.wvm"))) > 8

    assert dict(store.tokens_between(90, 4000).collect()) == dict(
        enumerate(all_tokens[90:4000], 90)
    )
    query_tokens = [1, all_tokens[-2], 49_000, -1]
    assert dict(store.count(query_tokens).collect()) == {
        token: all_tokens.count(token) for token in query_tokens
    }
    expected_occurrences = [
        (end - 1, row[0], len(ids) - 1)
        for row, ids, end in zip(rows, encoded, offsets[1:])
    ]
    assert sorted(map(tuple, store.occurrences(1).collect())) == expected_occurrences

    # Flip one bit to simulate a corrupted shard.
    shard_bytes = bytearray(next(tmp_path.glob("*/*.wvm")).read_bytes())
    shard_bytes[-9] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        Shard.from_bytes(bytes(shard_bytes))


def test_shard_files_are_identical_across_arrow_batch_sizes(spark, tmp_path):
    texts = [generate_prose(random.Random(seed), 2) for seed in range(60)]
    outputs = []
    for rows_per_batch in (1, 1000):
        session, output_dir = spark.newSession(), tmp_path / str(rows_per_batch)
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
        encoder = DocumentEncoder.load(session, TOKENIZER_FILE, end_id=1)
        TokenStore(session, str(output_dir)).write(
            documents(session, texts), encoder, shard_tokens=150
        )
        outputs.append(
            {path.name: path.read_bytes() for path in output_dir.glob("*.wvm")}
        )
    assert outputs[0] == outputs[1]


def test_empty_store_can_be_read_but_not_overwritten(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    encoder = DocumentEncoder.load(spark, TOKENIZER_FILE, end_id=1)
    store.write(documents(spark, []), encoder)
    assert store.documents().isEmpty()
    with pytest.raises(FileExistsError):
        store.write(documents(spark, ["more"]), encoder)
