"""Tests for tokenization and sequence packing."""

import random
from collections import Counter

import numpy as np
import pytest

from spinlake.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_documents,
    place_pieces,
    pack_shortest_first,
)
from spinlake.llm.queries import TOKENIZER_FILE
from spinlake.llm.support.tokens import TOKEN_ID_DTYPE, DocumentEncoder, is_wordwise
from tests.builders import make_df
from tests.comparison import measured, collect_row_counts
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    make_documents_df,
    with_clashing_columns,
)


def make_chunks_df(spark, lengths):
    rows = [(index // 2, 0, length) for index, length in enumerate(lengths)]
    return make_df(spark, rows, doc_id="bigint", start="bigint", length="bigint")


@pytest.mark.parametrize(
    "name, wordwise", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_full_text_encoding(spark, name, wordwise):
    rng = random.Random(0)
    parts = [*"ab'sSΣİ1 2\t\n\x0b\x1c\x85 ́　.!😀", "<|endoftext|>", "'ll"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(500)
    ]
    encoder = DocumentEncoder.load(spark, name, end_id=2)
    assert is_wordwise(encoder.definition.value) == wordwise
    pieces = sorted(split_into_pieces(documents(spark, texts), encoder).collect())
    actual = [np.frombuffer(piece.ids, TOKEN_ID_DTYPE).tolist() for piece in pieces]
    assert actual == [brute_force.encode_text(text, 2, name) for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_packing_plan_matches_sequential_worst_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 33), rng.randint(1, 12)), k=300)
    expected = []
    for length in sorted(lengths, reverse=True):
        if expected and min(expected) + length <= 32:
            expected[expected.index(min(expected))] += length
        else:
            expected.append(length)

    sequence_lengths = Counter()
    placed_counts = Counter()
    for length, rank, count, first_id, offset in pack_shortest_first(
        Counter(lengths), 32
    ):
        assert rank == placed_counts[length] and {
            sequence_lengths[first_id + i] for i in range(count)
        } == {offset}
        placed_counts[length] += count
        sequence_lengths.update(
            dict.fromkeys(range(first_id, first_id + count), length)
        )
    assert placed_counts == Counter(lengths) and sorted(sequence_lengths) == list(
        range(len(expected))
    )
    assert sorted(sequence_lengths.values()) == sorted(expected)


def test_packing_plan_size_does_not_grow_with_piece_count():
    histogram = {length: 10**12 // length for length in range(1, 513)}
    assert len(list(pack_shortest_first(histogram, 512))) < 20_000


def test_sequences_contain_every_token_exactly_once(large_spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 400),
        "a " * 63,
        *(generate_prose(rng, rng.randrange(4)) for _ in range(200)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "same id")]
    docs = with_clashing_columns(make_documents_df(large_spark, rows))
    placements_df = place_pieces(
        split_into_pieces(
            docs, DocumentEncoder.load(large_spark, TOKENIZER_FILE, 2), 64
        ),
        64,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(placements_df, 64, pad_id=7).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual = Counter()
    for piece in placements_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, TOKEN_ID_DTYPE).tolist()
        assert len(ids) == 64 and set(
            ids[sum(sequences[piece.sequence_id].lengths) :]
        ) <= {7}
        actual[
            piece.doc_id,
            piece.start,
            piece.doc_tokens,
            *ids[piece.offset :][: piece.length],
        ] += 1
    encoded = [(doc_id, brute_force.encode_text(text, 2)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start, len(ids), *ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )


def test_placements_do_not_depend_on_partitioning(spark):
    pieces_df = make_chunks_df(spark, [10] * 2000 + list(range(1, 101)) * 3)
    placements = collect_row_counts(place_pieces(pieces_df, 100))
    assert placements == collect_row_counts(place_pieces(pieces_df.repartition(5), 100))
    assert (
        len({row[3] for row in placements}) == 352
        and placements.total() == len(placements) == 2300
    )


def test_place_pieces_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert place_pieces(make_chunks_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        place_pieces(make_chunks_df(spark, [0, 5, 11, None]), 10)


def test_token_ids_are_losslessly_compressed_for_shuffle(large_spark):
    rng = random.Random(2)
    encoder = DocumentEncoder.load(large_spark, TOKENIZER_FILE, 2**20)
    docs = documents(
        large_spark, [*EDGE_CASE_TEXTS, *(generate_prose(rng, 3000) for _ in range(40))]
    )
    with measured(large_spark) as baseline_metrics:
        expected = sorted(place_pieces(split_into_pieces(docs, encoder)).collect())
    with measured(large_spark) as compressed_metrics:
        assert sorted(pack_documents(docs, encoder).collect()) == expected
    assert (
        compressed_metrics["bytes_shuffled"] < 0.7 * baseline_metrics["bytes_shuffled"]
    )
