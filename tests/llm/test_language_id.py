"""Tests for language identification and its underlying segmentation lattice."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from spinlake.llm import language_id
from spinlake.llm.language_id import LanguageModel, load_sentencepiece_vocabulary
from spinlake.llm.piece_lattice import Vocabulary
from spinlake.llm.queries import PIECE_VOCABULARY_FILE
from tests.builders import make_df
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_clashing_columns

TINY_VOCABULARY = Vocabulary(
    [b" a", b"ab", b"ba", b"aba", b" abab", b"b a", "é".encode()]
)
WORDS = ["ababa", "b", "éab", "zz", "baab"]

TRAINING_SAMPLES = [
    (
        "the children were playing in the garden with their friends all through the evening",
        "en",
    ),
    ("die Kinder spielten den ganzen Abend mit ihren Freunden im schönen Garten", "de"),
    ("дети весь вечер играли в саду со своими друзьями", "ru"),
    ("unlabelled", None),
    (None, "xx"),
    ("1234", "yy"),
]


def make_labelled_df(spark, rows):
    return make_df(spark, rows, text="string", lang="string")


def enumerate_segmentations(remaining: bytes) -> Iterator[list[int]]:
    if not remaining:
        yield []
    for piece_id, piece in enumerate(TINY_VOCABULARY.pieces):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *tail]
                for tail in enumerate_segmentations(remaining[len(piece) :])
            )


def test_lattice_likelihoods_and_posteriors_match_brute_force():
    probabilities = np.random.default_rng(0).random((len(TINY_VOCABULARY.pieces), 3))
    lattice = TINY_VOCABULARY.lattice(pa.array(WORDS))
    expected_counts = Counter()
    for word, log_likelihoods in zip(
        WORDS, lattice.log_likelihoods(np.log(probabilities))
    ):
        paths = list(enumerate_segmentations(f" {word}".encode()))
        weights = np.array([probabilities[path].prod(axis=0) for path in paths])
        assert np.exp(log_likelihoods) == pytest.approx(weights.sum(axis=0))
        for path, path_posterior in zip(paths, weights[:, 0] / weights[:, 0].sum()):
            for piece_id in path:
                expected_counts[piece_id] += path_posterior
    posteriors = lattice.edge_posteriors(np.log(probabilities[lattice.pieces, 0]))
    assert np.bincount(lattice.pieces, posteriors)[
        list(expected_counts)
    ] == pytest.approx(list(expected_counts.values()))


def test_predicts_language_of_unseen_texts_and_handles_edge_cases(spark):
    model = LanguageModel.fit(
        make_labelled_df(spark, TRAINING_SAMPLES),
        load_sentencepiece_vocabulary(spark, PIECE_VOCABULARY_FILE),
    )
    assert model.languages == ("de", "en", "ru")
    assert np.exp(model.log_probabilities).sum(axis=0) == pytest.approx(1)
    expected = {
        " their friends were in the house ": "en",
        "die Freunde spielten im Haus": "de",
        "друзья играли дома": "ru",
        "the garden " * 2000 + "im Garten " * 20_000: "de",
        "игра" * 3000: "ru",
        "12 + 😀": "und",
        "": "und",
        None: "und",
    }
    texts = [*expected, *expected, *EDGE_CASE_TEXTS]
    predictions = sorted(
        model.predict(with_clashing_columns(documents(spark, texts))).collect()
    )
    assert [row.lang_pred for row in predictions[:16]] == [*expected.values()] * 2
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in predictions
    )
    assert model.predict(documents(spark, [])).isEmpty()


def test_ties_resolve_to_first_language_and_untrained_model_predicts_und(spark):
    tied_model = LanguageModel.fit(
        make_labelled_df(spark, [("ab", "y"), ("ab", "x")]),
        TINY_VOCABULARY,
        sample_bytes=1,
        iterations=1,
    )
    assert tuple(tied_model.predict(documents(spark, ["ba"])).first()) == (0, "x", 0.5)
    untrained_model = LanguageModel.fit(make_labelled_df(spark, []), TINY_VOCABULARY)
    assert tuple(untrained_model.predict(documents(spark, ["ba"])).first()) == (
        0,
        "und",
        0.0,
    )


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="languages"):
        LanguageModel.fit(make_labelled_df(spark, TRAINING_SAMPLES), TINY_VOCABULARY)
