"""Tests that per-word encoding avoids redundant work and preserves token IDs. Texts are synthetic."""

import os
import random
from string import punctuation
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from spinlake.llm.queries import TOKENIZER_FILE
from spinlake.llm.support import tokens
from spinlake.llm.support.word_memo import WordCache

STRIP_ACCENTS_NORMALIZER = normalizers.Sequence(
    [normalizers.NFKD(), normalizers.StripAccents()]
)

TOKENIZER_VARIANTS = {
    "none": {},
    "no normaliser": {"normalizer": None},
    "decomposes": {"normalizer": normalizers.NFD()},
    "folds variants": {"normalizer": normalizers.NFKC()},
    "strips accents": {"normalizer": STRIP_ACCENTS_NORMALIZER},
    "keeps underscores": {"pre_tokenizer": pre_tokenizers.Whitespace()},
    "isolates punctuation": {"pre_tokenizer": pre_tokenizers.BertPreTokenizer()},
}


@pytest.fixture
def tokenizer():
    tokens._get_text_encoder.cache_clear()
    yield Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    tokens._get_text_encoder.cache_clear()


def assert_matches_full_text_encoding(tokenizer: Tokenizer, texts: list[str]) -> None:
    encoder = tokens.DocumentEncoder(
        SimpleNamespace(value=tokenizer.to_str()), end_id=1
    )
    assert tokens.is_wordwise(encoder.definition.value)
    chunks = encoder.encode(iter(pa.table({"text": texts}).to_batches(500)))
    actual = [
        token_ids.tolist()
        for _, ids, offsets in chunks
        for token_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


@pytest.mark.parametrize("change", TOKENIZER_VARIANTS)
def test_letters_and_punctuation_match_full_text_encoding(tokenizer, change):
    for component, replacement in TOKENIZER_VARIANTS[change].items():
        setattr(tokenizer, component, replacement)
    tokenizer.add_tokens(["c++"])
    rng = random.Random(0)
    characters = [chr(code_point) for code_point in range(0x900)]
    texts = [
        f"{c} {c}, a{c}{c}b! {c}'s {c}{rng.choice(characters)}$" for c in characters
    ]
    parts = [*punctuation, *"acséÉΣİяß1 \n日̸́가" * 2, "<|endoftext|>", "c++"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1000)]
    assert_matches_full_text_encoding(tokenizer, texts)


def test_words_with_accents_or_punctuation_use_fast_path(tokenizer, monkeypatch):
    slow_path_spy = Mock(wraps=tokens._encode_words)
    monkeypatch.setattr(tokens, "_encode_words", slow_path_spy)
    assert_matches_full_text_encoding(
        tokenizer, ["École fermée. Привет, ΟΔΟΣ; really?! größer: 42"]
    )
    slow_path_words = {
        word
        for call in slow_path_spy.call_args_list
        for word in call.args[1].to_pylist()
    }
    assert slow_path_words == {"", ".", ",", ";", "?!", ":", "42"}


def test_cache_lookup_does_not_scan_all_cached_words(monkeypatch):
    compute_spy = Mock(wraps=pc.utf8_upper)
    dictionary_encode_spy = Mock(wraps=pc.dictionary_encode)
    cache = WordCache(compute_spy)
    cache.look_up(pa.array([f"w{index}" for index in range(10_000)]))
    monkeypatch.setattr(pc, "dictionary_encode", dictionary_encode_spy)
    values, indices, _ = cache.look_up(pa.array(["w1 new w2 new"]))
    assert values.take(indices).to_pylist() == ["W1", "NEW", "W2", "NEW"]
    assert compute_spy.call_args.args[0].to_pylist() == ["new"]
    assert sum(len(call.args[0]) for call in dictionary_encode_spy.call_args_list) <= 4


@pytest.mark.parametrize("memory_bytes", [40, 400, 4000])
def test_cache_returns_correct_values_on_slot_collisions(memory_bytes):
    rng = random.Random(0)
    cache = WordCache(pc.utf8_upper, memory_bytes)
    for size in (0, 1, 2000, 0, 2000):
        words = ["", *(f"w{rng.randrange(1500)}" for _ in range(size))][:size]
        values, indices, _ = cache.look_up(pa.array(words, pa.string()))
        assert values.take(indices).to_pylist() == [word.upper() for word in words]
