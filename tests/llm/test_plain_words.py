"""Tests that the fast path for plain words produces the same token IDs as the full tokenizer."""

import os
import random
from string import ascii_letters

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC
from tokenizers.pre_tokenizers import ByteLevel

from spinlake.llm.queries import TOKENIZER_FILE
from spinlake.llm.support.plain_words import with_fast_path

NON_PLAIN_WORDS = [
    "",
    "it's",
    "École",
    "a1",
    "end.",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "😀",
]

TOKENIZER_VARIANTS = {
    "none": lambda tokenizer: None,
    "keeps case": lambda tokenizer: setattr(tokenizer, "normalizer", NFC()),
    "adds a word": lambda tokenizer: tokenizer.add_tokens(["zq"]),
    "adds a space": lambda tokenizer: setattr(tokenizer, "pre_tokenizer", ByteLevel()),
}


@pytest.mark.parametrize("change", TOKENIZER_VARIANTS)
def test_fast_path_matches_full_tokenizer(change):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    TOKENIZER_VARIANTS[change](tokenizer)
    slow_path_words = set()

    def encode_slow_path(words: pa.Array) -> pa.ListArray:
        slow_path_words.update(words.to_pylist())
        encodings = tokenizer.encode_batch(words.to_pylist(), add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    rng = random.Random(0)
    encode = with_fast_path(tokenizer, encode_slow_path)
    plain_words = [
        "".join(rng.choices(ascii_letters, k=rng.randint(1, 20))) for _ in range(2000)
    ]
    mixed_words = rng.choices(plain_words + NON_PLAIN_WORDS * 100, k=3000)
    encode(pa.array(mixed_words))
    assert (slow_path_words == set(NON_PLAIN_WORDS)) == (
        change in ("none", "keeps case")
    )
    for words in (
        pa.array(word_list, pa.string())
        for word_list in (mixed_words, plain_words, NON_PLAIN_WORDS, [])
    ):
        assert encode(words).to_pylist() == encode_slow_path(words).to_pylist()
