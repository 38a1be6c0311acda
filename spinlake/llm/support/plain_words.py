"""A fast path that encodes alphabetic words directly with a tokenizer's model.

A tokenizer spends more time on normalization and pre-tokenization than in its model. If it handles
words independently, those steps reduce to a per-character mapping for *plain* (letters-only) words,
such as lowercasing or byte-level encoding.
"""

import unicodedata
from collections.abc import Callable
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from spinlake.llm.support.arrays import to_binary_array, concat_utf8

WordEncoder = Callable[[pa.Array], pa.ListArray]

# One- and two-byte UTF-8 letters, from Latin to Arabic. No normalization form composes two of them.
ALPHABET = "".join(filter(str.isalpha, map(chr, range(0x800))))

_WORDS_PER_LINE = 64


def with_fast_path(
    tokenizer: Tokenizer, fallback_encoder: WordEncoder, letters: str = ascii_letters
) -> WordEncoder:
    """Wrap ``fallback_encoder`` with an equivalent fast path for words of ``letters``, if supported."""
    if not _supports_fast_path(tokenizer):
        return fallback_encoder
    model_tokenizer = Tokenizer(tokenizer.model)
    model_tokenizer.pre_tokenizer = WhitespaceSplit()
    suffix = tokenizer.model.end_of_word_suffix
    word_end_ids = np.array(
        [
            i
            for piece, i in model_tokenizer.get_vocab().items()
            if piece.endswith(suffix)
        ]
    )
    letter_mapping = _build_letter_mapping(tokenizer, letters)
    translation_table = str.maketrans(letter_mapping | {" ": " "})
    known_letters = (
        c
        for c, s in letter_mapping.items()
        if model_tokenizer.token_to_id(s[-1] + suffix) is not None
    )
    plain_word_pattern = f"^[A-Za-z{''.join(known_letters)}]+$"

    def encode(words: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(words, plain_word_pattern).to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain)
        line_offsets = [*range(0, len(plain_words), _WORDS_PER_LINE), len(plain_words)]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(line_offsets, plain_words), " "
        )
        lines = [line.translate(translation_table) for line in joined.to_pylist()]
        encodings = model_tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        word_ends = np.flatnonzero(np.isin(ids, word_end_ids, kind="table")) + 1
        # A word has no end-of-word token if its last letter is out of vocabulary.
        if len(word_ends) != len(plain_words):
            return fallback_encoder(words)
        ids_by_word = pa.ListArray.from_arrays(np.append(0, word_ends), ids)
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [ids_by_word, fallback_encoder(words.filter(~is_plain))]
        ).take(indices)

    return encode


def make_punctuation_splitter(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Return a function that inserts a space between a letter and the ASCII punctuation after it.

    This yields fewer distinct words and more plain words. A tokenizer that handles words
    independently splits there anyway, except possibly before an underscore or within an added token.
    """
    added_token_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    split_chars = set(punctuation) - {
        "_",
        *unicodedata.normalize("NFKD", added_token_chars),
    }
    is_split_char = bytes(chr(byte) in split_chars for byte in range(256))
    # Indexed by the byte immediately before the punctuation, then by the byte before that.
    is_letter_end = np.zeros((256, 256), bool)
    for letter in _build_letter_mapping(tokenizer, ALPHABET):
        is_letter_end[tuple(reversed(letter.encode()))] = True

    def split_punctuation(texts: pa.Array) -> pa.Array:
        raw, offsets = concat_utf8(texts, before=" ")
        byte_values = np.frombuffer(raw, np.uint8)
        split_points = np.flatnonzero(np.frombuffer(raw.translate(is_split_char), bool))
        split_points = split_points[
            is_letter_end[byte_values[split_points - 1], byte_values[split_points - 2]]
        ]
        spaced = np.insert(byte_values, split_points, ord(" "))
        return to_binary_array(
            spaced, offsets + np.searchsorted(split_points, offsets)
        ).view(pa.string())

    return split_punctuation


def _build_letter_mapping(tokenizer: Tokenizer, letters: str) -> dict[str, str]:
    """Map letters to their pre-tokenized form, omitting any that split a word or vary by position."""
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )

    def pre_tokenize(word: str) -> list[str]:
        return [
            split
            for split, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalize(word))
        ]

    isolated_forms = {letter: "".join(pre_tokenize(letter)) for letter in letters}
    return {
        c: s
        for c, s in isolated_forms.items()
        if s and pre_tokenize(f"{c}a{c}{c}") == [f"{s}a{s}{s}"]
    }


def _supports_fast_path(tokenizer: Tokenizer) -> bool:
    """Return whether pre-tokenization preserves ASCII letters and the model marks word endings."""
    splits = [
        split for split, _ in tokenizer.pre_tokenizer.pre_tokenize_str(ascii_letters)
    ]
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    markers_have_punctuation = all(
        set(marker) & set(punctuation) for marker in (suffix, *added_tokens)
    )
    return splits == [ascii_letters] and markers_have_punctuation
