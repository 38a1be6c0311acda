"""Encode text as token ids with a pretrained tokenizer."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from spinlake.llm.support.arrays import slices_by_bytes, text_chunks
from spinlake.llm.support.plain_words import (
    ALPHABET,
    make_punctuation_splitter,
    with_fast_path,
)
from spinlake.llm.support.word_memo import WordCache
from spinlake.sources.filesystem import Location
from spinlake.sources.shipping import Batches

TOKEN_ID_DTYPE = np.dtype("<u4")

# Normalizers that process each word independently, and pre-tokenizers that drop all whitespace and
# separate letters from punctuation.
_WORDWISE_NORMALIZERS = [
    *(
        {"type": name}
        for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORDWISE_PRE_TOKENIZERS = [
    *({"type": name} for name in ("Whitespace", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]

_CHUNK_BYTES = 4 << 20
_BYTES_PER_CALL = 1 << 17
_MARKER = " ^ "
_WORDS_PER_LINE = 64
_SMALL_BATCH_WORDS = 256


def read_vocabulary(spark: SparkSession, name: str, folder: str | None = None) -> bytes:
    """Read a vocabulary file from ``folder``, which defaults to the local ``TOKENIZER_DIR``."""
    folder = folder or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return (Location(spark, folder) / name).read_bytes()


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes documents with a ``tokenizers`` tokenizer and appends an end-of-document id.

    Special tokens, truncation and padding are disabled. If the tokenizer is known to encode each
    word independently, tasks cache the token ids of each word and reuse them.
    """

    definition: Broadcast
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, end_id: int, folder: str | None = None
    ) -> DocumentEncoder:
        """Read a tokenizer's JSON file once and broadcast it to the executors."""
        definition = read_vocabulary(spark, name, folder).decode()
        return cls(spark.sparkContext.broadcast(definition), end_id)

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize ``text`` within a task, yielding each chunk, its token ids and row offsets."""
        encode_texts = _get_text_encoder(self.definition.value)
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            encoded = encode_texts(chunk["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], self.end_id)
            yield chunk, ids, offsets + np.arange(len(offsets))


def is_wordwise(definition: str) -> bool:
    """Return whether encoding word by word is known to match encoding the full text."""
    config = json.loads(definition)
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *later_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and first_step in _WORDWISE_PRE_TOKENIZERS
        and all(
            step["type"] in ("ByteLevel", "Digits", "Punctuation")
            for step in later_steps
        )
        and not any(
            re.search(r"[\s.,]", token["content"]) for token in config["added_tokens"]
        )
    )


@lru_cache(maxsize=1)
def _get_text_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that maps texts to token id lists, cached per worker across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if is_wordwise(definition):
        encode_words = with_fast_path(
            tokenizer, partial(_encode_words, tokenizer), ALPHABET
        )
        return partial(
            _encode_by_word,
            WordCache(encode_words),
            make_punctuation_splitter(tokenizer),
        )
    return partial(_encode_full_texts, tokenizer)


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    def encode_chunk(chunk: slice) -> list[Encoding]:
        return tokenizer.encode_batch_fast(
            texts[chunk].to_pylist(), add_special_tokens=False
        )

    encodings = chain.from_iterable(
        map(encode_chunk, slices_by_bytes(texts, _BYTES_PER_CALL))
    )
    return pa.array(
        [np.array(enc.ids, TOKEN_ID_DTYPE) for enc in encodings], pa.list_(pa.uint32())
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words in marker-delimited lines, at half the cost of encoding them individually.

    If a word also produces the marker's token id, split the batch in half and recurse.
    """
    marker_ids = tokenizer.encode(_MARKER, add_special_tokens=False).ids
    if len(marker_ids) != 1 or len(words) <= _SMALL_BATCH_WORDS:
        return _encode_full_texts(tokenizer, words)
    lines = [
        _MARKER.join([*batch, ""])
        for batch in batched(words.to_pylist(), _WORDS_PER_LINE)
    ]
    encodings = tokenizer.encode_batch_fast(lines, add_special_tokens=False)
    ids = np.fromiter(chain.from_iterable(enc.ids for enc in encodings), TOKEN_ID_DTYPE)
    ends = np.flatnonzero(ids == marker_ids[0])
    if len(ends) != len(words):
        halves = words[: len(words) // 2], words[len(words) // 2 :]
        return pa.concat_arrays([_encode_words(tokenizer, half) for half in halves])
    return pa.ListArray.from_arrays(
        np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
    )


def _encode_by_word(
    memo: WordCache, detach: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.ListArray:
    distinct_encodings, indices, word_offsets = memo.look_up(detach(texts))
    ids_by_word = distinct_encodings.take(indices)
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(word_offsets), ids_by_word.values
    )
