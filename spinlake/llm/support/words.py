"""Split batches of text into words, and hash words and word n-grams."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from spinlake.llm.support.arrays import (
    to_binary_array,
    concat_utf8,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def build_normalization_table(separator_pattern: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII separators to spaces."""
    return re.sub(separator_pattern.encode(), b" ", bytes(range(256)).lower())


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch of texts. Text ``i`` starts at word ``offsets[i]``."""

    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, normalization_table: bytes) -> WordBatch:
        """Normalize texts with a table from :func:`build_normalization_table` and split on spaces."""
        raw, text_offsets = concat_utf8(texts, before=" ")
        content = np.frombuffer(raw.translate(normalization_table) + b" " * 8, np.uint8)
        in_word = content != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(content, starts, ends, np.searchsorted(starts, text_offsets))

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: the sum of its 8-byte blocks, each mixed with its offset."""
        blocks = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64(
            (blocks[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
            + _GOLDEN_RATIO
        )
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail_blocks)
        byte_offsets = 8 * concat_ranges(np.ones_like(long_idx), n_tail_blocks)
        tail_blocks = blocks[self.starts[word_idx] + byte_offsets]
        tail_blocks &= _PREFIX_BYTE_MASKS[
            np.minimum(lengths[word_idx] - byte_offsets, 8)
        ]
        np.add.at(
            hashes,
            word_idx,
            splitmix64(tail_blocks ^ splitmix64(byte_offsets.view(np.uint64))),
        )
        return splitmix64(hashes + lengths.view(np.uint64))

    def gram_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        sums = self.hashes.copy()
        for shift, factor in enumerate(
            splitmix64(np.arange(1, n, dtype=np.uint64)) | 1, start=1
        ):
            sums[:-shift] += (
                self.hashes[shift:] * factor * (self.remaining[:-shift] > shift)
            )
        return splitmix64(sums)

    def passages(self, first_indices: np.ndarray, last_indices: np.ndarray) -> pa.Array:
        """Return the normalized text of each inclusive word range, without collapsing spaces."""
        lengths = self.ends[last_indices] - self.starts[first_indices]
        content = self.content[concat_ranges(self.starts[first_indices], lengths)]
        return to_binary_array(content, lengths_to_offsets(lengths)).view(pa.string())


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Compute :attr:`WordBatch.hashes` for words that are already split."""
    _, offsets, content = words.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset).astype(
        np.int64
    )
    padded = np.pad(np.frombuffer(content, np.uint8), (0, 8))
    return WordBatch(padded, bounds[:-1], bounds[1:], np.array([0, len(words)])).hashes
