"""Memoize an expensive per-word function to avoid recomputing it for every occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spinlake.llm.support.arrays import slices_by_bytes
from spinlake.llm.support.words import hash_words

_CHUNK_BYTES = 1 << 16
_SLOT_DTYPE = np.dtype(np.int32)


class WordCache:
    """Caches the values of the first words seen, which tend to be the most frequent.

    The cache is direct-mapped: each word hashes to a slot that points to one cached word. Lookups
    compare the full word, so a hash collision only causes it to be recomputed on each call.
    Words and values use at most ``memory_bytes``, and the slot table uses the same amount again.
    """

    def __init__(
        self, compute_fn: Callable[[pa.Array], pa.Array], memory_bytes: int = 16 << 20
    ):
        self._function = compute_fn
        self._memory_bytes = memory_bytes
        self._words = pa.array([""])
        self._values = compute_fn(self._words)
        # Unused slots point to the empty string at index 0.
        self._slots = np.zeros(
            max(memory_bytes // _SLOT_DTYPE.itemsize, 1), _SLOT_DTYPE
        )

    def look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts on ASCII whitespace and look up or compute the value of each word.

        Returns the values of the distinct words, each word's index into those values, and each
        text's word offset. Leading or trailing whitespace produces an empty word.
        """
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values
        n_cached = len(self._words)
        indices = self._slots.take(self._slots_of(words))
        miss_indices = pc.indices_nonzero(
            pc.not_equal(self._words.take(indices), words)
        )
        encoded_misses = pc.dictionary_encode(words.take(miss_indices))
        indices[miss_indices.to_numpy()] = n_cached + encoded_misses.indices.to_numpy()

        misses = encoded_misses.dictionary
        computed = (
            self._function(misses[chunk])
            for chunk in slices_by_bytes(misses, _CHUNK_BYTES)
        )
        values = pa.concat_arrays([self._values, *computed])
        self._remember(misses, values[n_cached:])
        return values, indices, word_lists.offsets.to_numpy()

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        return ((hash_words(words) >> 32) * len(self._slots) >> 32).view(np.int64)

    def _remember(self, words: pa.Array, values: pa.Array) -> None:
        """Cache the first word that hashes to each unused slot, up to the memory limit."""
        slots = self._slots_of(words)
        unique_slots, first_indices = np.unique(slots, return_index=True)
        candidates = np.sort(first_indices[self._slots[unique_slots] == 0])
        words = words.take(candidates)
        values = values.take(candidates)

        n_new = len(candidates)
        free_bytes = self._memory_bytes - self._words.nbytes - self._values.nbytes
        while n_new and words[:n_new].nbytes + values[:n_new].nbytes > free_bytes:
            n_new = n_new * 15 // 16
        if n_new:
            n_cached = len(self._words)
            self._words = pa.concat_arrays([self._words, words[:n_new]])
            self._values = pa.concat_arrays([self._values, values[:n_new]])
            self._slots[slots[candidates[:n_new]]] = np.arange(
                n_cached, n_cached + n_new
            )
