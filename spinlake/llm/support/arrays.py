"""NumPy and Arrow helpers for vectorized text processing with bounded memory per task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spinlake.sources.shipping import Batches

CHUNK_BYTES = 1 << 20


def text_chunks(
    batches: Batches, limit: int = CHUNK_BYTES, column: str = "text"
) -> Batches:
    """Split batches at row boundaries into slices with about ``limit`` bytes of text."""
    for batch in batches:
        for row_slice in slices_by_bytes(batch[column], limit):
            yield batch[row_slice]


def slices_by_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Return consecutive slices, each under ``limit`` bytes excluding its last text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // limit, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(texts)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_utf8(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[bytes, np.ndarray]:
    """Add a prefix and suffix to each text, and return the concatenated UTF-8 bytes and offsets."""
    wrapped = pc.binary_join_element_wise(before, texts.cast(pa.string()), after, "")
    offsets = lengths_to_offsets(pc.binary_length(wrapped).to_numpy())
    return wrapped.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
