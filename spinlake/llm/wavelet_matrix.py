"""Wavelet matrix (Claude and Navarro, SPIRE 2012): an id sequence stored as searchable bit planes.

Plane 0 holds the most significant bit of every id. The ids are then stably partitioned by that bit,
zeros first, and plane 1 holds their next bit in the new order, and so on. Counting bits (*rank*)
maps a position down through the planes, and finding the n-th bit (*select*) maps it back up.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np

from spinlake.llm.support.arrays import lengths_to_offsets

_WORD = np.dtype("<u8")
_WORD_BITS = 64
_BLOCK_WORDS = 8
_BLOCK_BITS = _BLOCK_WORDS * _WORD_BITS
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(_WORD_BITS + 1)], _WORD)
_CHUNK_SIZE = 1 << 16


class BitPlane:
    """A bit vector stored in 512-bit blocks, with the cumulative popcount before each block."""

    def __init__(self, packed: np.ndarray, size: int):
        self._blocks = packed.view(_WORD).reshape(-1, _BLOCK_WORDS)
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )
        self.zeros = size - int(self._ones_before[-1])

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self._blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(
            bit_offset[:, None] - np.arange(0, _BLOCK_BITS, _WORD_BITS), 0, _WORD_BITS
        )
        ones = np.bitwise_count(self._blocks[block] & _LOW_BIT_MASKS[mask_widths])
        return self._ones_before[block] + ones.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` at each zero-based rank."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        block = np.searchsorted(block_ranks, ranks, side="right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        word_index, ranks = _locate_ranks(
            np.bitwise_count(words), ranks - block_ranks[block]
        )
        selected_words = np.take_along_axis(words, word_index[:, None], axis=1)
        bit_offset, _ = _locate_ranks(
            np.unpackbits(selected_words.view(np.uint8), axis=1, bitorder="little"),
            ranks,
        )
        return block * _BLOCK_BITS + word_index * _WORD_BITS + bit_offset

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bits to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ``size`` ids, with one row of ``packed`` bytes per bit of the largest id."""

    size: int
    packed: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build the matrix from a sequence of unsigned ids."""
        size, max_id = len(ids), int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        packed = np.zeros((max_id.bit_length(), cls.plane_bytes(size)), np.uint8)
        for plane, shift in zip(packed, reversed(range(len(packed)))):
            ones = ids & (1 << shift) != 0
            plane[: -(-size // 8)] = np.packbits(ones, bitorder="little")
            mask_chunks = product((~ones, ones), _chunk_slices(size))
            ids = np.concatenate(
                [ids[chunk].compress(mask[chunk]) for mask, chunk in mask_chunks]
            )
        return cls(size, packed)

    @staticmethod
    def plane_bytes(size: int) -> int:
        """Return the bytes per plane, padded to whole blocks that cover position ``size`` too."""
        return (size // _BLOCK_BITS + 1) * _BLOCK_BITS // 8

    def decode(self) -> np.ndarray:
        """Decode all ids in order. Inverting the partitioning is much faster than ``access``."""
        ids = np.zeros(self.size, np.min_scalar_type((1 << len(self.packed)) - 1))
        for shift, plane in enumerate(self.packed[::-1]):
            ones = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            partitioned = ids
            ids = np.empty_like(ids)
            offset = 0
            partitioned[self.size - np.count_nonzero(ones) :] |= 1 << shift
            for mask, chunk in product((~ones, ones), _chunk_slices(self.size)):
                indices = np.flatnonzero(mask[chunk])
                ids[chunk][indices] = partitioned[offset : offset + len(indices)]
                offset += len(indices)
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        if len(positions) > _CHUNK_SIZE:
            return np.concatenate(
                [
                    self.access(positions[chunk])
                    for chunk in _chunk_slices(len(positions))
                ]
            )
        ids = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.bits(positions)
            ids, positions = ids << 1 | bits, plane.descend(positions, bits)
        return ids

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of an id in the range ``[start, stop)``."""
        return len(
            self._run_at_bottom(token, start, self.size if stop is None else stop)
        )

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of an id in ascending order."""
        run = self._run_at_bottom(token, 0, self.size)
        result = np.arange(run.start, run.stop)
        for positions in (result[chunk] for chunk in _chunk_slices(len(result))):
            for shift, plane in enumerate(reversed(self._planes)):
                bit = token >> shift & 1
                positions[:] = plane.select(bit, positions - bit * plane.zeros)
        return result

    @cached_property
    def _planes(self) -> list[BitPlane]:
        return [BitPlane(plane, self.size) for plane in self.packed]

    def _run_at_bottom(self, token: int, start: int, stop: int) -> range:
        """Return the range that an id's occurrences in ``[start, stop)`` map to at the last level.

        After the last plane, equal ids are contiguous and keep their original order.
        """
        if token >> len(self.packed):
            return range(0)
        bounds = np.array([start, stop])
        for plane, shift in zip(self._planes, reversed(range(len(self.packed)))):
            bounds = plane.descend(bounds, token >> shift & 1)
        return range(*bounds)


def _chunk_slices(size: int) -> list[slice]:
    """Return slices that split an array into chunks small enough for the CPU cache."""
    return [
        slice(start, start + _CHUNK_SIZE) for start in range(0, size or 1, _CHUNK_SIZE)
    ]


def _locate_ranks(
    counts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of counts, return the column containing its rank and the rank within it."""
    preceding = np.cumsum(counts, axis=1, dtype=np.int16) <= ranks[:, None]
    return preceding.sum(axis=1), ranks - (counts * preceding).sum(
        axis=1, dtype=np.int64
    )
