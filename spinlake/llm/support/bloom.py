"""A bounded-size Bloom filter that lets tasks skip rows a downstream join would drop."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CELLS = 1 << 22

# The lowest four 6-bit groups of a hash select the bits to set; the next bits select the cell.
_BIT_SHIFTS = (0, 6, 12, 18)
_CELL_SHIFT = 24


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes that allows false positives but no false negatives.

    It uses at most 32 MiB regardless of the number of hashes. Beyond a few tens of millions the
    false positive rate rises, which affects performance but not results.
    """

    cells: Broadcast

    @classmethod
    def of(cls, df: DataFrame, hash_col: Column) -> BloomFilter:
        """Build a filter from a uniformly distributed long column of a materialized DataFrame."""
        num_cells = min(MAX_CELLS, 1 << max(10, df.count().bit_length()))
        one = F.lit(1).cast("long")
        bit_positions = (
            F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
            for shift in _BIT_SHIFTS
        )
        bit_masks = (
            F.call_function("shiftleft", one, position) for position in bit_positions
        )
        nonzero_cells = (
            df.groupBy(F.shiftright(hash_col, _CELL_SHIFT).bitwiseAND(num_cells - 1))
            .agg(F.bit_or(reduce(lambda a, b: a.bitwiseOR(b), bit_masks)))
            .toArrow()
        )
        cells = np.zeros(num_cells, np.int64)
        cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(cells))

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Test each signed 64-bit hash for membership. False means it is definitely absent."""
        cells = self.cells.value
        bit_masks = reduce(
            np.bitwise_or, (1 << ((hashes >> shift) & 63) for shift in _BIT_SHIFTS)
        )
        return (
            cells[(hashes >> _CELL_SHIFT) & (len(cells) - 1)] & bit_masks == bit_masks
        )
