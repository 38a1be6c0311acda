"""Shingle sets, bottom-k sketches, and similarity comparison within a small block.

A single hash function maps shingles to 64-bit integers, and a set's sketch is its k smallest
hashes. The k smallest values across two sketches are a uniform sample of the sets' union, so the
fraction present in both sketches estimates the Jaccard similarity (Broder, "On the Resemblance and
Containment of Documents", 1997).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from spinlake.llm.support.arrays import lengths_to_offsets
from spinlake.llm.support.words import WordBatch, build_normalization_table

BITMAP_BITS = 512

_NORMALIZATION_TABLE = build_normalization_table(r"[\x20\x09-\x0D]")
_PADDING = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their word shingles is at least ``percent``.

    Sketches prune a pair only if their estimate is more than ``deviations`` standard deviations
    below the threshold. With the defaults, that happens to fewer than one in five million pairs
    exactly at the threshold, and never to sets of under 170 shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    deviations: float = 5.5

    def __post_init__(self):
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"{self} is out of range.")

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap in a pair's union sketch for a set of this size to match."""
        k = self.sketch_size
        threshold = self.percent / 100
        min_intersection = F.ceil(size * self.percent / 100)
        max_difference = F.floor(size * (100 - self.percent) / self.percent)
        # The sketch is drawn without replacement from a union of at most size / threshold shingles.
        variance = (
            k
            * threshold
            * (1 - threshold)
            * F.greatest(1 - k * threshold / size, F.lit(0.0))
        )
        max_sampled_difference = F.ceil(
            k * (1 - threshold) + self.deviations * F.sqrt(variance)
        )
        overlap = F.least(
            min_intersection, k - F.least(max_difference, max_sampled_difference)
        )
        return F.greatest(overlap, F.lit(1))

    def sizes_fit(self, size_a, size_b):
        """Check whether two set sizes allow a match (length filter). Accepts columns or arrays."""
        return (100 * size_a >= self.percent * size_b) & (
            100 * size_b >= self.percent * size_a
        )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted, distinct shingle hashes per text. Under ``width`` words form one shingle."""
    words = WordBatch.of(texts, _NORMALIZATION_TABLE)
    hashes = words.gram_hashes(width).view(np.int64)
    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    sets = []
    for start, count in zip(words.offsets.tolist(), shingle_counts.tolist()):
        values = np.sort(hashes[start : start + count])
        distinct_mask = np.ones(count, bool)
        distinct_mask[1:] = values[1:] != values[:-1]
        sets.append(values[distinct_mask])
    return sets


def build_sketch_bitmaps(sketches: Sequence[np.ndarray]) -> list[bytes]:
    """Build a bitmap for each sketch by setting one bit per value.

    The Hamming distance of two bitmaps is at most the number of values their sketches differ in.
    """
    bits = np.zeros((len(sketches), BITMAP_BITS), bool)
    sketch_ids = np.repeat(
        np.arange(len(sketches)), [len(sketch) for sketch in sketches]
    )
    bits[sketch_ids, np.concatenate(sketches) % BITMAP_BITS] = True
    return [row.tobytes() for row in np.packbits(bits, axis=1)]


def merge_similar_sets(
    sets: Sequence[np.ndarray],
    min_overlaps: np.ndarray,
    labels: np.ndarray,
    num_probes: int,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Compare the first ``num_probes`` sets with all sets, merging matches under the lowest label.

    Sets that already share a label are skipped, so a block of near-duplicates takes about one exact
    comparison per member.
    """
    sizes = np.array([len(values) for values in sets])
    sketches = np.full((len(sets), similarity.sketch_size), _PADDING)
    for sketch, values in zip(sketches, sets):
        sketch[: len(values)] = values[: len(sketch)]
    required_overlap = np.maximum.outer(min_overlaps[:num_probes], min_overlaps)
    size_compatible = similarity.sizes_fit(sizes[:num_probes, None], sizes)
    is_candidate = np.triu(
        size_compatible
        & (_count_sketch_overlaps(sketches, num_probes) >= required_overlap),
        1,
    )

    labels = labels.copy()
    for probe in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[probe] & (labels != labels[probe]))
        candidates = candidates[
            count_shared_bottom_k(sketches[probe], sketches[candidates])
            >= required_overlap[probe, candidates]
        ]
        if len(candidates):
            intersection_sizes = _intersection_sizes(
                sets[probe], [sets[i] for i in candidates]
            )
            union_sizes = sizes[probe] + sizes[candidates] - intersection_sizes
            matched_labels = labels[
                [
                    probe,
                    *candidates[
                        100 * intersection_sizes >= similarity.percent * union_sizes
                    ],
                ]
            ]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels


def count_shared_bottom_k(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Count the values each candidate shares with ``sketch`` among their union's k smallest."""
    k = len(sketch)
    positions = np.searchsorted(sketch, candidates)
    in_both = (sketch[np.minimum(positions, k - 1)] == candidates) & (
        candidates != _PADDING
    )
    union_rank = positions + np.arange(k) - (np.cumsum(in_both, axis=1) - in_both)
    return (in_both & (union_rank < k)).sum(axis=1)


def _count_sketch_overlaps(sketches: np.ndarray, num_probes: int) -> np.ndarray:
    """Count the values that each of the first ``num_probes`` sketches shares with every sketch."""
    rows, cols = np.nonzero(sketches != _PADDING)
    _, value_ids, counts = np.unique(
        sketches[rows, cols], return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    incidence = np.zeros((len(sketches), is_shared.sum()), np.float32)
    incidence[
        rows[is_shared[value_ids]],
        (np.cumsum(is_shared) - 1)[value_ids[is_shared[value_ids]]],
    ] = 1
    return incidence[:num_probes] @ incidence.T


def _intersection_sizes(
    values: np.ndarray, candidates: Sequence[np.ndarray]
) -> np.ndarray:
    flattened = np.concatenate(candidates)
    is_shared = (
        values[np.minimum(np.searchsorted(values, flattened), len(values) - 1)]
        == flattened
    )
    starts = lengths_to_offsets(np.array([len(candidate) for candidate in candidates]))[
        :-1
    ]
    return np.add.reduceat(is_shared, starts, dtype=np.int64)
