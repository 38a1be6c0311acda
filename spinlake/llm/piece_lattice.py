"""Subword segmentation lattices and the forward-backward algorithm.

A word's lattice has a node at each byte boundary and an edge for each piece that occurs in it. The
forward algorithm sums the probabilities of all paths in time linear in the number of edges. The
computation is vectorized across words and advances one byte position at a time.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from spinlake.llm.support.arrays import concat_utf8


class Vocabulary:
    """A trie of subword pieces. A space marks the start of a word and may only begin a piece.

    Every single byte is also a piece, so every word has at least one segmentation.
    """

    def __init__(self, pieces: Iterable[bytes]):
        single_bytes = {bytes([byte]) for byte in range(256)}
        self.pieces = sorted(
            single_bytes | {p for p in pieces if p and b" " not in p[1:]}
        )
        transitions: dict[int, int] = {}
        terminal_states = []
        for piece in self.pieces:
            state = 0
            for byte in piece:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            terminal_states.append(state)
        self._steps, self._targets = np.array(sorted(transitions.items())).T.copy()
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[terminal_states] = np.arange(len(terminal_states))

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattices for a batch of words by traversing the trie from all byte offsets at once."""
        raw, offsets = concat_utf8(words, before=" ")
        byte_values = np.frombuffer(raw + b" ", np.uint8)
        starts = np.arange(len(raw))
        ends = starts
        states = np.zeros_like(starts)
        edges = []
        while len(starts):
            lookup_keys = states << 8 | byte_values[ends]
            transition_idx = np.minimum(
                np.searchsorted(self._steps, lookup_keys), len(self._steps) - 1
            )
            matched = np.flatnonzero(self._steps[transition_idx] == lookup_keys)
            starts = starts[matched]
            ends = ends[matched] + 1
            states = self._targets[transition_idx[matched]]
            piece_ids = self._piece_at[states]
            edges.append(
                np.stack([starts, ends, piece_ids]).compress(piece_ids >= 0, axis=1)
            )
        starts, ends, piece_ids = np.concatenate(edges, axis=1)
        word_ids = np.repeat(np.arange(len(words)), np.diff(offsets))[starts]
        # A word of n bytes has n + 1 nodes, so each word shifts subsequent node indices by one.
        bounds = offsets + np.arange(len(offsets))
        return Lattice(
            starts + word_ids,
            ends + word_ids,
            piece_ids,
            word_ids,
            bounds[:-1],
            bounds[1:] - 1,
        )


@dataclass(frozen=True)
class Lattice:
    """An edge list (source, target, piece and word), plus the first and last node of each word."""

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    words: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood over all segmentations, per column of piece log-probabilities."""
        log_weights = log_probabilities[self.pieces]
        return self._sum_paths(self.sources, self.targets, self.firsts, log_weights)[
            self.lasts
        ]

    def edge_posteriors(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a word's segmentation uses each edge."""
        forward = self._sum_paths(self.sources, self.targets, self.firsts, log_weights)
        backward = self._sum_paths(self.targets, self.sources, self.lasts, log_weights)
        log_joint = forward[self.sources] + log_weights + backward[self.targets]
        return np.exp(log_joint - forward[self.lasts][self.words])

    def _sum_paths(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        origins: np.ndarray,
        log_weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths to each node from its word's origin node."""
        num_nodes = self.lasts[-1] + 1
        distance = np.abs(targets - origins[self.words])
        order = np.argsort(distance * num_nodes + targets)
        sources, targets, log_weights, distance = (
            array[order] for array in (sources, targets, log_weights, distance)
        )
        edge_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        level_offsets = np.flatnonzero(
            np.diff(distance[edge_offsets[:-1]], prepend=0, append=0)
        )

        log_sums = np.zeros((num_nodes, *log_weights.shape[1:]))
        for start, stop in pairwise(level_offsets.tolist()):
            edge_starts = edge_offsets[start:stop]
            edges = slice(edge_starts[0], edge_offsets[stop])
            incoming_scores = log_sums[sources[edges]] + log_weights[edges]
            log_sums[targets[edge_starts]] = np.logaddexp.reduceat(
                incoming_scores, edge_starts - edge_starts[0]
            )
        return log_sums
