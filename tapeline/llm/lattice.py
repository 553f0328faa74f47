"""Vectorized forward-backward algorithm over all segmentations of words into subword pieces."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tapeline.llm.words import lengths_to_offsets, offsets_to_segment_ids, texts_to_utf8

# Longer words (e.g. in scripts without spaces) are scored as consecutive runs of at most this many bytes.
RUN_BYTES = 64

# Piece weights are scaled by e^10 per byte to avoid underflow. The factor is the same for every segmentation of a
# run and is removed afterwards. With probabilities of at least 1e-9, the sum stays within float64 range.
_SCALE_FACTOR = 10.0
_MIN_PROBABILITY = 1e-9
# Terminates each run. 0xFF never occurs in UTF-8, so no piece can match across a run boundary.
_SENTINEL_BYTE = 0xFF
_SUMS_PER_BLOCK = 1 << 16


@dataclass(frozen=True)
class _Lattice:
    """Segmentation lattice for a block of runs. ``steps`` holds (source, target, piece) edges in topological order."""

    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    def forward(self, weights: np.ndarray) -> np.ndarray:
        alpha = np.zeros((self.ends[-1] + 1, *weights.shape[1:]))
        alpha[self.starts] = 1
        for sources, targets, piece_ids in self.steps:
            alpha[targets] = alpha.take(targets, axis=0) + alpha.take(
                sources, axis=0
            ) * weights.take(piece_ids, axis=0)
        return alpha


class PieceTrie:
    """Byte trie for matching subword pieces. Every byte in the input words must itself be a piece."""

    def __init__(self, pieces: list[bytes]):
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._children = np.zeros((256, len(nodes)), np.min_scalar_type(len(nodes)))
        for prefix in prefixes[1:]:
            self._children[prefix[-1], nodes[prefix[:-1]]] = nodes[prefix]
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
        self._boosts = np.exp(
            _SCALE_FACTOR * np.array([min(len(piece), RUN_BYTES) for piece in pieces])
        )

    def log_likelihoods(self, words: pa.Array, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over segmentations, per column of ``probabilities``."""
        weights = probabilities.clip(min=_MIN_PROBABILITY) * self._boosts[:, None]
        totals = np.zeros((len(words), weights.shape[1]))
        for lattice in self._lattices(
            words, max(_SUMS_PER_BLOCK // weights.shape[1], 256)
        ):
            log_scales = _SCALE_FACTOR * (lattice.ends - lattice.starts)[:, None]
            np.add.at(
                totals,
                lattice.words,
                np.log(lattice.forward(weights)[lattice.ends]) - log_scales,
            )
        return totals

    def expected_uses(
        self, words: pa.Array, counts: np.ndarray, probabilities: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighting the words by ``counts``."""
        weights = probabilities.clip(min=_MIN_PROBABILITY) * self._boosts
        expected_counts = np.zeros(len(weights))
        for lattice in self._lattices(words, _SUMS_PER_BLOCK):
            alpha = lattice.forward(weights)
            node_counts = np.zeros_like(alpha)
            node_counts[lattice.ends] = counts[lattice.words]
            for sources, targets, piece_ids in reversed(lattice.steps):
                edge_counts = node_counts[targets] * (
                    alpha[sources] * weights[piece_ids] / alpha[targets]
                )
                node_counts[sources] += edge_counts
                np.add.at(expected_counts, piece_ids, edge_counts)
        return expected_counts

    def _lattices(self, words: pa.Array, runs_per_block: int) -> Iterator[_Lattice]:
        data, offsets = texts_to_utf8(words)
        first_runs = lengths_to_offsets(-(-np.diff(offsets) // RUN_BYTES))
        word_ids = offsets_to_segment_ids(first_runs)
        run_offsets = np.append(
            offsets[word_ids]
            + RUN_BYTES * (np.arange(len(word_ids)) - first_runs[word_ids]),
            len(data),
        )
        for first in range(0, len(word_ids), runs_per_block):
            block = run_offsets[first : first + runs_per_block + 1]
            delimited = np.insert(
                data[block[0] : block[-1]], block[1:] - block[0], _SENTINEL_BYTE
            )
            starts = block[:-1] - block[0] + np.arange(len(block) - 1)
            ends = starts + np.diff(block)
            steps = list(self._steps(delimited, starts, ends))
            yield _Lattice(
                word_ids[first : first + runs_per_block], starts, ends, steps
            )

    def _steps(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for offset in range((ends - starts).max()):
            sources = starts[starts + offset < ends] + offset
            nodes, length = np.zeros(len(sources), int), 0
            while len(sources):
                nodes = self._children[data[sources + length], nodes]
                sources = sources[nodes > 0]
                nodes = nodes[nodes > 0]
                length = length + 1
                piece_ids = self._piece_at[nodes]
                match_starts = sources[piece_ids >= 0]
                yield match_starts, match_starts + length, piece_ids[piece_ids >= 0]
