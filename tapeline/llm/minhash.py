"""Executor-side helpers for the Jaccard join: word n-gram sets, MinHash LSH bands and exact verification."""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tapeline.llm.words import (
    Words,
    extend_ngram_hashes,
    list_array,
    mix64,
    ngram_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sorted_distinct,
)

_COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Two sets are a candidate pair if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Self:
        """Choose the most rows per band (fewest false positives) that still achieve ``recall`` at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {threshold}."
        )

    def chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become a candidate pair."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return sorted, distinct hashes of each text's lowercased word n-grams. Short non-empty texts are padded to ``n``."""
    words = Words.split(pc.utf8_lower(texts))
    lengths = np.diff(words.offsets)
    padding = np.where(lengths > 0, (n - lengths).clip(min=0), 0)
    tokens = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    hashes, text_ids = ngram_hashes(tokens, lengths_to_offsets(lengths + padding), n)
    return [
        sorted_distinct(hashes[a:b])
        for a, b in pairwise(np.searchsorted(text_ids, np.arange(len(texts) + 1)))
    ]


def sketches(texts: pa.Array, n: int, banding: LshBanding) -> pa.StructArray:
    """Return each text's n-gram set ``size``, 128-bit ``fingerprint`` and LSH ``bands``. Empty sets have no bands."""
    sets = ngram_sets(texts, n)
    sizes = np.array([len(ngrams) for ngrams in sets], np.int64)
    hashes = mix64(np.concatenate(sets)).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    # The hashes are already well mixed, so multiplying by an odd number is a sufficient permutation.
    multipliers = (
        mix64(np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    bands = np.tile(np.arange(banding.bands, dtype=np.uint64), (len(starts), 1))
    permuted = np.empty_like(hashes)
    for row in multipliers.reshape(banding.rows, banding.bands):
        minhashes = [
            np.minimum.reduceat(np.multiply(hashes, multiplier, out=permuted), starts)
            for multiplier in row
        ]
        bands = extend_ngram_hashes(bands, np.column_stack(minhashes))
    fingerprints = pa.array(
        [xxhash.xxh3_128_digest(ngrams.tobytes()) for ngrams in sets], pa.binary()
    )
    band_lists = list_array(
        lengths_to_offsets(sizes > 0) * banding.bands, bands.ravel().view(np.int64)
    )
    return pa.StructArray.from_arrays(
        [sizes, fingerprints, band_lists], ["size", "fingerprint", "bands"]
    )


def are_similar(
    texts: pa.Array, others: pa.Array, n: int, threshold: float
) -> pa.Array:
    """Check row by row whether ``texts`` and ``others`` have a Jaccard similarity of at least ``threshold``."""
    encoded = others.dictionary_encode()
    other_sets = ngram_sets(encoded.dictionary, n)
    pairs = zip(
        ngram_sets(texts, n), (other_sets[code] for code in encoded.indices.to_numpy())
    )
    is_similar = [
        _meets_jaccard_threshold(
            len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b), threshold
        )
        for a, b in pairs
    ]
    return pa.array(is_similar, pa.bool_())


def verify_candidate_pairs(
    sets: list[np.ndarray],
    bands: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return the symmetric adjacency matrix of pairs that share a band and meet the Jaccard threshold.

    ``left`` and ``right`` are boolean masks over ``sets`` that select the two sides to compare.
    """
    is_candidate = np.zeros((left.sum(), right.sum()), bool)
    for band in bands.T:
        is_candidate |= band[left, None] == band[right]
    sizes = np.array([len(ngrams) for ngrams in sets])
    adjacency = np.zeros((len(sets), len(sets)), bool)
    is_similar = _meets_jaccard_threshold(
        _intersection_sizes(sets, left, right),
        sizes[left, None] + sizes[right],
        threshold,
    )
    adjacency[np.ix_(left, right)] = is_candidate & is_similar
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying indicator matrices of n-grams that occur more than once."""
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    is_duplicate = np.append(False, np.diff(hashes[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    rows = offsets_to_segment_ids(lengths_to_offsets([len(ngrams) for ngrams in sets]))[
        order[is_shared]
    ]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    overlaps = np.zeros((left.sum(), right.sum()))
    block_starts = np.flatnonzero(np.diff(columns // _COLUMNS_PER_PRODUCT, prepend=-1))
    for start, stop in pairwise([*block_starts, len(columns)]):
        indicators = np.zeros(
            (len(sets), columns[stop - 1] - columns[start] + 1), np.float32
        )
        indicators[rows[start:stop], columns[start:stop] - columns[start]] = 1
        overlaps += indicators[left] @ indicators[right].T
    return overlaps


def _meets_jaccard_threshold(
    overlap: np.ndarray | int, total_size: np.ndarray | int, threshold: float
) -> np.ndarray | bool:
    return overlap / (total_size - overlap) >= threshold
