"""A log-frequency Bloom filter (Talbot and Osborne, ACL 2007).

A count is quantised to a level on a logarithmic scale, and the pairs (key, 1) to (key, level) are inserted.
A lookup probes successive levels until one is missing. It never underestimates the level, and the probability of
overestimating is multiplied by the false positive rate (about 1%) for each additional level.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from tapeline.llm.words import mix64

BITS_PER_ENTRY = 12
_BITS_PER_PROBE = 5

# Minimum count for each level, starting at level 0: 0, 1, 2, 3, 5, 8, 12, growing by about 1.5x per level.
LEVEL_MIN_COUNTS = np.array(
    [0, *accumulate(range(100), lambda count, _: count + (count + 1) // 2, initial=1)]
)
_LEVEL_COUNT_ESTIMATES = np.sqrt(LEVEL_MIN_COUNTS[:-1] * (LEVEL_MIN_COUNTS[1:] - 1.0))

# All bits of an entry share one 64-bit word, within this many words of an offset that increases with the key. A key range
# therefore maps to a word range, so tasks can build the filter in segments and sorted probes have good cache locality.
_PROBE_RANGE = 256


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(LEVEL_MIN_COUNTS, counts, "right") - 1


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Estimate each level's count as the geometric mean of its minimum and maximum counts."""
    return _LEVEL_COUNT_ESTIMATES[levels]


def filter_size_in_words(num_entries: int) -> int:
    """Return the filter size in 64-bit words, where ``num_entries`` is the sum of all keys' levels."""
    return num_entries * BITS_PER_ENTRY // 64 + _PROBE_RANGE + 1


def iter_entry_bits(
    keys: np.ndarray, levels: np.ndarray, num_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each level, the word indices and bitmasks that the keys set in a filter of ``num_words`` words."""
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        yield _probe(keys, level, num_words)


@dataclass(frozen=True)
class LogFrequencyFilter:
    words: np.ndarray

    def levels(self, keys: np.ndarray, max_levels: np.ndarray) -> np.ndarray:
        """Look up each key's level, probing no higher than its known upper bound in ``max_levels``."""
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.flatnonzero(max_levels)
        level = 1
        while len(active_indices):
            word_indices, masks = _probe(keys[active_indices], level, len(self.words))
            active_indices = active_indices[self.words[word_indices] & masks == masks]
            levels[active_indices] = level
            active_indices = active_indices[max_levels[active_indices] > level]
            level = level + 1
        return levels


def _probe(
    keys: np.ndarray, level: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys + level)
    word_indices = ((keys >> 32) * (num_words - _PROBE_RANGE) >> 32) + (
        hashes >> 32 & _PROBE_RANGE - 1
    )
    masks = np.zeros_like(keys)
    for shift in range(0, 6 * _BITS_PER_PROBE, 6):
        masks |= 1 << (hashes >> shift & 63)
    return word_indices.view(np.int64), masks
