"""Flat-array representation of the words in a slice of texts, and 64-bit n-gram hashing."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace."""
        return cls.of(pc.ascii_split_whitespace(texts))

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> Self:
        """Build from one list of words per text, dropping empty strings."""
        flat_words = word_lists.flatten()
        is_nonempty = pc.binary_length(flat_words).to_numpy() > 0
        encoded = flat_words.filter(is_nonempty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_nonempty)[list_offsets(word_lists)],
        )

    @property
    def text_count(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across tasks."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest,
            self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]


class WordEncoder:
    """Encodes texts to token ids word by word, calling ``encode`` only on cache misses."""

    def __init__(
        self, encode: Callable[[list[str]], list[list[int]]], capacity: int = 1_000_000
    ):
        self._encode = encode
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def __call__(self, words: Words) -> pa.ListArray:
        token_ids = self._look_up(words.vocabulary.cast(pa.string())).take(words.codes)
        return list_array(list_offsets(token_ids)[words.offsets], token_ids.flatten())

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        vocab_indices = pc.index_in(self._words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()
        uncached = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        batches = (
            uncached[start : start + 4096].to_numpy(zero_copy_only=False)
            for start in range(0, len(uncached), 4096)
        )
        self._words = pa.concat_arrays([self._words, uncached])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    pa.array(self._encode(batch.tolist()), TOKEN_IDS_TYPE)
                    for batch in batches
                ),
            ]
        )
        token_ids = self._ids.take(cache_indices)
        if len(self._words) > self._capacity:
            self._words, self._ids = vocabulary, token_ids
        return token_ids


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def extend_ngram_hashes(prefix_hashes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the hash of each n-gram after appending one token."""
    return mix64(prefix_hashes + 1) + tokens


def ngram_hashes(
    tokens: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram that doesn't cross a text boundary."""
    count = max(len(tokens) - n + 1, 0)
    hashes = tokens[:count]
    for shift in range(1, n):
        hashes = extend_ngram_hashes(hashes, tokens[shift : shift + count])
    text_indices = offsets_to_segment_ids(offsets)
    within_text = text_indices[:count] == text_indices[n - 1 : n - 1 + count]
    return hashes[within_text], text_indices[:count][within_text]


def feature_sets(
    ngrams: list[tuple[np.ndarray, np.ndarray]], text_count: int, bits: int
) -> pa.ListArray:
    """Return each text's distinct n-gram features, hashed to ``bits`` bits, from :func:`ngram_hashes` results."""
    pairs = np.concatenate(
        [
            text_indices << bits | (mix64(hashes) >> (64 - bits)).view(np.int64)
            for hashes, text_indices in ngrams
        ]
    )
    pairs = sorted_distinct(pairs)
    offsets = np.searchsorted(pairs, np.arange(text_count + 1) << bits)
    return list_array(offsets, (pairs & ((1 << bits) - 1)).astype(np.int32))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. For integers, this is many times faster than the hash-based ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    return np.bincount(
        offsets_to_segment_ids(offsets), values, len(offsets) - 1
    ).astype(np.float64)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists within ``lists.flatten()``."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def texts_to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their byte offsets."""
    joined = pc.binary_join(list_array([0, len(texts)], texts.cast(pa.binary())), b"")[
        0
    ]
    return np.frombuffer(joined.as_buffer(), np.uint8), lengths_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def utf8_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. This is the inverse of :func:`texts_to_utf8`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
