"""An n-gram language model whose counts are held in a log-frequency Bloom filter.

The filter takes about two bytes per n-gram. It is broadcast, and texts are scored in the tasks that read them.
Its size is bounded: where the corpus has more n-grams than fit, it holds the frequent ones. Distinct texts are
then gathered into bundles, each of which fetches its rare n-grams from the table of counts. None is pruned either way.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm import bloom
from tapeline.llm.corpus import sanitize_text
from tapeline.llm.ngram_counts import (
    NgramCounts,
    Tokens,
    count_ngrams,
    count_text_bytes,
    unpack_runs,
)
from tapeline.llm.tasks import map_groups, map_slices, map_values
from tapeline.llm.words import (
    list_array,
    list_offsets,
    lengths_to_offsets,
    sorted_distinct,
    segment_sums,
)
from tapeline.scratch import materialize

MAX_FILTER_BYTES = 128 << 20
MAX_BROADCAST_WORDS = 1_000_000
# Additive smoothing pseudocount for every word, including the unknown word.
WORD_PRIOR = 0.1
# Weight of the lower-order estimate, expressed as a number of observations.
CONTEXT_PRIOR = 1000.0

_PAGE_WORDS = 1 << 14
# Scoring tasks also hold the filter in memory, so they process less text at a time than other tasks.
_SCORED_BYTES = 1 << 20
_SCORE_SCHEMA = (
    "struct<n_tokens: long, total: double, rare: array<long>, score: double>"
)


@dataclass(frozen=True)
class Estimator:
    """Model state needed by scoring tasks. The filter stores the n-grams at ``least_level`` and above."""

    filter: bloom.LogFrequencyFilter
    least_level: int
    order: int
    tokens: int
    vocabulary: int
    context_prior: float

    def log_probabilities(
        self, tokens: Tokens, fetched_levels: pa.Array | None = None
    ) -> np.ndarray:
        """Return each text's log10 probability, using P(w | h) = (c(h w) + prior * P(w | h[1:])) / (c(h) + prior).

        ``fetched_levels`` holds the levels of the :meth:`absent_ngrams`. If omitted, they are treated as unseen.
        """
        absent_ngrams = (
            None if fetched_levels is None else pa.array(self.absent_ngrams(tokens))
        )

        def lookup_levels(ngrams: np.ndarray, max_levels: np.ndarray) -> np.ndarray:
            levels = self._probe(ngrams, max_levels)
            if fetched_levels is None:
                return levels
            return pc.coalesce(
                fetched_levels.take(pc.index_in(ngrams, absent_ngrams)).cast(
                    pa.uint8()
                ),
                levels,
            ).to_numpy()

        levels = lookup_levels(
            tokens.hashes,
            np.full(len(tokens.hashes), bloom.quantize_counts(self.tokens), np.uint8),
        )
        probabilities = word_probabilities(
            bloom.dequantize_levels(levels).clip(max=self.tokens),
            self.tokens,
            self.vocabulary,
        )
        for ngrams, is_valid in tokens.ngrams(self.order)[1:]:
            # An n-gram is no more frequent than its prefix or suffix. This bound saves probes and removes most false positives.
            context_levels = np.roll(levels, 1) * is_valid
            levels = (
                lookup_levels(ngrams, np.minimum(context_levels, levels)) * is_valid
            )
            smoothed_counts = (
                bloom.dequantize_levels(levels) + self.context_prior * probabilities
            )
            probabilities = smoothed_counts / (
                bloom.dequantize_levels(context_levels) + self.context_prior
            )
        return segment_sums(np.log10(probabilities), tokens.offsets)

    def absent_ngrams(self, tokens: Tokens) -> np.ndarray:
        """Return the sorted, distinct n-grams that are missing from the filter."""
        unique_ngrams = sorted_distinct(
            np.concatenate(
                [ngrams[is_valid] for ngrams, is_valid in tokens.ngrams(self.order)]
            )
        )
        return unique_ngrams[
            self.filter.levels(
                unique_ngrams, np.full(len(unique_ngrams), self.least_level)
            )
            < self.least_level
        ]

    def _probe(self, ngrams: np.ndarray, max_levels: np.ndarray) -> np.ndarray:
        unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
        upper_bounds = np.zeros(len(unique_ngrams), np.uint8)
        np.maximum.at(upper_bounds, inverse_indices, max_levels)
        levels = self.filter.levels(unique_ngrams, upper_bounds)
        return (levels * (levels >= self.least_level))[inverse_indices]


@dataclass(frozen=True)
class BloomLanguageModel:
    counts: NgramCounts
    estimator: Broadcast


def train(
    docs: DataFrame,
    *,
    order: int = 2,
    context_prior: float = CONTEXT_PRIOR,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> BloomLanguageModel:
    """Count the n-grams in all documents, then build and broadcast the Bloom filter."""
    counts = count_ngrams(docs, order)
    entries_by_level = counts.census.sum(axis=0) * np.arange(counts.census.shape[1])
    min_level = _find_min_fitting_level(
        entries_by_level, max_filter_bytes * 8 // bloom.BITS_PER_ENTRY
    )
    bloom_filter = _build_filter(
        counts,
        min_level,
        bloom.filter_size_in_words(int(entries_by_level[min_level:].sum())),
    )
    estimator = Estimator(
        bloom_filter, min_level, order, counts.tokens, counts.vocabulary, context_prior
    )
    return BloomLanguageModel(
        counts, docs.sparkSession.sparkContext.broadcast(estimator)
    )


def score(
    docs: DataFrame,
    model: BloomLanguageModel,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``score`` (log10 probability), ``n_known`` and ``unigram_score`` for each row.

    The last two use exact counts: ``n_known`` is the number of tokens seen in training, and ``unigram_score`` is the
    log10 probability without context, a baseline for measuring what the n-grams add. Null or empty text has only an
    end-of-text token. Duplicate rows get identical scores, and other columns are ignored. A model trained on an
    empty table scores every text 0.
    """
    counts, estimator = model.counts, model.estimator
    min_count = int(
        bloom.LEVEL_MIN_COUNTS[
            _find_min_fitting_level(counts.census[0], max_broadcast_words)
        ]
    )
    score_words = _build_frequent_word_scorer(counts, min_count)

    def score_slice(
        texts: pa.Array, fetched_levels: pa.Array | None = None
    ) -> pa.StructArray:
        tokens = Tokens.of(texts)
        columns = score_words(tokens) | {
            "score": estimator.value.log_probabilities(tokens, fetched_levels)
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    if estimator.value.least_level == 1:
        scores_col = map_values(
            score_slice, _SCORE_SCHEMA, sanitize_text(), slice_length=_SCORED_BYTES
        )
        scored = docs.select("doc_id", scores_col.alias("found"))
    else:
        scored = _score_in_bundles(docs, model, score_slice)
    scored = materialize(
        scored.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "found.*"
        ),
        "scores",
    )

    rare_counts = materialize(counts.rows(1, below=min_count), "rare-words")
    rare_words = scored.select("row", F.explode("rare").alias("ngram")).join(
        rare_counts, "ngram"
    )
    log_prob_gain = F.sum(F.log10(1 + F.col("count") / WORD_PRIOR))
    rare_word_corrections = rare_words.groupBy("row").agg(
        F.count("*").alias("found"), log_prob_gain.alias("gain")
    )
    base_scores = scored.withColumn(
        "n_frequent", F.col("n_tokens") - F.size("rare")
    ).drop("rare")
    return base_scores.join(rare_word_corrections, "row", "left").select(
        *("doc_id", "n_tokens", "score"),
        (F.col("n_frequent") + F.zeroifnull("found")).alias("n_known"),
        (F.col("total") + F.zeroifnull("gain")).alias("unigram_score"),
    )


def word_probabilities(counts: np.ndarray, tokens: int, vocabulary: int) -> np.ndarray:
    return (counts + WORD_PRIOR) / (tokens + WORD_PRIOR * (vocabulary + 1))


def _find_min_fitting_level(level_sizes: np.ndarray, capacity: int) -> int:
    """Return the lowest level, at least 1, that fits within ``capacity`` together with all higher levels."""
    return max(1, int((np.cumsum(level_sizes[::-1]) > capacity).sum()))


def _build_filter(
    counts: NgramCounts, min_level: int, size: int
) -> bloom.LogFrequencyFilter:
    """Build partial filters on the executors and merge them by page with bitwise OR. Only the result is collected."""

    def build_partial_pages(keys: pa.Array, frequencies: pa.Array) -> pa.RecordBatch:
        keys, frequencies = unpack_runs(keys, frequencies)
        levels = bloom.quantize_counts(frequencies)
        pages = {}
        for word_indices, bits in bloom.iter_entry_bits(
            keys, levels * (levels >= min_level), size
        ):
            page_ids = word_indices // _PAGE_WORDS
            for page in np.flatnonzero(np.bincount(page_ids)):
                words = pages.setdefault(page, np.zeros(_PAGE_WORDS, np.uint64))
                np.bitwise_or.at(
                    words,
                    word_indices[page_ids == page] % _PAGE_WORDS,
                    bits[page_ids == page],
                )
        packed = pa.array([words.tobytes() for words in pages.values()], pa.binary())
        return pa.record_batch(
            {"page": pa.array(list(pages), pa.int64()), "words": packed}
        )

    def merge_pages(partial_pages: pa.Table) -> pa.Table:
        words = np.bitwise_or.reduce(
            [
                np.frombuffer(part.as_buffer(), np.uint64)
                for part in partial_pages["words"]
            ]
        )
        return pa.table({"page": partial_pages["page"][:1], "words": [words.tobytes()]})

    schema = "page long, words binary"
    merged_pages = map_groups(
        map_slices(counts.table.select("keys", "counts"), build_partial_pages, schema),
        ["page"],
        merge_pages,
        schema,
    )
    pages = np.zeros((size // _PAGE_WORDS + 1, _PAGE_WORDS), np.uint64)
    for page, words in materialize(merged_pages, "filter").toLocalIterator():
        pages[page] = np.frombuffer(words, np.uint64)
    return bloom.LogFrequencyFilter(pages.ravel()[:size])


def _score_in_bundles(
    docs: DataFrame, model: BloomLanguageModel, score_slice: Callable[..., pa.Array]
) -> DataFrame:
    """Return each row's ``doc_id`` and score struct (``found``). Texts are deduplicated to avoid skewed bundles."""
    estimator = model.estimator
    total_bytes = count_text_bytes(docs)
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    bundle_id = F.pmod(
        F.xxhash64("text"), F.lit(total_bytes // _SCORED_BYTES + 1)
    ).alias("bundle")
    bundles = texts.groupBy(bundle_id).agg(F.collect_set("text").alias("texts"))
    bundles = model.counts.fetch_levels(
        bundles, lambda tokens: estimator.value.absent_ngrams(tokens), total_bytes
    )

    def score_bundles(
        text_lists: pa.ListArray, level_lists: pa.ListArray
    ) -> pa.ListArray:
        bundle_scores = [
            score_slice(bundle_texts.values, levels.values)
            for bundle_texts, levels in zip(text_lists, level_lists)
        ]
        return list_array(list_offsets(text_lists), pa.concat_arrays(bundle_scores))

    digests = F.transform("texts", lambda text: F.sha2(text, 256)).alias("digest")
    scores_col = map_values(
        score_bundles, f"array<{_SCORE_SCHEMA}>", "texts", "levels"
    ).alias("found")
    scores_by_text = bundles.select(digests, scores_col).select(
        F.inline(F.arrays_zip("digest", "found"))
    )
    return texts.withColumn("digest", F.sha2("text", 256)).join(
        materialize(scores_by_text, "text-scores"), "digest"
    )


def _build_frequent_word_scorer(
    counts: NgramCounts, min_count: int
) -> Callable[[Tokens], dict]:
    """Build a unigram scorer that treats words below ``min_count`` as unknown and lists them in ``rare``."""
    frequent_words = counts.rows(1, least=min_count).toArrow().sort_by("ngram")
    # Append a zero-count sentinel so that binary search always returns a valid index.
    entries = np.append(
        frequent_words["ngram"].to_numpy(), np.iinfo(np.int64).max
    ), np.append(frequent_words["count"].to_numpy(), 0)
    broadcast_entries = counts.table.sparkSession.sparkContext.broadcast(entries)
    compute_probabilities = partial(
        word_probabilities, tokens=counts.tokens, vocabulary=counts.vocabulary
    )

    def score_words(tokens: Tokens) -> dict:
        word_hashes, (keys, frequencies) = (
            tokens.hashes.view(np.int64),
            broadcast_entries.value,
        )
        unique_hashes, inverse_indices = np.unique(word_hashes, return_inverse=True)
        key_indices = np.searchsorted(keys, unique_hashes)
        word_counts = (frequencies[key_indices] * (keys[key_indices] == unique_hashes))[
            inverse_indices
        ]
        totals = segment_sums(
            np.log10(compute_probabilities(word_counts)), tokens.offsets
        )
        rare_words = list_array(
            lengths_to_offsets(word_counts == 0)[tokens.offsets],
            word_hashes[word_counts == 0],
        )
        return {
            "n_tokens": np.diff(tokens.offsets),
            "total": totals,
            "rare": rare_words,
        }

    return score_words
