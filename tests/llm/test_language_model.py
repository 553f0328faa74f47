"""Test the Bloom filter's error bounds, and model scores against a pure Python reference."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tapeline.llm import bloom, corpus, language_model, ngram_counts, queries
from tests.compare import collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, column, make_documents, generate_prose

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_prose(seed % 25, 200) for seed in range(60)),
    generate_prose(99, 30_000),
]
SCORING_TEXTS = [
    *TRAINING_TEXTS[:20],
    generate_prose(500, 300),
    "never seen words",
    " ".join(reversed(generate_prose(1, 200).split())),
]


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def count(texts, order):
    padded_sequences = ([None, *tokenize(text)] for text in texts)
    return Counter(
        tuple(tokens[end - n : end])
        for tokens in padded_sequences
        for n in range(1, order + 1)
        for end in range(max(n, 2), len(tokens) + 1)
    )


def compute_expected_scores(training_texts, texts, order, transform_count=float):
    """Return each text's log10 probability, applying ``transform_count`` to the n-gram counts."""
    counts = count(training_texts, order)
    unigram_counts = [
        frequency for ngram, frequency in counts.items() if len(ngram) == 1
    ]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def estimate_probability(ngram):
        if len(ngram) == 1:
            return (transform_count(counts[ngram]) + 0.1) / smoothed_total
        return (
            transform_count(counts[ngram]) + 1000 * estimate_probability(ngram[1:])
        ) / (transform_count(counts[ngram[:-1]]) + 1000)

    padded_sequences = ((None, *tokenize(text)) for text in texts)
    return [
        sum(
            math.log10(estimate_probability(tokens[max(end - order, 0) : end]))
            for end in range(2, len(tokens) + 1)
        )
        for tokens in padded_sequences
    ]


def quantised(number):
    return bloom.dequantize_levels(bloom.quantize_counts(number))


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = rng.zipf(2.0, len(keys))
    levels = bloom.quantize_counts(counts)
    max_levels = np.full(len(keys), 99)
    filter_words = np.zeros(bloom.filter_size_in_words(int(levels.sum())), np.uint64)
    for word_indices, bit_masks in bloom.iter_entry_bits(
        keys, levels, len(filter_words)
    ):
        np.bitwise_or.at(filter_words, word_indices, bit_masks)

    estimated_levels = bloom.LogFrequencyFilter(filter_words).levels(keys, max_levels)
    assert (estimated_levels >= levels).all()
    assert (estimated_levels > levels).mean() < 0.02
    assert (
        bloom.LogFrequencyFilter(filter_words).levels(absent_keys, max_levels) > 0
    ).mean() < 0.02
    assert np.abs(np.log(quantised(counts) / counts)).max() < math.log(1.23)


@pytest.mark.parametrize(
    ("order", "max_filter_bytes", "max_words"),
    [(2, 1 << 20, 10**6), (3, 2000, 50)],
    ids=["broadcast", "fetched"],
)
def test_scores_match_reference_regardless_of_broadcast_limits(
    spark, order, max_filter_bytes, max_words
):
    model = language_model.train(
        make_documents(spark, TRAINING_TEXTS),
        order=order,
        max_filter_bytes=max_filter_bytes,
    )
    scored = (
        language_model.score(make_documents(spark, SCORING_TEXTS), model, max_words)
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    unigram_counts = count(TRAINING_TEXTS, 1)
    assert model.estimator.value.filter.words.nbytes <= max_filter_bytes + 2100
    assert scored["n_tokens"] == [len(tokenize(text)) for text in SCORING_TEXTS]
    assert scored["n_known"] == [
        sum((token,) in unigram_counts for token in tokenize(text))
        for text in SCORING_TEXTS
    ]
    assert scored["unigram_score"] == pytest.approx(
        compute_expected_scores(TRAINING_TEXTS, SCORING_TEXTS, 1), rel=1e-9
    )
    assert scored["score"] == pytest.approx(
        compute_expected_scores(TRAINING_TEXTS, SCORING_TEXTS, order, quantised),
        rel=0.02,
        abs=0.5,
    )
    assert (
        scored["score"][SCORING_TEXTS.index(generate_prose(1, 200))]
        > scored["score"][-1] + 10
    )


def test_scores_from_fetched_counts_are_independent_of_batching_sharding_and_duplicates(
    spark, monkeypatch
):
    model = language_model.train(
        make_documents(spark, TRAINING_TEXTS), max_filter_bytes=2000
    )
    single_batch_scores = column(
        language_model.score(make_documents(spark, SCORING_TEXTS), model), "score"
    )
    monkeypatch.setattr(language_model, "_SCORED_BYTES", 1000)
    monkeypatch.setattr(ngram_counts, "TEXT_BYTES_PER_SHARD", 10_000)
    assert model.estimator.value.least_level > 1
    assert (
        column(
            language_model.score(make_documents(spark, SCORING_TEXTS * 20), model),
            "score",
        )
        == single_batch_scores * 20
    )


@pytest.mark.parametrize("shards", [1, 7, 25_000_000])
def test_packed_runs_preserve_slice_counts_for_any_shard_count(shards):
    texts = [*TRAINING_TEXTS, "la " * 70_000]
    runs = ngram_counts._count_slice(
        2, shards, pa.array([text or "" for text in texts])
    )
    keys, counts = ngram_counts.unpack_runs(runs["keys"], runs["counts"])
    assert len(set(keys)) == len(keys)
    assert sorted(counts) == sorted(count(texts, 2).values())


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = language_model.train(make_documents(spark, []))
    assert collect_sorted_tuples(
        language_model.score(make_documents(spark, ["a b"]), model)
    ) == [(0, 3, 0.0, 0, 0.0)]


def test_query_excludes_held_out_documents_from_training(spark, sample_dir):
    texts = column(corpus.read(spark, sample_dir, "documents"), "text")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(texts))
    ]
    training_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    scored = (
        queries.language_model_scores(spark, sample_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert scored["held_out"] == held_out
    assert set(scored["train_tokens"]) == {count(training_texts, 1).total()}
    assert scored["base_score"] == pytest.approx(
        compute_expected_scores(training_texts, texts, 1), rel=1e-9
    )
    assert np.dot(scored["score"], held_out) > np.dot(scored["base_score"], held_out)
