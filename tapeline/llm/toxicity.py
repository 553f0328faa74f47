"""Toxicity classification using noisy-OR multiple-instance learning (Maron and Lozano-Pérez, NIPS 1997).

A logistic model scores each sentence, and a document is toxic if any of its sentences is:
``P(document) = 1 - prod(1 - P(sentence))``. Training needs only document-level labels, but the model
identifies individual toxic sentences and can detect a single one regardless of document length.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from tapeline.llm.corpus import sanitize_text
from tapeline.llm.sampling import labelled_sample
from tapeline.llm.tasks import map_values
from tapeline.llm.words import (
    Words,
    feature_sets,
    list_array,
    list_offsets,
    ngram_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sorted_distinct,
    segment_sums,
    texts_to_utf8,
    utf8_to_texts,
)

FEATURE_BITS = 30
STEM_LETTERS = 5
SAMPLE_BYTES = 32 << 20

_SENTENCES_SCHEMA = "array<struct<start: int, end: int, features: array<int>>>"
_PREDICTION_SCHEMA = "struct<score: double, sentences: array<struct<start: int, end: int, score: double>>>"
_IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * 32), np.uint8
)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model where a sentence's logit is ``bias`` plus the weights of the ``features`` it contains.

    During training, the bias absorbs toxic documents that no feature explains. Scoring subtracts this baseline
    from every sentence, so a sentence with no matching features scores 0 and length alone can't make a text toxic.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def judge(self, texts: pa.Array, min_sentence_score: float) -> pa.StructArray:
        bags = split_sentences(texts)
        sentences = bags.flatten()
        offsets = list_offsets(bags)
        rows, columns = _find_feature_occurrences(sentences, self.features)
        weight_sums = np.bincount(rows, self.weights[columns], len(sentences))
        hazards = np.logaddexp(0, self.bias + weight_sums) - np.logaddexp(0, self.bias)
        scores = -np.expm1(-hazards)
        doc_scores = -np.expm1(-segment_sums(hazards, offsets))
        doc_indices = offsets_to_segment_ids(offsets)

        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_indices, scores)
        is_flagged = (doc_scores >= min_sentence_score)[doc_indices] & (
            scores >= np.minimum(max_scores, min_sentence_score)[doc_indices]
        )
        spans = pa.StructArray.from_arrays(
            [*sentences.flatten()[:2], scores], ["start", "end", "score"]
        ).filter(is_flagged)
        spans_by_doc = list_array(lengths_to_offsets(is_flagged)[offsets], spans)
        return pa.StructArray.from_arrays(
            [doc_scores, spans_by_doc], ["score", "sentences"]
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_bytes: int = SAMPLE_BYTES,
    penalty: float = 0.3
) -> ToxicityModel:
    """Train on up to ``sample_bytes`` of labelled documents. ``labels`` has ``doc_id`` and ``label`` (1 if toxic, else 0).

    The sample limit also caps the model size. ``penalty`` is the L1 regularisation strength, which favours a few
    n-grams that explain many documents. With no toxic examples, every text scores 0. Null labels are dropped,
    and rows are deduplicated.
    """
    sample = labelled_sample(docs, labels, sample_bytes)
    train_table = sample.select(
        "label", map_values(split_sentences, _SENTENCES_SCHEMA, "text").alias("bag")
    ).toArrow()
    return fit(
        train_table["bag"].combine_chunks(),
        train_table["label"].to_numpy() > 0,
        penalty,
    )


def toxicity(
    model: ToxicityModel, text: Column | str = "text", min_sentence_score: float = 0.5
) -> Column:
    """Return a struct of the text's ``score`` and its toxic ``sentences``, each with ``start``, ``end`` and ``score``.

    Spans are zero-based, end-exclusive code point offsets. If the document reaches ``min_sentence_score`` but no single
    sentence does, the top-scoring sentence is returned, including ties. Null text or text with no words scores 0.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return map_values(
        lambda texts: broadcast_model.value.judge(texts, min_sentence_score),
        _PREDICTION_SCHEMA,
        sanitize_text(text),
    )


def split_sentences(texts: pa.Array) -> pa.ListArray:
    """Split each text into sentences, returning their spans and hashed unigram, bigram and stem features.

    A sentence ends at a newline or at the whitespace after ".", "!" or "?". Sentences with no words are dropped.
    A stem is a word prefix, which lets inflected forms of a word share a feature.
    """
    data, offsets = texts_to_utf8(texts)
    is_boundary = data == ord("\n")
    is_boundary[1:] |= _IS_SENTENCE_END[data[:-1]] & _IS_SPACE[data[1:]]
    sentence_offsets = sorted_distinct(
        np.append(np.flatnonzero(is_boundary) + 1, offsets)
    )
    words = Words.split(
        pc.utf8_lower(utf8_to_texts(_PUNCTUATION_TO_SPACE[data], sentence_offsets))
    )
    word_hashes = words.hashes()
    stem_hashes = (
        replace(
            words, vocabulary=pc.utf8_slice_codeunits(words.vocabulary, 0, STEM_LETTERS)
        ).hashes()
        + 1
    )
    ngrams = [
        ngram_hashes(tokens, words.offsets, n)
        for tokens, n in ((word_hashes, 1), (word_hashes, 2), (stem_hashes, 1))
    ]
    features = feature_sets(ngrams, words.text_count, FEATURE_BITS)

    bag_offsets = np.searchsorted(sentence_offsets, offsets)
    char_offsets = lengths_to_offsets(
        pc.utf8_length(utf8_to_texts(data, sentence_offsets)).to_numpy()
    ).astype(np.int32)
    doc_starts = np.repeat(char_offsets[bag_offsets[:-1]], np.diff(bag_offsets))
    sentences = pa.StructArray.from_arrays(
        [char_offsets[:-1] - doc_starts, char_offsets[1:] - doc_starts, features],
        ["start", "end", "features"],
    )
    has_words = np.diff(words.offsets) > 0
    return list_array(
        lengths_to_offsets(has_words)[bag_offsets], sentences.filter(has_words)
    )


def fit(
    bags: pa.ListArray, is_toxic: np.ndarray, penalty: float, steps: int = 300
) -> ToxicityModel:
    """Maximise the L1-penalised likelihood of the document labels with Adam.

    Weights are constrained to be non-negative, so that benign words can't cancel out toxic ones.
    """
    sentences = bags.flatten()
    doc_indices = offsets_to_segment_ids(list_offsets(bags))
    features = _select_candidate_features(
        sentences.field("features"), doc_indices, is_toxic
    )
    rows, columns = _find_feature_occurrences(sentences, features)
    initial_bias = np.log((is_toxic.sum() + 1e-6) / (len(sentences) + 1))
    parameters = np.append(np.zeros(len(features)), initial_bias)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        logits = parameters[-1] + np.bincount(rows, parameters[columns], len(sentences))
        logit_grads = noisy_or_gradient(logits, doc_indices, is_toxic)
        gradient = np.append(
            np.bincount(columns, logit_grads[rows], len(features)) + penalty,
            logit_grads.sum(),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        parameters -= (
            0.5
            * (1 - step / (steps + 1))
            * first_moment
            / (np.sqrt(second_moment) + penalty)
        )
        parameters[:-1] = parameters[:-1].clip(min=0)
    is_nonzero = parameters[:-1] > 0
    return ToxicityModel(
        features[is_nonzero], parameters[:-1][is_nonzero], float(parameters[-1])
    )


def noisy_or_gradient(
    logits: np.ndarray, doc_indices: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the gradient of the labels' negative log-likelihood with respect to each sentence's logit."""
    odds = np.exp(logits.clip(max=30))
    hazards = np.bincount(doc_indices, np.log1p(odds), len(is_toxic)).clip(1e-12, 500)
    return (
        odds / (1 + odds) * np.where(is_toxic, -1 / np.expm1(hazards), 1)[doc_indices]
    )


def _select_candidate_features(
    features: pa.ListArray, doc_indices: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Select features that occur in two or more toxic documents and are at least twice as frequent in the toxic class."""
    toxic_feature_lists = features.filter(is_toxic[doc_indices])
    toxic_features = toxic_feature_lists.flatten().to_numpy()
    feature_doc_indices = doc_indices[is_toxic[doc_indices]][
        offsets_to_segment_ids(list_offsets(toxic_feature_lists))
    ]
    distinct_per_doc = (
        sorted_distinct(toxic_features.astype(np.int64) << 32 | feature_doc_indices)
        >> 32
    )
    candidates, doc_counts = np.unique(
        distinct_per_doc.astype(np.int32), return_counts=True
    )
    candidates = candidates[doc_counts >= 2]

    def compute_frequencies(values: np.ndarray) -> np.ndarray:
        values = np.sort(values)
        return (
            np.searchsorted(values, candidates, "right")
            - np.searchsorted(values, candidates)
        ) / max(len(values), 1)

    return candidates[
        compute_frequencies(toxic_features)
        >= 2
        * compute_frequencies(
            features.filter(~is_toxic[doc_indices]).flatten().to_numpy()
        )
    ]


def _find_feature_occurrences(
    sentences: pa.StructArray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and feature index for each occurrence of ``features`` in ``sentences``."""
    feature_lists = sentences.field("features")
    feature_indices = pc.index_in(
        feature_lists.flatten(), pa.array(features, pa.int32())
    )
    match_positions = (
        pc.indices_nonzero(feature_indices.is_valid()).to_numpy().astype(np.int64)
    )
    return (
        np.searchsorted(list_offsets(feature_lists), match_positions, "right") - 1,
        feature_indices.drop_null().to_numpy(),
    )
