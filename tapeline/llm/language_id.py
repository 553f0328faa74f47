"""Language identification using unigram models over a fixed subword vocabulary.

Each language has its own probability for every piece. The likelihood of a word is the sum, over all of its
segmentations, of the product of the piece probabilities (Kudo, ACL 2018), computed with the forward algorithm.
Training uses expectation maximisation (EM): tasks compute expected piece counts, and Spark aggregates them.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tapeline.llm.corpus import sanitize_text
from tapeline.llm.lattice import PieceTrie
from tapeline.llm.sampling import stratified_sample
from tapeline.llm.tasks import map_tasks, map_values
from tapeline.llm.words import Words, segment_sums

UNDETERMINED = "und"
SAMPLE_BYTES_PER_LANGUAGE = 2 << 20
# Limit on pieces times languages; this many probabilities take 128 MB as doubles.
MAX_PARAMETERS = 16 << 20
SMOOTHING = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models over ``vocabulary``, a serialised SentencePiece model.

    ``probabilities`` has one row per piece and one column per language.
    """

    vocabulary: bytes
    languages: list[str]
    probabilities: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            words = _extract_words_with_letters(texts)
            word_log_probs = _build_trie(self.vocabulary).log_likelihoods(
                words.vocabulary, self.probabilities
            )
            text_log_probs = np.column_stack(
                [
                    segment_sums(column[words.codes], words.offsets)
                    for column in word_log_probs.T
                ]
            )
            has_letters = np.diff(words.offsets) > 0
            labels[has_letters] = np.array(self.languages, object)[
                text_log_probs.argmax(axis=1)[has_letters]
            ]
            scores[has_letters] = (
                1
                / np.exp(
                    text_log_probs - text_log_probs.max(axis=1, keepdims=True)
                ).sum(axis=1)[has_letters]
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )

    def expected_uses(
        self, slices: Iterator[list[pa.Array]]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the expected piece counts per language for each slice of texts and labels (the E-step)."""
        for texts, labels in slices:
            for lang_index, language in enumerate(self.languages):
                words = _extract_words_with_letters(
                    texts.filter(pc.equal(labels, language))
                )
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                piece_counts = _build_trie(self.vocabulary).expected_uses(
                    words.vocabulary, word_counts, self.probabilities[:, lang_index]
                )
                piece_ids = np.flatnonzero(piece_counts)
                yield pa.record_batch(
                    {
                        "piece": piece_ids,
                        "language": np.full(len(piece_ids), lang_index),
                        "uses": piece_counts[piece_ids],
                    }
                )


def train(
    docs: DataFrame,
    vocabulary: bytes,
    *,
    sample_bytes: int = SAMPLE_BYTES_PER_LANGUAGE,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on at most ``sample_bytes`` of text per non-null value of ``lang``.

    ``vocabulary`` is a serialised SentencePiece model, of which only the pieces are used. Duplicate rows count
    once, and empty input gives a model with no languages.
    """
    sample = stratified_sample(docs, "lang", sample_bytes)
    labels = sample.select("label").distinct()
    num_pieces = len(vocabulary_pieces(vocabulary))
    if labels.count() * num_pieces > MAX_PARAMETERS:
        raise ValueError(
            f"This vocabulary allows for {MAX_PARAMETERS // num_pieces} languages at most."
        )
    languages = sorted(row.label for row in labels.collect())
    model = LanguageModel(
        vocabulary, languages, np.full((num_pieces, len(languages)), 1 / num_pieces)
    )
    for _ in range(iterations):
        model = _reestimate_model(model, sample)
    return model


def predict_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct of the most likely ``lang`` and its posterior ``score``, assuming a uniform prior.

    Ties go to the first language by name. Null texts and texts without letters get "und" with score 0, as does
    every text if the model has no languages. Long texts are not truncated.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    schema = "struct<lang: string, score: double>"
    return map_values(
        lambda texts: broadcast_model.value.identify(texts), schema, sanitize_text(text)
    )


def vocabulary_pieces(vocabulary: bytes) -> list[bytes]:
    """Return the model's pieces, with the word-start marker replaced by a space.

    Every UTF-8 byte is added as a fallback piece so that any text can be segmented.
    """
    model = SentencePieceProcessor(model_proto=vocabulary)
    regular_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    return sorted(
        {model.id_to_piece(i).replace("▁", " ").encode() for i in regular_ids}
        | {bytes([b]) for b in range(0xF5)}
    )


def _reestimate_model(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)
    texts = sample.select("text", "label")
    schema = "piece long, language long, uses double"
    partial_counts = map_tasks(
        texts, lambda slices: broadcast_model.value.expected_uses(slices), schema
    )
    totals = (
        partial_counts.groupBy("piece", "language")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    broadcast_model.unpersist()
    smoothed_counts = np.full(model.probabilities.shape, SMOOTHING)
    smoothed_counts[
        totals["piece"].to_numpy(), totals["language"].to_numpy()
    ] += totals["uses"].to_numpy()
    return replace(model, probabilities=smoothed_counts / smoothed_counts.sum(axis=0))


def _extract_words_with_letters(texts: pa.Array) -> Words:
    """Return the lower-cased words that contain a letter, each prefixed with a space."""
    words = Words.split(pc.utf8_lower(texts))
    has_letters = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.codes]
    prefixed_vocabulary = pc.binary_join_element_wise(
        " ", words.vocabulary.cast(pa.string()), ""
    )
    return Words(
        prefixed_vocabulary,
        words.codes[has_letters],
        np.append(0, np.cumsum(has_letters))[words.offsets],
    )


@lru_cache(maxsize=1)
def _build_trie(vocabulary: bytes) -> PieceTrie:
    return PieceTrie(vocabulary_pieces(vocabulary))
