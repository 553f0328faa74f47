"""Test the forward algorithm against exhaustive segmentation, and accuracy on held-out documents."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapeline.llm import corpus, language_id, queries
from tapeline.llm.lattice import RUN_BYTES, PieceTrie
from tests.build import rows
from tests.llm.texts import EDGE_CASE_TEXTS, column, make_documents, generate_prose

PIECES = [
    b"a",
    b"b",
    b"\xc3",
    b"\xa9",
    b"ab",
    b"ba",
    b"aa",
    b"abab",
    "é".encode(),
    "aé".encode(),
]
WORDS = ["a", "abab", "aéaababa", "bb", "éé"]


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefix_ids = (
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    )
    return [
        [prefix_id, *rest]
        for prefix_id in prefix_ids
        for rest in enumerate_segmentations(word[len(PIECES[prefix_id]) :])
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return corpus.read_tokenizer_file(queries.LANGUAGE_VOCABULARY_FILE)


def test_likelihoods_and_expected_counts_match_exhaustive_segmentation():
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T
    word_counts = np.arange(1, 6)
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, word_count in zip(WORDS, word_counts):
        segmentations = enumerate_segmentations(word.encode())
        segmentation_probs = np.array(
            [probabilities[segmentation].prod(axis=0) for segmentation in segmentations]
        )
        likelihoods.append(segmentation_probs.sum(axis=0))
        for segmentation, probability in zip(segmentations, segmentation_probs[:, 0]):
            np.add.at(
                expected_counts,
                segmentation,
                word_count * probability / likelihoods[-1][0],
            )
    trie = PieceTrie(PIECES)
    np.testing.assert_allclose(
        trie.log_likelihoods(pa.array(WORDS), probabilities), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        trie.expected_uses(pa.array(WORDS), word_counts, probabilities[:, 0]),
        expected_counts,
    )


@pytest.mark.parametrize("probability", [1.0, 1e-9])
def test_long_word_does_not_overflow_or_underflow(probability):
    length = 1000 * RUN_BYTES + 1
    trie = PieceTrie([b"a"])
    word = pa.array(["a" * length])
    probabilities = np.array([probability])
    assert trie.log_likelihoods(word, probabilities[:, None]) == pytest.approx(
        length * math.log(probability), abs=1e-6
    )
    assert trie.expected_uses(word, np.ones(1), probabilities) == pytest.approx(length)


def test_learns_rare_language_and_labels_texts_without_letters_undetermined(
    spark, vocabulary
):
    cyrillic = "ша ко ри ту ме"
    training_rows = [("common", generate_prose(seed, 100)) for seed in range(200)] + [
        ("rare", generate_prose(1, 30, cyrillic))
    ]
    training_rows += [(None, generate_prose(2, 100, cyrillic)), ("common", None)]
    docs = rows(
        spark,
        "doc_id bigint, lang string, text string",
        [(i, *row) for i, row in enumerate(training_rows)],
    )
    model = language_id.train(docs, vocabulary, sample_bytes=5000, iterations=2)
    texts = [
        generate_prose(900, 4),
        generate_prose(901, 4, cyrillic).upper(),
        generate_prose(902, 60_000),
        *EDGE_CASE_TEXTS,
    ]
    predictions = column(
        make_documents(spark, texts).withColumn(
            "guess", language_id.predict_language(model)
        ),
        "guess",
    )

    assert [prediction["lang"] for prediction in predictions[:3]] == [
        "common",
        "rare",
        "common",
    ]
    for text, prediction in zip(texts, predictions):
        if any(map(str.isalpha, text or "")):
            assert (
                prediction["lang"] in model.languages
                and 0.5 <= prediction["score"] <= 1
            )
        else:
            assert prediction == {"lang": "und", "score": 0}


def test_ties_are_broken_by_language_name(vocabulary):
    num_pieces = len(language_id.vocabulary_pieces(vocabulary))
    model = language_id.LanguageModel(
        vocabulary, ["aa", "bb"], np.full((num_pieces, 2), 1 / num_pieces)
    )
    assert model.identify(pa.array(["any text"])).to_pylist() == [
        {"lang": "aa", "score": 0.5}
    ]


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    predictions_df = queries.predicted_languages(spark, sample_dir).join(
        corpus.read(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(F.expr("avg(int(lang = lang_pred))"))
        .first()[0]
        >= 0.97
    )
