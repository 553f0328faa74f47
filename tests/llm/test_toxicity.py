"""Test sentence-level toxicity detection trained on document-level labels. The insults are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapeline.llm import corpus, queries, toxicity
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    labels,
    generate_prose,
)

INSULTS = ["zorgface", "zorgfaced", "zorgfacing", "blurtling", "snerk"]


def make_toxic_text(seed, insult):
    return f"{generate_prose(seed, 27)} {generate_prose(seed + 500, 3)} {insult} {generate_prose(seed + 900, 2)}! {generate_prose(-seed, 27)}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            make_toxic_text(seed, INSULTS[seed % 5])
            if seed % 4 == 0
            else generate_prose(seed, 60 + seed)
        )
        for seed in range(240)
    ]
    return toxicity.train(
        make_documents(spark, [*texts, None, ""]),
        labels(spark, [1, 0, 0, 0] * 60 + [1, None]),
    )


def judge(spark, model, texts):
    return column(
        make_documents(spark, texts).withColumn("verdict", toxicity.toxicity(model)),
        "verdict",
    )


def test_locates_toxic_sentence(spark, model):
    text = f"Café \U0001f600. {generate_prose(7, 45)}\nYou, ZORGFACES! {generate_prose(8, 45)}"
    toxic, clean = judge(spark, model, [text, generate_prose(9, 100)])
    assert [
        text[sentence["start"] : sentence["end"]] for sentence in toxic["sentences"]
    ] == ["You, ZORGFACES! "]
    assert clean["sentences"] == []
    assert clean["score"] < 0.1


def test_document_score_is_noisy_or_of_sentence_scores(model):
    sentences = ["ba snerk ko. ", "ri tu me?\n", "blurtling"]
    *sentence_scores, document_score = (
        model.judge(pa.array([*sentences, "".join(sentences)]), 0.5)
        .field("score")
        .to_pylist()
    )
    assert document_score == pytest.approx(
        1 - math.prod(1 - score for score in sentence_scores)
    )


def test_scores_edge_cases_and_does_not_truncate_long_text(spark, model):
    long_text = f"{generate_prose(1, 63_000)} snerk"
    *edge_case_results, long_result = judge(spark, model, [*EDGE_CASE_TEXTS, long_text])
    assert [result["score"] for result in edge_case_results[:3]] == [0, 0, 0]
    assert all(0 <= result["score"] < 0.5 for result in edge_case_results)
    assert [sentence["end"] for sentence in long_result["sentences"]] == [
        len(long_text)
    ]


def test_long_clean_text_is_not_flagged_as_toxic(model):
    assert (
        model.judge(pa.array([generate_prose(1, 200_000)]), 0.5)
        .field("score")[0]
        .as_py()
        < 0.5
    )


def test_gradient_matches_finite_differences():
    logits = np.array([-2.0, 0.5, -1.0, -3.0, 1.0])
    doc_indices = np.array([0, 0, 1, 1, 1])
    is_toxic = np.array([True, False])

    def loss(values):
        non_toxic_probs = [
            np.prod(1 / (1 + np.exp(values[doc_indices == doc_index])))
            for doc_index in (0, 1)
        ]
        return -math.log(1 - non_toxic_probs[0]) - math.log(non_toxic_probs[1])

    numerical_gradient = [
        (loss(logits + step) - loss(logits - step)) / 2e-6 for step in 1e-6 * np.eye(5)
    ]
    assert toxicity.noisy_or_gradient(logits, doc_indices, is_toxic) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_predicts_held_out_labels(spark, data_root):
    corpus_dir = f"{data_root}/sf0.1"
    scored_df = queries.toxicity_scores(spark, corpus_dir).join(
        corpus.read(spark, corpus_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        collect_sorted_tuples(
            scored_df.filter("held_out").groupBy("toxic").agg(F.avg("predicted"))
        )
    )
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.85
