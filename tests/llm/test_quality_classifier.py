"""Test the quality classifier's solver convergence, training sample size limit and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapeline.llm import corpus, quality_classifier, queries
from tapeline.llm.sampling import labelled_sample
from tests.compare import collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    labels,
    generate_prose,
)


def shouted(text):
    """Return synthetic low-quality text by uppercasing the input and adding exclamation marks."""
    return text.upper().replace(" ", "!! ")


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 2)).astype(np.float32)
    signs = np.sign(points @ [1, -2] + 0.5 + rng.normal(size=60))
    rows = [(np.arange(2), point) for point in points]
    weights, bias = quality_classifier.dual_coordinate_descent(
        rows, signs, 0.5, tolerance=1e-4, epochs=5000
    )

    def loss(params):
        return (
            params @ params / 2
            + 0.5 * (1 - signs * (points @ params[:2] + params[2])).clip(min=0).sum()
        )

    solution = np.append(weights[:2], bias)
    assert (
        loss(solution)
        <= min(loss(solution + step) for step in rng.normal(0, 0.02, (2000, 3))) + 1e-3
    )


def test_log_count_ratios_match_hand_computed_values():
    features = [np.array(row) for row in ([0, 1], [0, 1], [0, 2], [1])]
    ratios = quality_classifier.log_count_ratios(
        features, np.array([True, True, True, False])
    )
    assert ratios[:3] == pytest.approx(
        [np.log(4 / 7 / (1 / 3)), np.log(3 / 7 / (2 / 3)), 0]
    )


@pytest.mark.parametrize(
    ("good", "score"), [([], 0.5), ([True] * 8, 0.9), ([False] * 8, 0.1)]
)
def test_predicts_smoothed_prior_when_a_class_is_missing(good, score):
    features = quality_classifier.ngram_features(
        pa.array([generate_prose(seed, 20) for seed in range(len(good))], pa.string())
    )
    model = quality_classifier.fit(
        quality_classifier.to_sparse_rows(features), np.array(good, bool), 1.0
    )
    assert model.probabilities(
        pa.array(["", generate_prose(1, 20)])
    ).to_pylist() == pytest.approx([score] * 2)


def test_rejects_low_quality_text_with_unseen_vocabulary_and_scores_edge_cases(spark):
    transforms = [
        lambda text: text,
        shouted,
        lambda text: text,
        lambda text: " ".join(sorted(text.split()[:3] * 20)),
    ]
    texts = [transforms[seed % 4](generate_prose(seed, 60)) for seed in range(120)]
    model = quality_classifier.train(
        make_documents(spark, texts), labels(spark, [1, 0] * 59 + [None])
    )
    unseen_texts = [
        transform(generate_prose(1, 60, "xe qu zo wy fi ju ce"))
        for transform in transforms
    ]
    assert column(
        quality_classifier.filter_by_quality(
            make_documents(spark, unseen_texts), model
        ),
        "doc_id",
    ) == [0, 2]
    edge_case_df = make_documents(
        spark, [*EDGE_CASE_TEXTS, generate_prose(1, 60_000)]
    ).withColumn("score", quality_classifier.quality_score(model))
    scores = column(edge_case_df, "score")
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2]


def test_sample_respects_size_limit_regardless_of_partitioning_or_duplicates(spark):
    docs = make_documents(spark, [generate_prose(seed, 200) for seed in range(300)])
    labels_df = labels(spark, [0, 1] * 150)
    sample = collect_sorted_tuples(labelled_sample(docs, labels_df, 40_000))
    assert 35_000 < sum(len(text) for text, _, _ in sample) <= 40_000
    assert (
        collect_sorted_tuples(
            labelled_sample(docs.union(docs).repartition(5), labels_df, 40_000)
        )
        == sample
    )


def test_predicts_held_out_labels(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).join(
        corpus.read(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        collect_sorted_tuples(
            scored_df.filter("held_out").groupBy("quality").agg(F.avg("predicted"))
        )
    )
    assert positive_rates[0] <= 0.1 and positive_rates[1] >= 0.95
