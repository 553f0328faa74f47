"""Document quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, ACL 2012).

Binary n-gram features are scaled by their log-count ratio between high- and low-quality documents. A linear
model with hinge loss is trained by dual coordinate descent (Hsieh et al., ICML 2008), then calibrated
to probabilities by Platt scaling on cross-validated margins (Platt, 1999).
"""

import string
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm.corpus import sanitize_text
from tapeline.llm.sampling import labelled_sample
from tapeline.llm.tasks import map_values
from tapeline.llm.words import (
    Words,
    feature_sets,
    ngram_hashes,
    texts_to_utf8,
    utf8_to_texts,
)

FEATURE_BITS = 21
SAMPLE_BYTES = 24 << 20
MIN_SCORE = 0.7
CALIBRATION_FOLDS = 3

# Maps each byte to its word-shape class: "a" for lowercase or non-ASCII, "A" for uppercase, "0" for a digit.
_BYTE_TO_SHAPE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
)

# One array of feature indices per text.
SparseRows = list[np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """NBSVM model. Stores two floats per hashed feature, so its size is 16 MB regardless of the training data."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, rows: SparseRows) -> np.ndarray:
        return (
            np.array(
                [
                    self.weights.take(row) @ _scale_and_normalize(row, self.ratios)
                    for row in rows
                ],
                np.float64,
            )
            + self.bias
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                self.slope * self.margins(to_sparse_rows(ngram_features(texts)))
                + self.intercept
            )
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_bytes: int = SAMPLE_BYTES,
    cost: float = 1.0
) -> QualityModel:
    """Train a model on at most ``sample_bytes`` of labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for high quality, 0 for low), and ``cost`` weights the hinge loss.
    With no labels, every text scores 0.5; with a single class, it scores the smoothed class prior.
    Null labels are dropped, and duplicate rows count once.
    """
    sample = labelled_sample(docs, labels, sample_bytes)
    table = sample.select(
        "lot",
        "label",
        map_values(ngram_features, "array<int>", "text").alias("features"),
    ).toArrow()
    rows = to_sparse_rows(table["features"])
    order = np.argsort(table["lot"].to_numpy())
    return fit([rows[i] for i in order], table["label"].to_numpy()[order] > 0, cost)


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality.

    Texts with no known n-grams, including null and empty texts, are scored from the bias alone.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return map_values(
        lambda texts: broadcast_model.value.probabilities(texts),
        "double",
        sanitize_text(text),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose full text scores at least ``min_score``, preserving all columns and duplicates."""
    scored = docs.select(
        F.struct("*").alias("row"), quality_score(model).alias("score")
    )
    return scored.filter(F.col("score") >= min_score).select("row.*")


def ngram_features(texts: pa.Array) -> pa.ListArray:
    """Return each text's hashed features: 1- and 2-grams of lowercased words, and 1- to 3-grams of word shapes."""
    words = Words.split(pc.utf8_lower(texts))
    word_hashes = words.hashes()
    shape_hashes = _shape_hashes(texts) + _repetition_buckets(words)
    ngrams = [ngram_hashes(word_hashes, words.offsets, n) for n in (1, 2)]
    ngrams += [ngram_hashes(shape_hashes, words.offsets, n) for n in (1, 2, 3)]
    return feature_sets(ngrams, len(texts), FEATURE_BITS)


def to_sparse_rows(features: pa.ListArray | pa.ChunkedArray) -> SparseRows:
    """Return zero-copy views of the feature lists. Downstream code works row by row to avoid copying the sample."""
    return [row.values.to_numpy() for row in features]


def fit(rows: SparseRows, labels: np.ndarray, cost: float) -> QualityModel:
    """Fit the SVM on all rows and calibrate it on out-of-fold margins."""
    folds = np.arange(len(labels)) % CALIBRATION_FOLDS
    margins = np.zeros(len(labels))
    for fold in range(CALIBRATION_FOLDS):
        is_train = folds != fold
        margins[~is_train] = _fit_svm(
            list(compress(rows, is_train)), labels[is_train], cost
        ).margins(list(compress(rows, ~is_train)))
    slope, intercept = _fit_sigmoid(margins, labels)
    return replace(_fit_svm(rows, labels, cost), slope=slope, intercept=intercept)


def log_count_ratios(rows: SparseRows, labels: np.ndarray) -> np.ndarray:
    """Return each feature's add-one smoothed positive/negative log-count ratio, or 0 if fewer than two rows have it."""
    counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    for row, is_positive in zip(rows, labels):
        counts[0 if is_positive else 1][row] += 1
    has_support = counts.sum(axis=0) >= 2
    smoothed = counts[:, has_support] + 1.0
    frequencies = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(1 << FEATURE_BITS, np.float32)
    ratios[has_support] = np.log(frequencies[0] / frequencies[1])
    return ratios


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    epochs: int = 50,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimizing half their squared norm plus ``cost`` times the hinge loss on sparse rows."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_update = 0.0
        for i in rng.permutation(len(rows)):
            columns, values = rows[i]
            gradient = signs[i] * (weights.take(columns) @ values + bias) - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[columns] += step * signs[i] * values
                bias += step * signs[i]
                max_update = max(max_update, abs(step) * hessian_diag[i])
        if max_update < tolerance:
            break
    return weights, float(bias)


def _fit_svm(rows: SparseRows, labels: np.ndarray, cost: float) -> QualityModel:
    ratios = log_count_ratios(rows, labels)
    scaled = [(row, _scale_and_normalize(row, ratios)) for row in rows]
    return QualityModel(
        ratios, *dual_coordinate_descent(scaled, np.where(labels, 1.0, -1.0), cost)
    )


def _scale_and_normalize(row: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Scale binary features by their log-count ratios, then L2-normalize so long texts don't get larger margins."""
    values = ratios.take(row)
    return values / max(float(values @ values) ** 0.5, 1e-6)


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method. Smoothed targets keep the slope finite when the classes are separable."""
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )
    design = np.column_stack(
        [margins * (labels.any() and not labels.all()), np.ones(len(margins))]
    )
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = _sigmoid(design @ coefficients)
        hessian = (design.T * (fitted * (1 - fitted))) @ design + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(hessian, design.T @ (fitted - targets))
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _shape_hashes(texts: pa.Array) -> np.ndarray:
    """Hash each word's shape, such as "Aa," for "Hello,". Shapes generalize to out-of-vocabulary words."""
    data, offsets = texts_to_utf8(texts)
    classes = _BYTE_TO_SHAPE[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words.split(
        utf8_to_texts(classes[boundaries[:-1]], np.searchsorted(boundaries, offsets))
    ).hashes()


def _repetition_buckets(words: Words) -> np.ndarray:
    """Return the log2 bucket (bit length) of each word's running count of consecutive occurrences."""
    positions = np.arange(len(words.codes))
    is_run_start = (np.diff(words.codes, prepend=-1) != 0) | (
        np.diff(words.owners(), prepend=-1) != 0
    )
    return np.frexp(positions + 1 - np.maximum.accumulate(positions * is_run_start))[
        1
    ].astype(np.uint64)
