"""Test text statistics against a Python reference, quantile sketch accuracy and per-group quality thresholds."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tapeline.llm import corpus, queries, sketches
from tapeline.llm.quality_rules import keep_by_rules, quality_report
from tests.build import rows
from tests.compare import collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, column, generate_prose

LONG_SYLLABLES = "schaft keiten lichen ungens zeuges werken"


def make_grouped_documents(spark, values):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(values)]
    return rows(
        spark, "doc_id bigint, lang string, source string, text string", rows_with_ids
    )


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * repeated_word_count > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab #\n\t", k=size)) for size in range(0, 400, 7)
    ]
    numeric_texts = [
        " ".join(map(str, [*range(45), *range(repeats)])) for repeats in (4, 5, 15, 16)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *numeric_texts,
        generate_prose(1, 40_000) * 2,
    ]
    report_df = quality_report(
        make_grouped_documents(spark, [("xx", "web", text) for text in texts])
    )
    assert [
        row[1:] for row in collect_sorted_tuples(report_df, *report_df.columns[:7])
    ] == [counts(text or "") for text in texts]


def test_merged_sketch_quantiles_are_within_error_bound(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 3000), np.zeros(500))
    values_df = rows(
        spark,
        "name string, part bigint, value double",
        [("x", i % 7, v) for i, v in enumerate(values)],
    )
    merged_df = sketches.merge(
        sketches.build_sketches(values_df, ["name", "part"], "value"), ["name"]
    )
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        sketches.build_sketches(values_df, ["name"], "value")
    )
    ((_, count, *estimates),) = collect_sorted_tuples(
        sketches.estimate_quantiles(merged_df, ["name"], a=0.1, b=0.5, c=0.99)
    )
    assert count == len(values)
    assert estimates == pytest.approx(
        np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf"), rel=0.0101
    )


def test_outlier_thresholds_are_computed_per_group(spark, tiny_broadcasts):
    def make_symbol_heavy_text(seed):
        return generate_prose(seed, 80).replace("a", "#")

    inliers = [("xx", "news", generate_prose(seed, 80)) for seed in range(120)]
    inliers += [("xx", None, make_symbol_heavy_text(seed)) for seed in range(31)]
    inliers += [
        (None, "news", generate_prose(seed, 80, LONG_SYLLABLES)) for seed in range(31)
    ]
    outliers = {
        ("xx", "news", make_symbol_heavy_text(0)): ["symbol_share"],
        ("xx", "news", generate_prose(0, 80, LONG_SYLLABLES)): ["word_length"],
        (None, "news", generate_prose(0, 80)): ["word_length"],
        ("xx", "news", generate_prose(0, 80) + "\nmenu" * 5): ["dup_line_share"],
        ("xx", "news", f"{generate_prose(0, 80)} {generate_prose(0, 22)}"): [
            "repeat_share"
        ],
        ("xx", "only one document", generate_prose(0, 80, LONG_SYLLABLES)): [
            "word_length"
        ],
    }
    docs = make_grouped_documents(spark, [*inliers, *outliers])
    assert column(quality_report(docs), "broken_rules") == [[]] * len(inliers) + list(
        outliers.values()
    )
    assert column(keep_by_rules(docs), "doc_id") == list(range(len(inliers)))


def test_rules_keep_high_quality_and_reject_low_quality_documents(spark, sample_dir):
    results_df = queries.quality_rule_verdicts(spark, sample_dir).join(
        corpus.read(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_tuples(results_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.03 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
