"""Test benchmark decontamination against a brute-force n-gram search."""

import re
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import functions as F

from tapeline.llm import decontamination, expected_sql, queries
from tests.build import rows
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_benchmark,
    column,
    make_documents,
    generate_prose,
    write_corpus,
)

QUESTION = generate_prose(100, 30)
WINDOW = " ".join(QUESTION.split()[4:17])
BENCHMARK_ITEMS = [
    QUESTION,
    "Short, sweet item",
    WINDOW,
    None,
    "?!",
    "ΟΔΟΣ",
    "la " * 14,
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"{generate_prose(1, 40)} {QUESTION.upper().replace(' ', ' _-_ ')} {generate_prose(2, 40)}",
    f"{generate_prose(3, 247)} {WINDOW}",
    f"{generate_prose(3, 248)} {WINDOW}",
    WINDOW.rpartition(" ")[0],
    "short sweet",
    "A SHORT sweet\nitem; short sweet item!",
    "οδος",
    f"{generate_prose(4, 60_000)} {QUESTION}",
]


def compute_expected_contamination(text):
    def tokenize(raw_text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), raw_text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    words = tokenize(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(tokenize, BENCHMARK_ITEMS), 8):
        n = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
            if item_words
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + n]) in ngrams
        ):
            hit_positions.update(range(start, start + n))
            matched_item_ids.add(str(item_id))
    return (
        len(words),
        sorted(hit_positions),
        sorted(matched_item_ids),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def assert_matches_reference(spark, texts, unmatched_items=()):
    report_df = decontamination.contamination_report(
        make_documents(spark, texts),
        make_benchmark(spark, [*BENCHMARK_ITEMS, *unmatched_items]),
    )
    assert collect_sorted_tuples(report_df) == [
        (doc_id, *compute_expected_contamination(text))
        for doc_id, text in enumerate(texts)
    ]


def test_report_matches_brute_force_search(spark):
    assert [compute_expected_contamination(text)[3] for text in TEXTS[-7:-4]] == [
        True,
        False,
        False,
    ]
    assert_matches_reference(spark, TEXTS)


@pytest.mark.parametrize(
    ("more_words", "scans"), [(60, 1), (280, 3)], ids=["hashes fit", "hashes don't fit"]
)
def test_report_is_unchanged_when_benchmark_exceeds_broadcast_limit(
    spark, tiny_broadcasts, more_words, scans
):
    with patch.object(
        decontamination, "_probe", wraps=decontamination._probe
    ) as probe_spy:
        assert_matches_reference(spark, TEXTS, [generate_prose(101, more_words)])
    assert probe_spy.call_count == scans


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "_word_hashes",
        lambda words: F.transform(words, lambda _: F.lit(0)),
    )
    assert_matches_reference(spark, TEXTS[:-1])


def test_only_contaminated_documents_are_dropped(spark):
    clean_df = decontamination.drop_contaminated(
        make_documents(spark, TEXTS), make_benchmark(spark, BENCHMARK_ITEMS)
    )
    assert collect_sorted_tuples(clean_df) == [
        (doc_id, text)
        for doc_id, text in enumerate(TEXTS)
        if not compute_expected_contamination(text)[3]
    ]


def test_removes_benchmark_spans_and_preserves_other_text(spark):
    texts = [
        "« Ünï: SHORT, sweet item! Rest\n",
        "short sweet item",
        "(short sweet item) x",
        "clean, text ",
        None,
    ]
    docs = make_documents(spark, texts).withColumn("n_chars", F.lit(99))
    clean_df = decontamination.cut_benchmark_spans(
        docs, make_benchmark(spark, BENCHMARK_ITEMS)
    )
    assert column(clean_df, "text") == ["« Ünï: Rest\n", "", "(x", "clean, text ", None]
    assert column(clean_df, "n_chars") == [12, 0, 2, 99, 99]


@pytest.mark.parametrize(
    ("items", "expected"), [([], ([], [], False)), ([(None, "b")], ([1], [], True))]
)
def test_empty_benchmark_has_no_hits_and_null_item_ids_are_omitted(
    spark, items, expected
):
    benchmark_df = rows(spark, "item_id bigint, text string", items)
    report_df = decontamination.contamination_report(
        make_documents(spark, ["a b"]), benchmark_df
    )
    assert collect_sorted_tuples(report_df, "hit_words", "items", "contaminated") == [
        expected
    ]


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    for data_dir in (
        sample_dir,
        write_corpus(tmp_path, TEXTS[:-1], [], BENCHMARK_ITEMS),
    ):
        with duckdb.connect() as connection:
            for name in ("documents", "benchmark"):
                connection.read_parquet(f"{data_dir}/{name}.parquet").to_table(name)
            expected = connection.sql(expected_sql.CONTAMINATION).to_arrow_table()
        assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)
