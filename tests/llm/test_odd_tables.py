"""Test every operator on empty input and on nulls, duplicate rows, invalid UTF-8 and conflicting column names."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tapeline import scratch
from tapeline.llm import (
    corpus,
    decontamination,
    jaccard_join,
    language_id,
    language_model,
    pii,
    quality_classifier,
    quality_rules,
    queries,
    records,
    toxicity,
)
from tapeline.llm.byte_bpe import ByteBpe
from tests.ahead import prefetch_results
from tests.build import rows
from tests.llm.texts import DOCUMENT_SCHEMA, make_benchmark, labels, generate_prose

CONFLICTING_COLUMNS = [
    "key",
    "row",
    "score",
    "count",
    "words",
    "spans",
    "group",
    "size",
    "label",
    "edited",
    "hit_words",
    "a.b `c`",
]
ROWS = [
    *[(1, generate_prose(1, 80), "xx", "web", 5)] * 3,
    (None, generate_prose(2, 80), None, None, None),
    (None, None, None, None, None),
    (2, "", "xx", None, 0),
    (2, "broken bytes", None, "web", 1),
]


def round_trip(docs):
    output_dir = scratch.create_scratch_dir(docs.sparkSession, "test")
    encoder = records.TextEncoder(
        corpus.read_tokenizer_file(queries.RECORD_TOKENIZER_FILE),
        drops_white_space=True,
    )
    records.write_records(docs, output_dir, encoder, end_id=2, shards=2)
    return records.read_records(
        records.read_index(docs.sparkSession, output_dir), output_dir
    )


def with_benchmark(operator):
    return lambda docs: operator(
        docs, make_benchmark(docs.sparkSession, ["no such passage"])
    )


def train_model(module, docs):
    return module.train(docs, labels(docs.sparkSession, [None, 1, 0]))


def encoded(docs):
    return ByteBpe(
        docs.sparkSession, corpus.read_tokenizer_file(queries.BYTE_BPE_RANKS_FILE)
    ).encode_documents(docs)


def languages(docs):
    model = language_id.train(
        docs, corpus.read_tokenizer_file(queries.LANGUAGE_VOCABULARY_FILE), iterations=1
    )
    return docs.select("doc_id", language_id.predict_language(model))


REPORTS = {
    "records": round_trip,
    "contamination": with_benchmark(decontamination.contamination_report),
    "rules": quality_rules.quality_report,
    "join": jaccard_join.jaccard_join,
    "personal data": pii.find_personal_data,
    "language model": lambda docs: language_model.score(
        docs, language_model.train(docs)
    ),
    "language": languages,
    "encoding": encoded,
    "toxicity": lambda docs: docs.select(
        "doc_id", toxicity.toxicity(train_model(toxicity, docs))
    ),
}
# Each filter or text transform, paired with the indices of the ROWS it should retain.
FILTERS = {
    "keep good": (
        lambda docs: quality_classifier.filter_by_quality(
            docs, train_model(quality_classifier, docs), 0
        ),
        range(7),
    ),
    "keep by rules": (quality_rules.keep_by_rules, range(4)),
    "deduplicate": (jaccard_join.drop_near_duplicates, range(2, 7)),
    "decontaminate": (with_benchmark(decontamination.drop_contaminated), range(7)),
    "cut spans": (with_benchmark(decontamination.cut_benchmark_spans), range(7)),
    "redact": (pii.redact, range(7)),
}
OPERATORS = REPORTS | {name: operator for name, (operator, _) in FILTERS.items()}


def table(spark, values):
    """Build a documents DataFrame with conflicting columns, replacing the text "broken bytes" with invalid UTF-8."""
    text_col = F.when(
        F.col("text") == "broken bytes", F.unhex(F.lit("61FF20C3")).cast("string")
    ).otherwise(F.col("text"))
    return rows(spark, DOCUMENT_SCHEMA, values).withColumns(
        {"text": text_col} | {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def collect_comparable_rows(docs):
    return sorted(map(repr, docs.withColumn("text", F.hex("text")).collect()))


@pytest.fixture(scope="module", params=[ROWS, []], ids=["odd", "empty"])
def values(request):
    return request.param


@pytest.fixture(scope="module")
def results(request, spark, values):
    def run_operator(name):
        result_df = OPERATORS[name](table(spark, values))
        return (
            sorted(repr(row.doc_id) for row in result_df.collect())
            if name in REPORTS
            else collect_comparable_rows(result_df)
        )

    yield from prefetch_results(request, "name", run_operator)


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_one_row_per_input_row(results, values, name):
    assert results[name].result() == sorted(repr(row[0]) for row in values)


@pytest.mark.parametrize("name", FILTERS)
def test_filter_leaves_retained_rows_unchanged(spark, results, values, name):
    expected_rows = [
        row for index, row in enumerate(values) if index in FILTERS[name][1]
    ]
    assert results[name].result() == collect_comparable_rows(
        table(spark, expected_rows)
    )


@pytest.mark.parametrize(
    "native", ["contamination", "cut spans", "keep by rules", "redact"]
)
def test_native_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, monkeypatch, capsys, native
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    OPERATORS[native](table(spark, ROWS)).explain()
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", capsys.readouterr().out
    )
