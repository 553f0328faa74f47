"""Test sampling training data from tables with duplicate IDs."""

from pyspark.sql import functions as F

from tapeline.llm.sampling import labelled_sample, stratified_sample
from tests.build import rows
from tests.compare import collect_sorted_tuples


def test_stratified_sample_preserves_each_rows_label(spark):
    input_rows = [
        (1, "hello", "en"),
        (1, "hallo", "de"),
        (None, "hola", "es"),
        (2, "unlabelled", None),
    ]
    sample_df = stratified_sample(
        rows(spark, "doc_id bigint, text string, lang string", input_rows),
        "lang",
        10_000,
    )
    assert collect_sorted_tuples(sample_df, "text", "label") == [
        ("hallo", "de"),
        ("hello", "en"),
        ("hola", "es"),
    ]


def test_duplicate_keys_in_both_tables_do_not_cause_join_explosion(spark):
    """A many-to-many join would produce 90 billion rows."""
    duplicates_df = spark.range(300_000).select(
        F.least("id", F.lit(0)).alias("doc_id"), F.lit("same").alias("text")
    )
    sample_df = labelled_sample(
        duplicates_df, duplicates_df.withColumn("label", F.lit(1)), 10_000
    )
    assert collect_sorted_tuples(sample_df, "text", "label") == [("same", 1)]
