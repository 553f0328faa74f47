"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, redact and encode.

Each stage consumes the full output of the previous one. All stages except the last preserve the input columns,
including any extra ones. Null text is treated as empty, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tapeline.llm import (
    corpus,
    decontamination,
    jaccard_join,
    pii,
    quality_classifier,
    queries,
)
from tapeline.llm.byte_bpe import ByteBpe
from tapeline.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the labelled corpus. Identical texts get the same prediction."""
    return quality_classifier.filter_by_quality(
        docs, queries.quality_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate repeated rows."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return decontamination.drop_contaminated(
        docs, corpus.read(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data by marks such as "[EMAIL]". Every row stays."""
    return pii.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with byte-level BPE, returning ``doc_id``, ``ids`` and ``n_tokens``."""
    return ByteBpe(
        spark, corpus.read_tokenizer_file(queries.BYTE_BPE_RANKS_FILE)
    ).encode_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("byte_bpe", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in shared storage."""
    docs = corpus.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
