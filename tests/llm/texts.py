"""Helpers for building small test corpora. All texts are synthetic, including the corrupted ones."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.build import make_arrow_table, rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12345 67,8 !!!",
    "It's  THEIR'S we'LL   wide\x1c\x85 gaps   \n\n  end  ",
    "İstanbul ΟΔΟΣ Straße K ǅ é ́x ﻿bom",
    "星星之火，可以燎原。" * 12,
    "emoji \U0001f600\U0001f600 \U0001d400 nul\0byte \x7f",
    "<|endoftext|> before <|startoftext|>after <unk> ▁under",
    "line\nline\n\n \nline\r\nline\r\nother",
    "a" * 3000,
    "la " * 400,
]


def generate_prose(
    seed: int, num_words: int, syllables: str = "ba ko ri tu me sa lo ni de vu pa gi"
) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(words))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with three partitions and IDs starting at 0."""
    return rows(spark, "doc_id bigint, text string", enumerate(texts)).repartition(3)


def labels(spark: SparkSession, values: Iterable[int | None]) -> DataFrame:
    return rows(spark, "doc_id bigint, label bigint", enumerate(values))


def make_benchmark(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create benchmark items with IDs starting at 8, so that lexicographic and numeric order differ."""
    return rows(spark, "item_id bigint, text string", enumerate(texts, 8))


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return (
        df.select("doc_id", df[name].alias("value"))
        .toArrow()
        .sort_by("doc_id")["value"]
        .to_pylist()
    )


def write_corpus(
    corpus_dir: object,
    texts: list[str | None],
    quality_labels: list[int | None],
    benchmark_items: list[str | None],
) -> str:
    """Write a corpus in which every label is non-toxic and return its directory path."""
    docs = [
        (doc_id, text, "xx", "web", text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    labels_table = make_arrow_table(
        "doc_id bigint, quality bigint", enumerate(quality_labels)
    )
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, docs), f"{corpus_dir}/documents.parquet"
    )
    pq.write_table(
        labels_table.append_column("toxic", pa.repeat(0, len(quality_labels))),
        f"{corpus_dir}/labels.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", enumerate(benchmark_items)),
        f"{corpus_dir}/benchmark.parquet",
    )
    return str(corpus_dir)
