"""Corpus table readers and column expressions shared by all operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_tokenizer_file(filename: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
    ) as file:
        return file.read()


def sanitize_text(column: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def document_key() -> Column:
    """Build the document join key from the id and text hash. Using a struct makes the join null-safe."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a decimal string, modulo ``num_folds``, equals ``fold``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold
