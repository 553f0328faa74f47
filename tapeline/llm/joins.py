"""Size-aware broadcast joins, and helpers for filtering and updating documents by key."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.corpus import to_keyed_rows, sanitize_text
from tapeline.scratch import materialize

# Session config key that overrides the broadcast threshold, in bytes of the table serialised as JSON.
MAX_BROADCAST_BYTES_KEY = "spark.tapeline.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 24 << 20


def broadcast_size_ratio(df: DataFrame) -> float:
    """Return the ratio of a materialized table's size to the broadcast threshold."""
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_KEY, str(MAX_BROADCAST_BYTES))
    )
    return (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) / max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is within the broadcast threshold.

    Larger tables are shuffled. Because they are read directly from files, Spark can split skewed partitions.
    """
    return F.broadcast(df) if broadcast_size_ratio(df) <= 1 else df


def materialize_lookup_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize the smaller side of a join and apply :func:`broadcast_if_small`."""
    return broadcast_if_small(materialize(df, label))


def exclude_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the ``key`` column of ``keys``, using a left anti join."""
    return (
        to_keyed_rows(docs)
        .join(
            materialize_lookup_table(keys.select("key"), "dropped"), "key", "left_anti"
        )
        .select("row.*")
    )


def apply_text_edits(
    docs: DataFrame, edits: DataFrame, transform_text: Callable[[Column], Column]
) -> DataFrame:
    """Update ``text``, and ``n_chars`` if present, for documents with a matching row in ``edits``.

    ``edits`` must have at most one row per ``key``. ``transform_text`` receives the original text and may
    reference the other columns of ``edits``.
    """
    joined = to_keyed_rows(docs).join(
        materialize_lookup_table(edits.withColumn("edited", F.lit(True)), "edits"),
        "key",
        "left",
    )
    edited_texts = joined.select(
        "row",
        F.when(F.col("edited"), transform_text(sanitize_text("row.text"))).alias(
            "text"
        ),
    )
    row = F.col("row").withField("text", F.coalesce("text", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return edited_texts.select(row.alias("row")).select("row.*")
