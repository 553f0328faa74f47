"""Size-limited sampling of labelled documents for training classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.llm.corpus import document_key, sanitize_text
from tapeline.llm.joins import materialize_lookup_table
from tapeline.scratch import materialize

# Shorter texts are counted at this size, so that the byte limit also caps the row count.
MIN_TEXT_BYTES = 500


def labelled_sample(docs: DataFrame, labels: DataFrame, max_bytes: int) -> DataFrame:
    """Sample labelled documents up to ``max_bytes`` of total text, returning ``text``, ``label`` and ``lot``.

    ``labels`` must have ``doc_id`` and ``label``. Whole documents are sampled in hash order (``lot``), so the result
    is independent of partitioning. Null ids, null labels and texts larger than half the limit are excluded, and
    rows are deduplicated. Text is joined back only after sampling, to avoid shuffling the corpus.
    """
    distinct_labels = labels.select("doc_id", "label").dropna().distinct()
    labelled = (
        docs.select("doc_id", document_key(), _effective_text_size())
        .join(distinct_labels, "doc_id")
        .drop("doc_id")
    )
    return _draw_sample(docs, labelled, F.lit(0), max_bytes)


def stratified_sample(docs: DataFrame, label_column: str, max_bytes: int) -> DataFrame:
    """Sample like :func:`labelled_sample`, with up to ``max_bytes`` per value of ``label_column``. Ids may be null."""
    labelled = docs.select(
        document_key(), _effective_text_size(), F.col(label_column).alias("label")
    ).dropna(subset="label")
    return _draw_sample(docs, labelled, F.col("label"), max_bytes)


def _effective_text_size() -> Column:
    return F.greatest(F.octet_length("text"), F.lit(MIN_TEXT_BYTES)).alias("size")


def _draw_sample(
    docs: DataFrame, labelled: DataFrame, stratum: Column, max_bytes: int
) -> DataFrame:
    labelled = labelled.filter(F.col("size") <= max_bytes / 2)
    uniform_hash = F.xxhash64("key") / 2.0**64 + 0.5
    labelled = materialize(
        labelled.distinct().withColumns({"stratum": stratum, "lot": uniform_hash}),
        "labelled",
    )

    # Pre-sample to about twice the limit, so the task computing the exact running total stays small.
    fractions = labelled.groupBy("stratum").agg(
        (2 * max_bytes / F.sum("size")).alias("share")
    )
    candidates = labelled.join(
        materialize_lookup_table(fractions, "shares"), "stratum"
    ).filter(F.col("lot") <= F.col("share"))
    running_total = F.sum("size").over(
        Window.partitionBy("stratum").orderBy("lot", "key", "label")
    )
    sampled_keys = (
        candidates.withColumn("total", running_total)
        .filter(F.col("total") <= max_bytes)
        .select("key", "label", "lot")
    )
    texts = docs.select(document_key(), sanitize_text().alias("text")).join(
        materialize_lookup_table(sampled_keys, "chosen"), "key"
    )
    return materialize(texts.select("text", "label", "lot").distinct(), "sample")
