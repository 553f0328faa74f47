"""Queries that run each operator over a full corpus directory and return one row per document.

Models are trained on a subset of the documents. ``held_out`` flags the rest, which can be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.llm import (
    corpus,
    language_id,
    language_model,
    pii,
    quality_classifier,
    records,
    toxicity,
)
from tapeline.llm.byte_bpe import ByteBpe
from tapeline.llm.decontamination import contamination_report
from tapeline.llm.jaccard_join import jaccard_join
from tapeline.llm.quality_rules import quality_report
from tapeline.scratch import create_scratch_dir

RECORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LANGUAGE_VOCABULARY_FILE = "piece_bpe_32k.model"
QUALITY_TEST_FOLD = (2, 4)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through token records and return each document's position, length and checksum."""
    output_dir = create_scratch_dir(spark, "token-records")
    encoder = records.TextEncoder(
        corpus.read_tokenizer_file(RECORD_TOKENIZER_FILE), drops_white_space=True
    )
    records.write_records(
        corpus.read(spark, data_dir, "documents"), output_dir, encoder, END_OF_DOCUMENT
    )
    stored_records = records.read_records(
        records.read_index(spark, output_dir), output_dir
    )
    n_tokens = (F.length("ids") / 4).cast("long")
    return stored_records.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, with a digest of the matched items."""
    report = contamination_report(
        corpus.read(spark, data_dir, "documents"),
        corpus.read(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        _digest("items").alias("items_sha256"),
        "contaminated",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the quality rules for its language and source."""
    report = quality_report(corpus.read(spark, data_dir, "documents"))
    return report.withColumn("broken_rules", F.array_join("broken_rules", ",")).drop(
        "key"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join(corpus.read(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has personal data, as "kind:start:end", with counts and a digest of the seeds."""

    def format_spans(*kinds: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind.isin(*kinds))
        return F.transform(
            matching_spans,
            lambda span: F.concat_ws(":", span.kind, span.start, span.end),
        )

    return pii.find_personal_data(corpus.read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(format_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.SEED_KINDS
        ),
        _digest(format_spans(*pii.SEED_KINDS)).alias("base_sha256"),
        F.array_join(format_spans(*pii.SEED_KINDS, pii.DISCOVERED_KIND), ",").alias(
            "spans"
        ),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus, plus the unigram baseline."""
    docs = corpus.read(spark, data_dir, "documents")
    held_out = corpus.in_fold(0, 10)
    model = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.counts.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the corpus."""
    docs = corpus.read(spark, data_dir, "documents")
    held_out = corpus.in_fold(0, 5)
    model = language_id.train(
        docs.filter(~held_out), corpus.read_tokenizer_file(LANGUAGE_VOCABULARY_FILE)
    )
    predictions = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        language_id.predict_language(model).alias("guess"),
    )
    return predictions.select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, with a model trained on 75% of the labels."""
    docs = corpus.read(spark, data_dir, "documents")
    score = quality_classifier.quality_score(quality_model(spark, data_dir))
    return _build_predictions(
        docs, corpus.in_fold(*QUALITY_TEST_FOLD), score, quality_classifier.MIN_SCORE
    )


def quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    """Train the classifier used by :func:`quality_scores`."""
    labels = _read_training_labels(
        spark, data_dir, "quality", corpus.in_fold(*QUALITY_TEST_FOLD)
    )
    return quality_classifier.train(corpus.read(spark, data_dir, "documents"), labels)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    bpe = ByteBpe(spark, corpus.read_tokenizer_file(BYTE_BPE_RANKS_FILE))
    return bpe.encode_documents(corpus.read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and toxic spans ("start:end"), training on 80% of the labels."""
    docs = corpus.read(spark, data_dir, "documents")
    held_out = corpus.in_fold(0, 5)
    model = toxicity.train(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    scored = docs.select("doc_id", toxicity.toxicity(model).alias("verdict"))
    spans = F.transform(
        "verdict.sentences",
        lambda sentence: F.concat_ws(":", sentence.start, sentence.end),
    )
    return _build_predictions(
        scored,
        held_out,
        F.col("verdict.score"),
        0.5,
        F.array_join(spans, ",").alias("sentences"),
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, held_out: Column
) -> DataFrame:
    return (
        corpus.read(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_column).alias("label"))
    )


def _build_predictions(
    df: DataFrame,
    held_out: Column,
    score: Column,
    threshold: float,
    *extra_columns: Column,
) -> DataFrame:
    scored = df.select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), *extra_columns
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(*scored.columns[:3], predicted, *scored.columns[3:])


def _digest(strings: Column | str) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
