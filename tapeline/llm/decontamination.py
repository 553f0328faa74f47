"""Finding benchmark passages in training text, with built-in functions only.

Texts are normalised to words: A to Z are lower-cased, and every ASCII character but a letter or a digit
separates. A *window* is 13 consecutive words of a benchmark item, or the whole of a shorter one. The
set of the windows' hashes is broadcast, and every position of every document probes it in the task that reads it.
Only the positions found there meet the windows themselves, and are hits if the words are equal. Nothing else but
one row per document is shuffled.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.binding import bind_once
from tapeline.llm.arrays import index_range
from tapeline.llm.corpus import document_key, sanitize_text
from tapeline.llm.joins import (
    broadcast_if_small,
    broadcast_size_ratio,
    apply_text_edits,
    exclude_by_key,
)
from tapeline.operators.rows import evaluate_once
from tapeline.scratch import materialize

WINDOW_WORDS = 13
# A document is contaminated if one in so many of its words is hit.
WORDS_PER_HIT = 20

# The set keeps 32 bits of each hash, its *mark*, in the row of its *slot*. So many share a row on average.
_FINGERPRINTS_PER_SLOT = 16
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``hit_words``, ``items`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. ``hit_words`` holds the positions, from 0, of the words inside
    any occurrence of a window; ``items`` the ids of those windows' items, sorted as text. A null or
    wordless text has no hits and such an item no windows. An item with a null id hits but isn't listed. Repeated
    rows get equal reports, an empty table none, and other columns are ignored.
    """
    found = _find_benchmark_matches(docs, benchmark, window_words)
    return (
        docs.select("doc_id", document_key())
        .join(materialize(found, "matches"), "key")
        .drop("key")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """The rows that aren't contaminated, with all their columns. Exactly one hit in 20 words contaminates."""
    return exclude_by_key(
        docs,
        _find_benchmark_matches(docs, benchmark, window_words).filter("contaminated"),
    )


def cut_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """All documents, without the words that are hit and the separators after them. ``n_chars``, if any, follows."""

    def cut(text: Column) -> Column:
        # Piece 0 is what precedes the first word; the space keeps it from being empty.
        pattern = f"^[{_SEPARATORS}]+|[^{_SEPARATORS}]+[{_SEPARATORS}]*"
        gone = F.transform("hit_words", lambda position: position + 1)
        kept = bind_once(
            F.regexp_extract_all(F.concat(F.lit(" "), text), F.lit(pattern), 0),
            lambda pieces: F.transform(
                F.array_except(index_range(F.size(pieces)), gone),
                lambda i: F.get(pieces, i),
            ),
        )
        return F.substr(F.array_join(kept, ""), F.lit(2))

    hits = _find_benchmark_matches(docs, benchmark, window_words).filter(
        F.size("hit_words") > 0
    )
    return apply_text_edits(docs, hits.select("key", "hit_words"), cut)


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Every item's distinct windows: ``item``, ``window`` and ``window_hash``."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), _words().alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = items.filter(F.size("words") > 0).withColumn("start", F.explode(starts))
    windows = windows.select(
        "item", F.slice("words", "start", window_words).alias("window")
    ).distinct()
    return windows.withColumn("window_hash", F.xxhash64(_word_hashes("window")))


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """The report by ``key``. A set that is too large for one broadcast is probed in several passes."""
    windows = materialize(build_benchmark_windows(benchmark, window_words), "windows")
    by_length = dict(windows.groupBy(F.size("window")).count().collect()) or {
        window_words: 0
    }
    slot = F.pmod(
        "window_hash", F.lit(sum(by_length.values()) // _FINGERPRINTS_PER_SLOT + 1)
    ).alias("slot")
    hash_set = materialize(
        windows.groupBy(slot).agg(F.collect_set(_window_fingerprint()).alias("marks")),
        "hash-set",
    )
    passes = max(1, math.ceil(broadcast_size_ratio(hash_set)))

    positions = _explode_word_windows(docs, sorted(by_length)).select("*", slot)
    spelled = broadcast_if_small(windows)
    suspects = (
        _probe(positions, hash_set.filter(F.col("slot") % passes == number))
        for number in range(passes)
    )
    parts = [
        materialize(_verify_candidates(part, spelled), "hits") for part in suspects
    ]

    def united(column: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(column)))).alias(
            column
        )

    found = (
        reduce(DataFrame.unionByName, parts)
        .groupBy("key", "n_words")
        .agg(united("hit_words"), united("items"))
    )
    hit = F.size("hit_words").cast("long")
    return found.withColumn(
        "contaminated", (hit > 0) & (WORDS_PER_HIT * hit >= F.col("n_words"))
    )


def _explode_word_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Each run of words of these lengths, with its ``window_hash``. One is ``first``, even in a wordless text."""
    texts = evaluate_once(docs.select(document_key(), "text"), words=_words()).drop(
        "text"
    )
    return (
        evaluate_once(
            texts, hashes=_word_hashes("words"), n_words=F.size("words").cast("long")
        )
        .withColumn("length", F.explode(F.lit(lengths)))
        .withColumn(
            "start",
            F.explode(
                index_range(F.greatest(F.size("words") - F.col("length") + 1, F.lit(1)))
            ),
        )
        .withColumn(
            "window_hash", F.xxhash64(F.slice("hashes", F.col("start") + 1, "length"))
        )
        .withColumn("first", (F.col("start") == 0) & (F.col("length") == max(lengths)))
    )


def _probe(positions: DataFrame, hash_set: DataFrame) -> DataFrame:
    """The positions in the set, with their ``passage``. The first stays in any case, to report a clean document."""
    in_set = F.array_contains("marks", _window_fingerprint())
    passage = F.when(in_set, F.slice("words", F.col("start") + 1, "length")).alias(
        "passage"
    )
    probed = positions.join(F.broadcast(hash_set), "slot", "left").filter(
        in_set | F.col("first")
    )
    return probed.select("key", "n_words", "start", "window_hash", passage)


def _verify_candidates(suspects: DataFrame, windows: DataFrame) -> DataFrame:
    same_words = F.col("passage") == F.col("window")
    verified = suspects.join(windows, "window_hash", "left").select(
        "key",
        "n_words",
        F.when(
            same_words,
            F.struct("start", (F.col("start") + F.size("window") - 1).alias("last")),
        ).alias("span"),
        F.when(same_words, F.col("item")).alias("item"),
    )
    covered = F.flatten(
        F.transform(
            F.collect_set("span"), lambda span: F.sequence(span.start, span.last)
        )
    )
    return verified.groupBy("key", "n_words").agg(
        F.array_distinct(covered).alias("hit_words"),
        F.collect_set("item").alias("items"),
    )


def _window_fingerprint() -> Column:
    return F.shiftright("window_hash", 32).cast("int")


def _words() -> Column:
    lowered = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(f"[^{_SEPARATORS}]+"), 0)


def _word_hashes(words: str) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))
