"""Quality rules whose thresholds adapt to each language and source, with built-in functions only.

What is a long word in English is a usual one in German, and a code forum has more symbols than a
newspaper. So instead of fixed cut-offs, each signal gets Tukey's far-out fences around the quartiles of
the document's own group. The quartiles come from sketches of all documents. Texts are read once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm import sketches
from tapeline.llm.arrays import filter_adjacent_duplicates, index_range
from tapeline.llm.corpus import document_key, sanitize_text
from tapeline.llm.joins import materialize_lookup_table, exclude_by_key
from tapeline.operators.lanes import AdaptiveSalter
from tapeline.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FENCE_IQR_MULTIPLIER = 3.0
MIN_GROUP_DOCUMENTS = 30

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRule:
    """A signal that is the ratio of two counts. ``min_spread`` keeps the fences off a group of nearly equal values."""

    name: str
    part: str
    whole: str
    min_spread: float
    two_sided: bool = False

    def signal(self) -> Column:
        return F.try_divide(self.part, self.whole)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", min_spread=0.4, two_sided=True),
    QualityRule("symbol_share", "n_symbols", "word_chars", min_spread=0.01),
    QualityRule("dup_line_share", "n_dup_lines", "n_lines", min_spread=0.12),
    QualityRule("repeat_share", "n_repeat_words", "n_words", min_spread=0.12),
)


def quality_report(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    spreads: float = FENCE_IQR_MULTIPLIER,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Per row: ``doc_id``, the counts of :func:`text_counts`, ``base_failed``, ``kept``, ``broken_rules`` and ``key``.

    ``docs`` also needs ``lang`` and ``source``; null is a value like any other there. A document fails the base
    if it has under 50 words, as a null one does, or over half of them are repeated. Otherwise it is kept unless
    a signal lies over ``spreads`` interquartile ranges beyond its group's quartiles; on a fence is inside.
    Repeated rows all count and get equal verdicts. An empty table gives no rows, and other columns are ignored.
    """
    group = F.struct("lang", "source").alias("group")
    counts = materialize(
        compute_text_counts(docs.select(document_key(), group, "text")), "text-counts"
    )
    fences = materialize(
        compute_group_fences(counts, rules, spreads, min_group_documents), "fences"
    )
    lanes = AdaptiveSalter(fences, ["group"])
    judged = lanes.join(lanes.deal(counts, "key"), fences.select("group", "fences"))

    def name_if_broken(rule: QualityRule) -> Column:
        fence = F.try_element_at("fences", F.lit(rule.name))
        return F.when(
            (rule.signal() > fence.high)
            | ((rule.signal() < fence.low) & rule.two_sided),
            rule.name,
        )

    words = F.col("n_words")
    failed = (words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * words
    )
    broken = F.array_compact(F.array(*map(name_if_broken, rules)))
    verdict = {
        "base_failed": failed,
        "kept": ~failed & (F.size(broken) == 0),
        "broken_rules": broken,
    }
    return judged.withColumns(verdict).select(
        "key.doc_id", *_COUNT_COLUMNS, *verdict, "key"
    )


def keep_by_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, **options: float
) -> DataFrame:
    """The documents that :func:`quality_report` keeps."""
    return exclude_by_key(
        docs, quality_report(docs, rules, **options).filter(~F.col("kept"))
    )


def compute_text_counts(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by counts over its words, which ASCII white space separates.

    ``n_lines`` counts the lines with a word and ``n_dup_lines`` those of them that equal an earlier one.
    ``n_repeat_words`` counts the words in any three consecutive words that occur more than once.
    """
    parts = texts.withColumn("text", sanitize_text()).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(_WORD), 0),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    counted = parts.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    return counted.drop("text", "words", "lines")


def compute_group_fences(
    counts: DataFrame,
    rules: Sequence[QualityRule],
    spreads: float,
    min_group_documents: int,
) -> DataFrame:
    """Per ``group``: its ``count`` of documents, and ``fences``, which maps each rule to ``low`` and ``high``.

    A group with too few documents takes the quartiles of its language, from the merged sketches of all sources.
    A signal that is 0/0 counts as 0 there.
    """
    signals = F.create_map(
        *(
            part
            for rule in rules
            for part in (F.lit(rule.name), F.zeroifnull(rule.signal()))
        )
    )
    values = counts.select("group", F.explode(signals).alias("rule", "value"))
    by_group = materialize(
        sketches.build_sketches(values, ["group", "rule"], "value"), "sketches"
    )
    by_group = by_group.withColumn("language", F.struct("group.lang"))

    def quartiles(table: DataFrame, keys: list[str], name: str) -> DataFrame:
        found = sketches.estimate_quantiles(table, keys, lower=0.25, upper=0.75)
        return found.select(*keys, F.struct("count", "lower", "upper").alias(name))

    own = quartiles(by_group, ["group", "language", "rule"], "own")
    pooled = quartiles(
        sketches.merge(by_group, ["language", "rule"]), ["language", "rule"], "pooled"
    )
    chosen = F.when(F.col("own.count") >= min_group_documents, F.col("own")).otherwise(
        F.col("pooled")
    )
    min_spreads = F.create_map(
        *(F.lit(part) for rule in rules for part in (rule.name, rule.min_spread))
    )
    reach = spreads * F.greatest(
        chosen["upper"] - chosen["lower"], F.element_at(min_spreads, F.col("rule"))
    )
    fence = F.struct(
        (chosen["lower"] - reach).alias("low"), (chosen["upper"] + reach).alias("high")
    )
    groups = own.join(
        materialize_lookup_table(pooled, "language-quartiles"), ["language", "rule"]
    ).groupBy("group")
    fences = F.map_from_entries(F.collect_list(F.struct("rule", fence)))
    return groups.agg(F.max("own.count").alias("count"), fences.alias("fences"))


def _count_repeated_words(words: Column) -> Column:
    """Sort the triples as plain numbers, a hash above a position, and compare as text only those whose hashes meet."""

    def triple(start: Column) -> list[Column]:
        return [F.get(words, start + step) for step in range(3)]

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *triple(start)).alias("text"), start.alias("start")
        )

    numbers = F.transform(
        index_range(F.size(words) - 2),
        lambda start: F.shiftleft(F.xxhash64(*triple(start)), 32) + start,
    )
    suspects = filter_adjacent_duplicates(
        F.sort_array(numbers), lambda number: F.shiftright(number, 32)
    )
    repeats = filter_adjacent_duplicates(
        F.sort_array(F.transform(suspects, spelled)), lambda repeat: repeat.text
    )
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(repeats, lambda r: F.sequence(r.start, r.start + 2)))
        )
    )
