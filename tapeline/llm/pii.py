"""Personal data by bootstrapped extraction (after Agichtein and Gravano, 2000), with built-in functions only.

Addresses and numbers whose format can be checked are the *seeds*. Every other token with a digit is a
candidate. The words next to a mention are its *patterns*, and patterns and instances form a graph in which
trust spreads from the seeds: a pattern is as reliable as its instances, and an instance as its patterns.
So "call me on", learnt from international numbers, finds local ones, and these teach further patterns.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.functions.binding import bind_once
from tapeline.llm.arrays import prefix_scan
from tapeline.llm.corpus import document_key, sanitize_text
from tapeline.llm.joins import (
    broadcast_size_ratio,
    materialize_lookup_table,
    apply_text_edits,
)
from tapeline.operators.rows import evaluate_once
from tapeline.scratch import materialize

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

# Possessive runs and look-behinds change no match; they keep the search linear and off the stack on long runs.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Six or more letters, digits and inner joiners, at least one of them a digit.
_CANDIDATE = r"(?<![\p{L}0-9_@./-])(?=[\p{L}_@./-]*+[0-9])[\p{L}0-9_@./-]{5,}[\p{L}0-9]"
# Contexts are looked for within so many characters of a mention.
_CONTEXT_CHARS = 60


@dataclass(frozen=True)
class BootstrapConfig:
    """When a pattern is accepted, and how far trust may drift from the seeds.

    It needs ``min_support`` different trusted instances and a mean trust of ``min_confidence``. Also, at least
    ``min_specificity`` of all its occurrences in the corpus must adjoin a mention, which rules out "the".
    """

    min_support: int = 5
    min_confidence: float = 0.5
    min_specificity: float = 0.2
    max_iterations: int = 4


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Per row: ``doc_id`` and ``spans``, each with ``kind``, ``start`` and ``end``, by kind and then by start.

    Positions count code points from 0, with the end excluded. Seeds are the leftmost matches of each kind that
    pass its check, so seeds of different kinds may overlap. Discovered identifiers come last and overlap nothing;
    once trusted, one is reported wherever it occurs. A text without any, such as a null one, has an empty list.
    Repeated rows get equal spans and add no support. An empty table gives no rows, and other columns are ignored.
    """
    return _detect_spans(docs, bootstrap).select("key.doc_id", "spans")


def redact(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """All documents, with each span replaced by its kind, as in "[EMAIL]". ``n_chars``, if any, follows.

    Overlapping spans become one mark, named after the first. A null text stays null, and all other columns pass.
    """

    def mark(span: Column, covered: Column) -> Column:
        return F.when(
            span.start >= covered, F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
        ).otherwise("")

    found = _detect_spans(docs, bootstrap).filter(F.size("spans") > 0).distinct()
    return apply_text_edits(
        docs, found, lambda text: _replace_spans(text, F.col("spans"), mark)
    )


def find_trusted_instances(
    docs: DataFrame, mentions: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Each ``instance`` that is a seed or fills an accepted pattern, with its ``trust`` and the flag ``seed``."""
    uses = mentions.withColumn("pattern", F.explode_outer("patterns")).groupBy(
        "pattern", "instance"
    )
    edges = materialize(
        uses.agg(
            F.count("*").alias("uses"),
            F.max(F.col("kind") != DISCOVERED_KIND).alias("seed"),
        ),
        "edges",
    )
    seeds = edges.filter("seed").select(
        "instance", F.lit(1.0).alias("confidence"), "seed"
    )
    specific = materialize_lookup_table(
        _select_specific_patterns(docs, edges, bootstrap), "specific-patterns"
    )
    graph = materialize(
        edges.join(specific, "pattern").select("pattern", "instance"), "graph"
    )

    def noisy_or(votes: DataFrame) -> DataFrame:
        trust = 1 - F.product(1 - F.col("confidence"))
        return materialize(
            votes.groupBy("instance").agg(
                trust.alias("trust"), F.max("seed").alias("seed")
            ),
            "trust",
        )

    trusted = noisy_or(seeds)
    for _ in range(bootstrap.max_iterations):
        scores = graph.join(trusted, "instance", "left").groupBy("pattern")
        confidence = F.sum("trust") / (F.count("*") + 1)
        scores = scores.agg(
            F.count("trust").alias("support"), confidence.alias("confidence")
        )
        reliable = (F.col("support") >= bootstrap.min_support) & (
            F.col("confidence") >= bootstrap.min_confidence
        )
        accepted = materialize_lookup_table(scores.filter(reliable), "patterns")
        if accepted.isEmpty():
            break
        votes = graph.join(accepted, "pattern").select(
            "instance", "confidence", F.lit(False).alias("seed")
        )
        known = trusted.count()
        trusted = noisy_or(seeds.unionByName(votes))
        if trusted.count() == known:
            break
    return trusted


def _detect_spans(docs: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    found = materialize(_extract_document_mentions(docs), "mentions")
    trusted = find_trusted_instances(
        docs, found.select(F.inline(F.concat("seeds", "candidates"))), bootstrap
    )
    discovered = materialize_lookup_table(
        trusted.filter(~F.col("seed")).select("instance"), "discovered"
    )
    confirmed = found.select("key", F.inline("candidates")).join(discovered, "instance")
    added = confirmed.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("added")
    )
    seeds = F.transform(
        "seeds",
        lambda m: F.struct(*(m[name].alias(name) for name in ("kind", "start", "end"))),
    )
    both = found.select("key", seeds.alias("seeds")).join(
        materialize_lookup_table(added, "added"), "key", "left"
    )
    return both.select(
        "key", F.concat("seeds", F.coalesce("added", F.array())).alias("spans")
    )


def _select_specific_patterns(
    docs: DataFrame, edges: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """The patterns with enough instances whose words, counted over the whole corpus, often adjoin a mention."""
    patterns = (
        edges.dropna()
        .groupBy("pattern")
        .agg(F.count("*").alias("instances"), F.sum("uses").alias("uses"))
    )
    patterns = patterns.filter(F.col("instances") >= bootstrap.min_support)
    patterns = materialize(
        patterns.withColumn("phrase", F.xxhash64("pattern.words")), "frequent-patterns"
    )

    places = docs.select(_tokens(sanitize_text()).alias("tokens")).select(
        "tokens", F.posexplode("tokens")
    )
    pair = F.xxhash64("col", F.coalesce(F.get("tokens", F.col("pos") + 1), F.lit(" ")))
    phrases = places.select(F.explode(F.array(F.xxhash64("col"), pair)).alias("phrase"))
    if broadcast_size_ratio(patterns) <= 1:
        phrases = phrases.join(F.broadcast(patterns), "phrase", "left_semi")
    counted = patterns.join(phrases.groupBy("phrase").count(), "phrase")
    return counted.filter(
        F.col("uses") >= bootstrap.min_specificity * F.col("count")
    ).select("pattern")


def _extract_document_mentions(docs: DataFrame) -> DataFrame:
    text = F.col("text")
    texts = evaluate_once(
        docs.select(document_key(), sanitize_text().alias("text")),
        has_digit=text.rlike("[0-9]"),
    )
    seeds = F.concat(
        _extract_mentions("email", text, _EMAIL, text.contains("@")),
        _extract_mentions("ip", text, _IP, F.col("has_digit"), _is_ip),
        _extract_mentions("card", text, _CARD, F.col("has_digit"), _is_card),
        _extract_mentions(
            "phone",
            text,
            _PHONE,
            F.col("has_digit"),
            lambda match: F.length(_extract_digits(match)).between(8, 15),
        ),
    )

    def blank(span: Column, covered: Column) -> Column:
        return F.repeat(F.lit("\0"), span.end - F.greatest(span.start, covered))

    rest = F.when(
        F.size("seeds") > 0, _replace_spans(text, F.col("seeds"), blank)
    ).otherwise(text)
    searched = evaluate_once(evaluate_once(texts, seeds=seeds), rest=rest)
    candidates = _extract_mentions(
        DISCOVERED_KIND, F.col("rest"), _CANDIDATE, F.col("has_digit")
    )
    return searched.select("key", "seeds", candidates.alias("candidates"))


def _extract_mentions(
    kind: str,
    text: Column,
    pattern: str,
    possible: Column,
    valid: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """The valid matches with their spans and patterns. Positions are the running lengths of matches and gaps."""

    def locate(matches: Column, gaps: Column) -> Column:
        def mention(match: Column, i: Column, passed: Column) -> Column:
            end = F.get(passed, i + 1)
            return F.struct(
                F.lit(kind).alias("kind"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                F.lower(match).alias("instance"),
                _extract_context_patterns(F.get(gaps, i), F.get(gaps, i + 1)).alias(
                    "patterns"
                ),
            )

        lengths = F.transform(
            matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match)
        )
        return bind_once(
            prefix_scan(lengths, _add),
            lambda passed: F.transform(matches, lambda m, i: mention(m, i, passed)),
        )

    located = bind_once(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            bind_once(F.split(text, pattern), lambda gaps: locate(matches, gaps)),
        ),
    )
    return F.coalesce(
        F.when(possible, F.filter(located, lambda mention: valid(mention.instance))),
        F.array(),
    )


def _extract_context_patterns(before: Column, after: Column) -> Column:
    """The last word and the last two words before a mention, and the first two after it."""

    def pattern(side: str, tokens: Column, start: int, length: int) -> Column:
        words = F.struct(
            F.lit(side).alias("side"), F.slice(tokens, start, length).alias("words")
        )
        return F.when(F.size(tokens) >= length, words)

    left = bind_once(
        _tokens(F.right(before, F.lit(_CONTEXT_CHARS))),
        lambda tokens: F.array(
            pattern("before", tokens, -1, 1), pattern("before", tokens, -2, 2)
        ),
    )
    right = bind_once(
        _tokens(F.left(after, F.lit(_CONTEXT_CHARS))),
        lambda tokens: F.array(pattern("after", tokens, 1, 2)),
    )
    return F.filter(F.concat(left, right), F.isnotnull)


def _replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Put ``replacement(span, end of all spans before it)`` in each span's place. Spans may overlap."""

    def join(chars: Column, ordered: Column, covered: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return F.concat_ws(
                "", F.slice(chars, start + 1, F.greatest(end - start, F.lit(0)))
            )

        def piece(span: Column, i: Column) -> Column:
            return F.concat(
                between(F.get(covered, i), span.start),
                replacement(span, F.get(covered, i)),
            )

        return F.concat_ws(
            "",
            F.transform(ordered, piece),
            between(F.element_at(covered, -1), F.size(chars)),
        )

    def in_order(ordered: Column) -> Column:
        covered = prefix_scan(ordered.end, lambda left, right: F.greatest(left, right))
        return bind_once(
            F.split(text, ""),
            lambda chars: bind_once(covered, lambda ends: join(chars, ordered, ends)),
        )

    by_start = F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return bind_once(F.sort_array(by_start), in_order)


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0)


def _add(left: Column, right: Column) -> Column:
    return left + right


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(match: Column) -> Column:
    """16 to 19 digits that pass Luhn's check."""

    def worth(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (place % 2 + 1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(match)), ""), worth),
        F.lit(0),
        _add,
    )
    return F.length(_extract_digits(match)).between(16, 19) & (total % 10 == 0)
