"""Test PII seed detection against reference regexes, and pattern bootstrapping. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tapeline.llm import corpus, pii, queries
from tests.llm.texts import EDGE_CASE_TEXTS, column, make_documents, generate_prose

CARD_NUMBER = "4111 1111-1111 1111"


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def seeds(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if PII_RULES[kind][1](match[0])
    ]


def spans(spark, texts, **options):
    spans_per_doc = column(
        pii.find_personal_data(
            make_documents(spark, texts), pii.BootstrapConfig(**options)
        ),
        "spans",
    )
    return [[tuple(span.values()) for span in doc_spans] for doc_spans in spans_per_doc]


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        CARD_NUMBER,
        "a@b.example",
        "10.0.0.1",
        "256",
        "0",
        "+1 (555) 010-9999",
        *"..  --@+x_é\U0001f600\n",
        "007",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "999.1.2.3.4",
        "1.2.3.4.5.6.7.8",
        "0000000000001.2.3.4",
        f"{CARD_NUMBER}9",
    ]
    texts += ["".join(rng.choices(fragments, k=i % 40)) for i in range(1500)]
    assert spans(spark, texts, max_iterations=0) == list(map(seeds, texts))


def test_handles_long_runs_and_many_matches_without_truncation(spark):
    pii_dense_text = "é a@b.example 10.0.0.1 " * 4000
    texts = [
        "x" * 300_000 + " @",
        "1 " * 150_000,
        "7" * 300_000,
        "a@b" + ".c" * 100_000,
        pii_dense_text,
    ]
    assert spans(spark, texts) == [
        [],
        [],
        [],
        [("email", 0, 200_003)],
        seeds(pii_dense_text),
    ]


def test_bootstrapping_expands_seeds_only_through_specific_patterns(spark):
    def make_sentence(seed, phrase):
        return f"{generate_prose(seed, 6)} the {generate_prose(-seed, 3)} {phrase} {generate_prose(seed + 1000, 6)}"

    phrases = [f"Call me on +44 20 7946 0{number:03d}" for number in range(30)]
    phrases += [f"call me on 0161-496-{number:04d}" for number in range(12)]
    # The second pattern never appears next to a seed match. It is learned from the numbers the first pattern finds.
    phrases += [f"my extension: 0161-496-{number:04d}" for number in range(12)] + [
        "my extension: X-55501"
    ]
    phrases += [f"the user{number}@mail.example" for number in range(10)] + [
        "the B-52000"
    ]
    phrases += [f"order no. 2024-{number:04d}" for number in range(20)] + [
        "order no. 10.0.0.1"
    ]
    texts = [make_sentence(seed, phrase) for seed, phrase in enumerate(phrases, 1)]

    def get_discovered_values(**options):
        texts_with_spans = zip(texts, spans(spark, texts, **options))
        return {
            text[start:end]
            for text, doc_spans in texts_with_spans
            for kind, start, end in doc_spans
            if kind == pii.DISCOVERED_KIND
        }

    local_numbers = {f"0161-496-{number:04d}" for number in range(12)}
    assert get_discovered_values(max_iterations=1) == local_numbers
    assert get_discovered_values() == local_numbers | {"X-55501"}


def test_redaction_replaces_only_pii_spans(spark, tiny_broadcasts):
    expected = {
        f"\U0001f600 a@b.example, {CARD_NUMBER}.\n10.0.0.1": "\U0001f600 [EMAIL], [CARD].\n[IP]",
        "root@10.0.0.1 or +1 555.010.099.200 12 ok": "[EMAIL] or [PHONE] ok",
        "10.0.0.1 x": "[IP] x",
        "version 1.2.3 of 2024-01-01": "version 1.2.3 of 2024-01-01",
        "": "",
        None: None,
    }
    redacted_df = pii.redact(
        make_documents(spark, expected).withColumn("n_chars", F.length("text"))
    )
    assert column(redacted_df, "text") == list(expected.values())
    assert redacted_df.filter("n_chars != length(text)").isEmpty()


def test_query_counts_and_hashes_seed_spans(spark, sample_dir):
    texts = column(corpus.read(spark, sample_dir, "documents"), "text")
    result_rows = (
        queries.personal_data_spans(spark, sample_dir).orderBy("doc_id").collect()
    )
    for text, row in zip(texts, result_rows, strict=True):
        serialized_spans = ",".join(":".join(map(str, span)) for span in seeds(text))
        assert row[1:5] == tuple(serialized_spans.count(kind) for kind in PII_RULES)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
