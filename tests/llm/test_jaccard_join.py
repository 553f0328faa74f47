"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tapeline.llm import corpus, jaccard_join, minhash, queries
from tapeline.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tests.build import rows
from tests.compare import collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, column, make_documents, generate_prose


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[:5],
    "ONE\n",
    "one two",
    # Variants of one document: some highly similar, some loosely linked and some not linked at all.
    *(apply_random_edits(generate_prose(1, 200), seed, seed % 6) for seed in range(90)),
    # A transitive chain of near-duplicates whose first and last documents don't overlap.
    *(numbered_words(start, start + 104) for start in range(0, 160, 8)),
    # Jaccard similarities of exactly 80/100 and 79/100, at and just below the threshold.
    *(numbered_words(1000, stop) for stop in (1104, 1084)),
    *(numbered_words(2000, stop) for stop in (2104, 2083)),
    *(f"{generate_prose(2, 100)} {generate_prose(seed, 30)}" for seed in range(10, 40)),
    *(apply_random_edits(generate_prose(3, 30_000), seed, 400) for seed in range(2)),
]


def cluster_by_brute_force(texts):
    """Return (doc_id, class_id, n_links) for each text by comparing all pairs."""
    tokenized_texts = [
        [word.decode().lower() for word in (text or "").encode().split()]
        for text in texts
    ]
    ngram_sets = [
        {
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, 1))
            if words
        }
        for words in tokenized_texts
    ]
    cluster_ids, link_counts = list(range(len(texts))), Counter()
    for (i, a), (j, b) in combinations(enumerate(ngram_sets), 2):
        if a and 9 * len(a & b) >= 4 * (len(a) + len(b)):
            link_counts.update([i, j])
            min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, link_counts[doc_id])
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def test_clusters_and_link_counts_match_brute_force(spark):
    assert collect_sorted_tuples(
        jaccard_join.jaccard_join(make_documents(spark, TEXTS))
    ) == cluster_by_brute_force(TEXTS)


def test_result_is_unchanged_when_large_groups_are_split_into_blocks(
    spark, tiny_broadcasts
):
    assert collect_sorted_tuples(
        jaccard_join.jaccard_join(
            make_documents(spark, TEXTS), SimilarityConfig(block_ngrams=8000)
        )
    ) == cluster_by_brute_force(TEXTS)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = column(corpus.read(spark, sample_dir, "documents"), "text")
    assert collect_sorted_tuples(
        queries.near_duplicate_classes(spark, sample_dir)
    ) == cluster_by_brute_force(texts)


def test_deduplication_keeps_one_row_with_lowest_id_per_cluster(spark):
    docs = make_documents(spark, TEXTS)
    deduplicated_df = drop_near_duplicates(docs.union(docs.filter("doc_id < 30")))
    assert collect_sorted_tuples(deduplicated_df) == [
        (doc_id, TEXTS[doc_id])
        for doc_id, cluster_id, _ in cluster_by_brute_force(TEXTS)
        if cluster_id == doc_id
    ]


def test_rows_with_null_or_duplicate_ids_are_clustered_normally(spark):
    input_rows = [(None, "a b"), (4, "a b"), (4, "a b"), (4, "other"), (9, "other")]
    joined_df = jaccard_join.jaccard_join(
        rows(spark, "doc_id bigint, text string", input_rows)
    )
    assert collect_sorted_tuples(joined_df) == [
        (None, None, 2),
        (4, None, 2),
        (4, None, 2),
        (4, 4, 1),
        (9, 4, 1),
    ]


def test_close_variants_of_one_document_skip_pairwise_verification(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_verify_tile", lambda *_: 1 / 0)
    variants_df = make_documents(
        spark,
        [
            apply_random_edits(generate_prose(1, 300), seed, 0 if seed == 77 else 2)
            for seed in range(400)
        ],
    )
    assert set(
        collect_sorted_tuples(
            jaccard_join.jaccard_join(variants_df), "class_id", "n_links"
        )
    ) == {(0, 399)}


def test_lsh_banding_achieves_target_recall():
    banding = minhash.LshBanding.for_recall(0.8, 0.9, 64)
    assert (
        banding.chance(0.8)
        >= 0.9
        > minhash.LshBanding(banding.bands - 1, banding.rows).chance(0.8)
    )
    texts = [
        numbered_words(start, start + size)
        for start in range(0, 200_000, 100)
        for size in (54, 44)
    ]
    bands = minhash.sketches(pa.array(texts), 5, banding).field("bands").to_pylist()
    num_candidate_pairs = sum(
        bool(set(a) & set(b)) for a, b in zip(bands[::2], bands[1::2])
    )
    assert num_candidate_pairs / 2000 == pytest.approx(banding.chance(0.8), abs=0.02)
    with pytest.raises(ValueError, match="can't reach"):
        minhash.LshBanding.for_recall(0.1, 0.9999, 8)
