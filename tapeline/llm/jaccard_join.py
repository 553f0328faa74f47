"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Documents with identical n-gram sets collapse into one *node*, so exact duplicates add no cost.
2. Nodes are shuffled by band hash. Nodes that share a bucket are candidates.
3. Candidates are grouped by the minimum node id across their buckets (the ``crowd`` column). A group's leader is
   its most central node, the one in the largest buckets. Nodes similar enough to the leader to be guaranteed
   links form the group's *core* cell, which needs no pairwise comparison; the rest form a second cell.
4. Cells are hash-partitioned into blocks of bounded size. Two blocks whose cells share a bucket form a *tile*, in
   which one task verifies their candidate pairs on the full sets. Each pair belongs to only one tile.
5. A tile emits each node's link count and one edge to its component's representative, never the pairs themselves.

Each text is therefore shuffled once per neighbouring block rather than per band or pair, and no bucket is capped.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm import minhash
from tapeline.llm.corpus import document_key, to_keyed_rows, sanitize_text
from tapeline.llm.joins import materialize_lookup_table, exclude_by_key
from tapeline.llm.tasks import map_groups, map_values
from tapeline.operators.components import component_roots
from tapeline.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose Jaccard similarity is at least ``threshold``.

    Similarity is computed on sets of n-grams of ``ngram_words`` lower-cased words. LSH bands and rows are chosen
    from ``max_hashes`` hashes so that a pair exactly at the threshold is found with probability ``recall``, and
    more similar pairs with higher probability. A block holds about ``block_ngrams`` n-grams.
    """

    threshold: float = 0.8
    ngram_words: int = 5
    recall: float = 0.9999
    max_hashes: int = 288
    block_ngrams: int = 500_000


# Minimum weight of an n-gram set when sizing blocks, so that the row count per block is also bounded.
_MIN_WEIGHT = 500


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_links`` to other rows, and ``class_id``, its connected component's minimum id.

    Exact copies and duplicate rows are linked like any others. Texts without words have no links. Null ids sort first.
    """
    clusters = _cluster_documents(docs, similarity, count_links=True)
    return clusters.select(
        "key.doc_id", F.col("first.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each :func:`jaccard_join` cluster, deduplicating repeated rows."""
    clusters = (
        _cluster_documents(docs, similarity, count_links=False)
        .groupBy("key", "first")
        .count()
    )
    duplicates = materialize(
        clusters.filter((F.col("key") != F.col("first")) | (F.col("count") > 1)),
        "surplus",
    )
    unique_docs = exclude_by_key(docs, duplicates)
    repeated_root_keys = duplicates.filter(F.col("key") == F.col("first")).select("key")
    if repeated_root_keys.isEmpty():
        return unique_docs
    deduplicated_roots = (
        to_keyed_rows(docs)
        .join(materialize_lookup_table(repeated_root_keys, "repeated"), "key")
        .dropDuplicates(["key"])
    )
    return unique_docs.union(deduplicated_roots.select("row.*"))


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each row's ``key``, its cluster's minimum key as ``first``, and ``n_links``.

    ``n_links`` is only accurate when ``count_links`` is true.
    """
    banding = minhash.LshBanding.for_recall(
        similarity.threshold, similarity.recall, similarity.max_hashes
    )
    compute_sketches = partial(
        minhash.sketches, n=similarity.ngram_words, banding=banding
    )
    sketch_col = map_values(
        compute_sketches,
        "struct<size: long, fingerprint: binary, bands: array<long>>",
        sanitize_text(),
    )
    sketches = materialize(
        docs.select(document_key(), sketch_col.alias("sketch")).select(
            "key", "sketch.*"
        ),
        "sketches",
    )
    distinct_sets = sketches.filter(F.col("size") > 0).groupBy(
        "fingerprint", "size", "bands"
    )
    distinct_sets = distinct_sets.agg(
        F.min("key").alias("key"), F.count("*").alias("copies")
    )
    nodes = materialize(
        distinct_sets.withColumn("node", F.xxhash64("fingerprint")), "nodes"
    )

    # Jaccard distance is a metric, so nodes within half the threshold distance of a leader are all pairwise linked.
    # For clustering alone, each node only needs to be linked to the leader.
    core_threshold = (
        (1 + similarity.threshold) / 2 if count_links else similarity.threshold
    )
    postings = _find_shared_postings(nodes)
    cell_assignments = _assign_cells(docs, nodes, postings, similarity, core_threshold)
    core_links = cell_assignments.filter("cell.core").select(
        "key",
        F.col("leader_key").alias("towards"),
        (F.col("cell_copies") - F.col("copies")).alias("links"),
    )
    links = materialize(
        _verify_in_tiles(cell_assignments, postings, similarity).unionByName(
            core_links
        ),
        "links",
    )

    roots = component_roots(links.select("key", "towards")).toDF("key", "first")
    intra_node_links = nodes.select(
        "key",
        "fingerprint",
        F.col("key").alias("first"),
        (F.col("copies") - 1).alias("links"),
    )
    node_stats = (
        intra_node_links.unionByName(links.drop("towards"), True)
        .unionByName(roots, True)
        .groupBy("key")
    )
    node_stats = node_stats.agg(
        F.max("fingerprint").alias("fingerprint"),
        F.min("first").alias("first"),
        F.sum("links").alias("n_links"),
    )
    linked_nodes = node_stats.filter(
        (F.col("n_links") > 0) | (F.col("first") != F.col("key"))
    ).drop("key")
    return sketches.join(
        materialize_lookup_table(linked_nodes, "classes"), "fingerprint", "left"
    ).select(
        "key",
        F.coalesce("first", "key").alias("first"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _find_shared_postings(nodes: DataFrame) -> DataFrame:
    """Return the ``band`` and ``node`` postings of buckets with at least two nodes.

    Each posting includes the bucket's minimum node id (``least``) and node count (``nodes``).
    """
    postings = nodes.select("node", F.explode("bands").alias("band"))
    buckets = postings.groupBy("band").agg(
        F.min("node").alias("least"), F.count("*").alias("nodes")
    )
    shared_buckets = materialize_lookup_table(
        buckets.filter(F.col("nodes") > 1), "buckets"
    )
    return materialize(postings.join(shared_buckets, "band"), "postings")


def _assign_cells(
    docs: DataFrame,
    nodes: DataFrame,
    postings: DataFrame,
    similarity: SimilarityConfig,
    core_threshold: float,
) -> DataFrame:
    """Return each candidate with its ``text``, assigned ``cell`` and that cell's document count (``cell_copies``)."""
    node_groups = postings.groupBy("node").agg(
        F.min("least").alias("crowd"), F.sum("nodes").alias("centrality")
    )
    candidates = materialize(
        nodes.join(node_groups, "node").drop("fingerprint"), "candidates"
    )
    texts = docs.select(document_key(), sanitize_text().alias("text"))
    texts = texts.join(
        materialize_lookup_table(candidates.select("key"), "wanted"), "key"
    ).distinct()
    candidates = materialize(candidates.join(texts, "key"), "candidate-texts")

    leader = F.max(F.struct("centrality", "key", "text"))
    leaders = candidates.groupBy("crowd").agg(
        leader.key.alias("leader_key"), leader.text.alias("leader_text")
    )
    with_leaders = candidates.join(
        materialize_lookup_table(leaders, "leaders"), "crowd"
    )
    is_core = partial(
        minhash.are_similar, n=similarity.ngram_words, threshold=core_threshold
    )
    with_core_flag = with_leaders.withColumn(
        "core", map_values(is_core, "boolean", "text", "leader_text")
    )
    with_core_flag = materialize(with_core_flag.drop("leader_text"), "cores")

    num_blocks = F.ceil(
        F.sum(F.greatest("size", F.lit(_MIN_WEIGHT))) / similarity.block_ngrams
    )
    cells = with_core_flag.groupBy("crowd", "core").agg(
        num_blocks.alias("blocks"), F.sum("copies").alias("cell_copies")
    )
    cell_assignments = with_core_flag.join(
        materialize_lookup_table(cells, "cells"), ["crowd", "core"]
    )
    return cell_assignments.withColumn("cell", F.struct("crowd", "core", "blocks"))


def _verify_in_tiles(
    cell_assignments: DataFrame, postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs, returning one row per tile and linked node.

    Each row has the node's ``key``, link count (``links``) and component representative in that tile (``towards``).
    """
    cells_by_bucket = postings.join(
        cell_assignments.select("node", "cell"), "node"
    ).groupBy("band")
    cells_by_bucket = cells_by_bucket.agg(F.collect_set("cell").alias("cells"))
    cells_by_node = postings.join(
        materialize_lookup_table(cells_by_bucket, "bucket-cells"), "band"
    ).groupBy("node")
    cells_by_node = cells_by_node.agg(
        F.array_distinct(F.flatten(F.collect_set("cells"))).alias("cells")
    )

    cells_to_compare = F.filter(
        "cells", lambda cell: ~cell.core | (cell != F.col("cell"))
    )
    replicated = cell_assignments.join(cells_by_node, "node").withColumn(
        "other_cell", F.explode(cells_to_compare)
    )
    replicated = replicated.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), F.col("other_cell.blocks") - 1))
    )
    own_block = F.struct("cell", F.pmod("node", "cell.blocks").alias("block"))
    other_block = F.struct(
        F.col("other_cell").alias("cell"), F.col("other_block").alias("block")
    )
    tiles = replicated.select(
        *("key", "copies", "bands", "text"),
        F.least(own_block, other_block).alias("left_block"),
        F.greatest(own_block, other_block).alias("right_block"),
        (own_block <= other_block).alias("left"),
        (own_block >= other_block).alias("right"),
    )
    key_type = cell_assignments.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, towards {key_type}, links long"
    return map_groups(
        tiles, ["left_block", "right_block"], partial(_verify_tile, similarity), schema
    )


def _verify_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    ngram_sets = minhash.ngram_sets(
        tile["text"].combine_chunks(), similarity.ngram_words
    )
    bands = (
        tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(ngram_sets), -1)
    )
    adjacency = minhash.verify_candidate_pairs(
        ngram_sets,
        bands,
        tile["left"].to_numpy(),
        tile["right"].to_numpy(),
        similarity.threshold,
    )
    link_counts = adjacency.astype(np.int64) @ tile["copies"].to_numpy()
    component_keys = tile["key"].take(minhash.component_labels(adjacency))
    return pa.table(
        {"key": tile["key"], "towards": component_keys, "links": link_counts}
    ).filter(link_counts > 0)
