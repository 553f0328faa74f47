"""Exact n-gram counts for a corpus, keyed by 64-bit hash.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Tasks pre-aggregate
their counts and shuffle sorted arrays to shards partitioned by hash range. A frequent n-gram therefore costs
only one entry per slice, and shard size is independent of corpus size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.arrays import index_range
from tapeline.llm.bloom import quantize_counts
from tapeline.llm.corpus import sanitize_text
from tapeline.llm.tasks import map_groups, map_slices, map_tasks
from tapeline.llm.words import (
    Words,
    extend_ngram_hashes,
    list_array,
    list_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    texts_to_utf8,
    utf8_to_texts,
)
from tapeline.scratch import materialize
from tapeline.session import get_shuffle_partitions

# Hash of the end-of-text token. It also serves as the first token's context, since both occur once per text.
END_TOKEN_HASH = np.uint64(0x9E3779B97F4A7C15)
TEXT_BYTES_PER_SHARD = 4 << 20
_ENTRIES_PER_ROW = 4096


@dataclass(frozen=True)
class Tokens:
    """Token hashes for a slice of texts."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = Words.split(pc.ascii_lower(texts))
        return cls(
            np.insert(words.hashes(), words.offsets[1:], END_TOKEN_HASH),
            words.offsets + np.arange(len(words.offsets)),
        )

    def ngrams(self, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (hashes, mask) for the n-grams ending at each token, for n from 1 to ``order``.

        The mask selects the n-grams that fit within their own text.
        """
        positions = (
            np.arange(len(self.hashes))
            - self.offsets[offsets_to_segment_ids(self.offsets)]
        )
        by_order = [(self.hashes, positions >= 0)]
        for n in range(2, order + 1):
            by_order.append(
                (
                    extend_ngram_hashes(np.roll(by_order[-1][0], 1), self.hashes),
                    positions >= n - 2,
                )
            )
        return by_order


@dataclass(frozen=True)
class NgramCounts:
    """Sharded n-gram counts.

    ``table`` holds byte-packed runs of sorted ``keys`` and their ``counts`` for each ``shard`` and ``n``.
    ``census[n - 1, level]`` is the number of distinct n-grams whose count quantizes to that level.
    """

    table: DataFrame
    census: np.ndarray
    tokens: int
    shards: int

    @property
    def order(self) -> int:
        return len(self.census)

    @property
    def vocabulary(self) -> int:
        return int(self.census[0].sum())

    def rows(self, max_n: int, least: int = 1, below: float = math.inf) -> DataFrame:
        """Return ``ngram`` and ``count`` for n-grams with ``n <= max_n`` and ``least <= count < below``."""

        def unpack_rows(keys: pa.Array, counts: pa.Array) -> pa.RecordBatch:
            ngrams, ngram_counts = unpack_runs(keys, counts)
            in_range = (ngram_counts >= least) & (ngram_counts < below)
            return pa.record_batch(
                {
                    "ngram": ngrams[in_range].view(np.int64),
                    "count": ngram_counts[in_range],
                }
            )

        runs = self.table.filter(F.col("n") <= max_n).select("keys", "counts")
        return map_slices(runs, unpack_rows, "ngram long, count long")

    def fetch_levels(
        self,
        bundles: DataFrame,
        wanted: Callable[[Tokens], np.ndarray],
        total_bytes: int,
    ) -> DataFrame:
        """Add a ``levels`` column of quantized n-gram counts to each numbered ``bundle`` of ``texts``.

        ``wanted`` returns the sorted n-gram hashes to look up; ``levels`` is null if there are none. Each bundle
        sends one array per shard and receives one byte per n-gram. When ``total_bytes`` is several times the size
        of the counted corpus, each shard is replicated that many times, salted by ``lane``, to bound its lookup load.
        """
        num_replicas = max(1, total_bytes // (self.shards * TEXT_BYTES_PER_SHARD))
        build_requests = partial(_build_lookup_requests, wanted, self.shards)
        request_schema = "shard long, bundle long, wanted array<long>"
        requests = map_tasks(
            bundles.select("texts", "bundle"), build_requests, request_schema
        ).withColumn("lane", F.col("bundle") % num_replicas)
        runs = self.table.select(
            "shard",
            "keys",
            "counts",
            F.explode(index_range(F.lit(num_replicas))).alias("lane"),
        )
        response_schema = "shard long, bundle long, levels array<byte>"
        responses = map_groups(
            requests.unionByName(runs, True),
            ["shard", "lane"],
            _resolve_lookup_requests,
            response_schema,
        )
        ordered_levels = F.flatten(
            F.sort_array(F.collect_list(F.struct("shard", "levels"))).levels
        )
        return bundles.join(
            responses.groupBy("bundle").agg(ordered_levels.alias("levels")),
            "bundle",
            "left",
        )


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def count_ngrams(docs: DataFrame, order: int) -> NgramCounts:
    """Count n-grams across all rows, including duplicates, for n from 1 to ``order``."""
    shards = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(count_text_bytes(docs) / TEXT_BYTES_PER_SHARD),
    )
    run_schema = "shard long, n long, keys binary, counts binary"
    runs = map_slices(
        docs.select(sanitize_text()), partial(_count_slice, order, shards), run_schema
    )
    merged = map_groups(
        runs,
        ["n", "shard"],
        _merge_shard,
        f"{run_schema}, total long, census array<long>",
    )
    table = materialize(merged, "ngram-counts")

    histogram = np.zeros((order, quantize_counts(np.iinfo(np.int64).max) + 1), np.int64)
    for n, level, num_ngrams in (
        table.select("n", F.posexplode("census"))
        .groupBy("n", "pos")
        .sum("col")
        .collect()
    ):
        histogram[n - 1, level] = num_ngrams
    return NgramCounts(
        table,
        histogram,
        table.filter(F.col("n") == 1).agg(F.sum("total")).first()[0] or 0,
        shards,
    )


def unpack_runs(keys: pa.Array, counts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed runs into keys and counts. Each run uses the smallest byte width that fits its largest count."""
    (key_bytes, key_offsets), (count_bytes, count_offsets) = texts_to_utf8(
        keys
    ), texts_to_utf8(counts)
    lengths = np.diff(key_offsets) // 8
    padded_bytes = np.zeros(len(key_bytes), np.uint8)
    padded_bytes[_stored_byte_mask(np.diff(count_offsets) // lengths, lengths)] = (
        count_bytes
    )
    return key_bytes.view("<u8"), padded_bytes.view("<i8")


def _pack_runs(
    keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Pack consecutive runs into bytes. Vectorized because larger corpora produce more, shorter runs per slice."""
    lengths = np.diff(offsets)
    widths = (np.frexp(np.maximum.reduceat(counts, offsets[:-1]))[1] + 7) // 8
    count_bytes = counts.astype("<i8").view(np.uint8)[
        _stored_byte_mask(widths, lengths)
    ]
    return {
        "keys": utf8_to_texts(keys.astype("<u8"), 8 * offsets).view(pa.binary()),
        "counts": utf8_to_texts(count_bytes, lengths_to_offsets(widths * lengths)).view(
            pa.binary()
        ),
    }


def _stored_byte_mask(widths: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a mask over each count's eight bytes, selecting those that its run stores."""
    return np.repeat(np.arange(8) < widths[:, None], lengths, axis=0).ravel()


def _split_by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted keys, returning the IDs of non-empty shards and the offsets of their runs."""
    shard_ids = ((keys >> 32) * shards >> 32).view(np.int64)
    run_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return shard_ids[run_starts], np.append(run_starts, len(keys))


def _count_slice(order: int, shards: int, texts: pa.Array) -> pa.RecordBatch:
    runs = []
    for n, (ngrams, is_valid) in enumerate(Tokens.of(texts).ngrams(order), 1):
        keys, counts = np.unique(ngrams[is_valid], return_counts=True)
        shard_ids, offsets = _split_by_shard(keys, shards)
        runs.append(
            pa.record_batch(
                {"shard": shard_ids, "n": np.full(len(shard_ids), n)}
                | _pack_runs(keys, counts, offsets)
            )
        )
    return pa.Table.from_batches(runs).combine_chunks().to_batches()[0]


def _merge_shard(runs: pa.Table) -> pa.Table:
    keys, counts = unpack_runs(
        runs["keys"].combine_chunks(), runs["counts"].combine_chunks()
    )
    sort_order = np.argsort(keys)
    key_starts = np.flatnonzero(np.append(True, np.diff(keys[sort_order]) != 0))
    keys, counts = keys[sort_order[key_starts]], np.add.reduceat(
        counts[sort_order], key_starts
    )
    run_starts = np.arange(0, len(keys), _ENTRIES_PER_ROW)
    group_columns = {
        name: pa.repeat(runs[name][0], len(run_starts)) for name in ("shard", "n")
    }
    histograms = [
        np.bincount(levels)
        for levels in np.split(quantize_counts(counts), run_starts[1:])
    ]
    summary = {"total": np.add.reduceat(counts, run_starts), "census": histograms}
    return pa.table(
        group_columns
        | _pack_runs(keys, counts, np.append(run_starts, len(keys)))
        | summary
    )


def _build_lookup_requests(
    wanted: Callable[[Tokens], np.ndarray],
    shards: int,
    slices: Iterator[list[pa.Array]],
) -> Iterator[pa.RecordBatch]:
    for bundles, bundle_ids in slices:
        for texts, bundle_id in zip(bundles, bundle_ids):
            keys = wanted(Tokens.of(texts.values))
            shard_ids, offsets = _split_by_shard(keys, shards)
            runs = list_array(offsets, keys.view(np.int64))
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "bundle": pa.repeat(bundle_id, len(shard_ids)),
                    "wanted": runs,
                }
            )


def _resolve_lookup_requests(group: pa.Table) -> pa.Table:
    requests = group.filter(group["bundle"].is_valid())
    runs = group.filter(group["bundle"].is_null())
    keys, counts = unpack_runs(
        runs["keys"].combine_chunks(), runs["counts"].combine_chunks()
    )
    lookup_keys = requests["wanted"].combine_chunks()
    indices = pc.index_in(lookup_keys.flatten(), pa.array(keys.view(np.int64)))
    levels = pa.array(quantize_counts(counts), pa.int8()).take(indices).fill_null(0)
    return requests.select(["shard", "bundle"]).append_column(
        "levels", list_array(list_offsets(lookup_keys), levels)
    )
