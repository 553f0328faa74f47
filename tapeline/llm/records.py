"""Store token ids as length-delimited binary records, with a separate index for random access.

A dataset is a directory of record files and two Parquet tables. All numbers are little-endian::

    record  = length: uint64, length checksum: uint32, payload, payload checksum: uint32
    payload = doc_id: int64, has doc_id: uint8, bytes per token id: uint8, token ids: uint16 or uint32

Checksums are CRC-32, masked with a rotation and an addition so that data containing embedded checksums is
still protected. ``index`` stores each record's location, and ``files`` stores each file's global token offset.

Each task attempt writes uniquely named files, and only files listed in the index belong to the dataset.
Spark commits the index, so executor loss and task retries can't corrupt or duplicate a record.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapeline.llm.corpus import sanitize_text
from tapeline.llm.joins import materialize_lookup_table
from tapeline.llm.tasks import map_slices, map_tasks
from tapeline.llm.words import TOKEN_IDS_TYPE, WordEncoder, Words, list_offsets
from tapeline.operators.ordered import prefix_sum, with_prefix_aggregates
from tapeline.session import get_shuffle_partitions
from tapeline.sources.files import FileSystemClient

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<q?B")
_INDEX_SCHEMA = "doc_id long, shard int, file string, offset long, size long, ids_before long, n_tokens long"
_INDEX_ARROW_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "shard": pa.int32(), "file": pa.string()}
    | dict.fromkeys(["offset", "size", "ids_before", "n_tokens"], pa.int64())
)


@dataclass(frozen=True)
class TextEncoder:
    """Wraps a ``tokenizers`` tokenizer, defined by the contents of its JSON file. No special tokens are added.

    Set ``drops_white_space`` only if the tokenizer discards whitespace. Each distinct word is then encoded only once.
    """

    definition: bytes
    drops_white_space: bool = False

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self.drops_white_space:
            return _build_word_encoder(self.definition)(Words.split(texts))
        return pa.array(
            (_encode(self.definition, [text])[0] for text in texts.to_pylist()),
            TOKEN_IDS_TYPE,
        )


def write_records(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Write a new dataset in ascending ``doc_id`` order, with one record per row: its token ids followed by ``end_id``.

    Null ids sort first, ties are broken by text hash, and duplicate rows are preserved. Null or empty text
    produces only ``end_id``, and empty input produces an empty dataset. Extra columns are ignored.
    ``shards`` sets the number of files and tasks, and defaults to the session's shuffle partition count.
    """
    spark = docs.sparkSession
    fs = FileSystemClient(spark, folder)
    fs.make_own_folder(f"{folder}/records")
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    records_dir = fs.absolute(f"{folder}/records")

    # Including the source partition id lets even identical rows spread across shards.
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    rows = docs.select(
        sanitize_text().alias("text"),
        F.col("doc_id").cast("long"),
        F.spark_partition_id().alias("origin"),
    )
    sorted_rows = rows.repartitionByRange(
        shards or get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sharded_rows = sorted_rows.select("text", "doc_id", F.spark_partition_id())
    index = map_tasks(
        sharded_rows,
        lambda slices: _write_file(
            slices, records_dir, broadcast_encoder.value, end_id
        ),
        _INDEX_SCHEMA,
    )
    index.write.parquet(f"{folder}/index")

    shard_totals = (
        _read_raw_index(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    file_starts = with_prefix_aggregates(
        shard_totals,
        [],
        "shard",
        F.floor(F.col("shard") / 4096),
        file_start=prefix_sum("n_tokens"),
    )
    file_starts.select("shard", "file_start").write.parquet(f"{folder}/files")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's ``doc_id``, ``file``, ``offset``, ``size``, ``n_tokens`` and ``start`` (global token offset)."""
    file_starts = materialize_lookup_table(
        spark.read.schema("shard int, file_start long").parquet(f"{folder}/files"),
        "file-starts",
    )
    index = _read_raw_index(spark, folder).join(file_starts, "shard")
    start = F.col("file_start") + F.col("ids_before")
    return index.select(
        "doc_id", "file", "offset", "size", "n_tokens", start.alias("start")
    )


def read_records(
    index: DataFrame, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read the records for any subset of :func:`read_index` as ``doc_id``, ``start`` and ``ids`` (packed uint32).

    Records are returned in stored order, or in a reproducible random order if a seed is given.
    An invalid record length or checksum fails the job.
    """
    records_dir = FileSystemClient(index.sparkSession, folder).absolute(
        f"{folder}/records"
    )
    sort_key = (
        F.col("start")
        if shuffle_seed is None
        else F.xxhash64(F.lit(shuffle_seed), "start")
    )
    sorted_index = index.repartitionByRange(
        get_shuffle_partitions(index.sparkSession), sort_key
    ).sortWithinPartitions(sort_key)
    read_slice = partial(_read_records_at_offsets, records_dir)
    return map_slices(
        sorted_index.select("size", "file", "offset", "start"),
        read_slice,
        "doc_id long, start long, ids binary",
    )


def encode_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Encode a non-empty sequence of token ids as a binary record."""
    bytes_per_id = 2 if token_ids.max() < 1 << 16 else 4
    payload = (
        _HEADER.pack(doc_id or 0, doc_id is not None, bytes_per_id)
        + token_ids.astype(f"<u{bytes_per_id}").tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def decode_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Validate a record from :func:`encode_record` and return its document id and token ids."""
    length, payload = record[:8], record[12:-4]
    if record[8:12] != _masked_checksum(length) or length != _LENGTH.pack(len(payload)):
        raise ValueError("A record's length is damaged.")
    if record[-4:] != _masked_checksum(payload):
        raise ValueError("A record's payload is damaged.")
    doc_id, has_id, bytes_per_id = _HEADER.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=_HEADER.size
    )


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def _write_file(
    slices: Iterator[list[pa.Array]], folder: str, encoder: TextEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_file_system(folder)
    file, tokens_written = None, 0
    with ExitStack() as stack:
        for texts, doc_ids, shards in slices:
            if file is None:
                shard = shards[0].as_py()
                file_name = f"{shard:06d}-{uuid.uuid4().hex}.rec"
                file = stack.enter_context(
                    fs.open_output_stream(f"{path}/{file_name}", buffer_size=1 << 20)
                )
            encoded, index_entries = encoder(texts), []
            offsets = list_offsets(encoded)
            token_ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id)
            for doc_id, (start, stop) in zip(
                doc_ids.to_pylist(), pairwise(offsets + np.arange(len(offsets)))
            ):
                record = encode_record(doc_id, token_ids[start:stop])
                index_entries.append(
                    (
                        doc_id,
                        shard,
                        file_name,
                        file.tell(),
                        len(record),
                        tokens_written + start,
                        stop - start,
                    )
                )
                file.write(record)
            tokens_written += len(token_ids)
            yield pa.record_batch(list(zip(*index_entries)), schema=_INDEX_ARROW_SCHEMA)


def _read_records_at_offsets(
    folder: str, sizes: pa.Array, names: pa.Array, offsets: pa.Array, starts: pa.Array
) -> pa.RecordBatch:
    """Read a slice's records in file and offset order, and return them in the requested order."""
    fs, path = _resolve_file_system(folder)
    doc_ids = [None] * len(sizes)
    packed_ids = [None] * len(sizes)
    locations = sorted(
        zip(
            names.to_pylist(), offsets.to_pylist(), sizes.to_pylist(), range(len(sizes))
        )
    )
    for file_name, file_locations in groupby(
        locations, key=lambda location: location[0]
    ):
        with fs.open_input_file(f"{path}/{file_name}") as file:
            for _, offset, size, row in file_locations:
                doc_ids[row], token_ids = decode_record(file.read_at(size, offset))
                packed_ids[row] = token_ids.astype("<u4").tobytes()
    return pa.record_batch(
        {"doc_id": pa.array(doc_ids, pa.int64()), "start": starts, "ids": packed_ids}
    )


def _read_raw_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def _build_word_encoder(definition: bytes) -> WordEncoder:
    return WordEncoder(partial(_encode, definition))


def _encode(definition: bytes, texts: list[str]) -> list[list[int]]:
    """Encode texts as one pre-tokenized sequence, which uses only the task's core and has the lowest per-text overhead."""
    encoding = _load_tokenizer(definition).encode(
        texts, is_pretokenized=True, add_special_tokens=False
    )
    token_ids = encoding.ids
    offsets = np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1)).tolist()
    return [token_ids[start:stop] for start, stop in pairwise(offsets)]
