"""Test token records against the reference tokenizer. Some tests corrupt files deliberately."""

import shutil
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tapeline.llm import corpus, queries, records
from tapeline.llm.words import WordEncoder, Words
from tests.build import rows
from tests.compare import collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, column, make_documents, generate_prose

EOS_TOKEN_ID = 2


def expected_ids(texts, tokenizer_file=queries.RECORD_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_buffer(corpus.read_tokenizer_file(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]


def write(docs, output_dir, tokenizer_file=queries.RECORD_TOKENIZER_FILE, **options):
    encoder = records.TextEncoder(
        corpus.read_tokenizer_file(tokenizer_file),
        drops_white_space=tokenizer_file == queries.RECORD_TOKENIZER_FILE,
    )
    records.write_records(docs, str(output_dir), encoder, EOS_TOKEN_ID, **options)
    return records.read_index(docs.sparkSession, str(output_dir))


@pytest.mark.parametrize("name", [queries.RECORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_records_store_token_ids_in_doc_id_order(spark, tmp_path, name):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 50_000), "one"]
    output_dir = tmp_path / "100% a dataset"
    records_df = records.read_records(
        write(make_documents(spark, texts), output_dir, name, shards=3), str(output_dir)
    )
    expected = expected_ids(texts, name)
    offsets = accumulate(map(len, expected), initial=0)
    actual = [
        (doc_id, start, np.frombuffer(ids, "<u4").tolist())
        for doc_id, start, ids in records_df.collect()
    ]
    assert actual == list(zip(range(len(texts)), offsets, expected))
    shard_bytes = b"".join(
        path.read_bytes() for path in sorted(output_dir.glob("records/*.rec"))
    )
    assert shard_bytes == b"".join(
        records.encode_record(doc_id, np.array(ids))
        for doc_id, ids in enumerate(expected)
    )


def test_query_returns_checksum_per_document(spark, sample_dir):
    expected = expected_ids(column(corpus.read(spark, sample_dir, "documents"), "text"))
    offsets = accumulate(map(len, expected), initial=0)
    assert collect_sorted_tuples(
        queries.token_records(spark, sample_dir), "start", "n_tokens", "ids_crc32"
    ) == [
        (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for start, ids in zip(offsets, expected)
    ]


def test_seeded_shuffle_is_deterministic_and_index_filter_selects_records(
    spark, tmp_path
):
    index_df = write(
        make_documents(spark, [generate_prose(seed, 5) for seed in range(40)]),
        tmp_path,
        shards=2,
    )
    first_order, second_order = (
        [
            row.doc_id
            for row in records.read_records(index_df, str(tmp_path), 7).collect()
        ]
        for _ in range(2)
    )
    assert first_order == second_order != sorted(first_order) == list(range(40))
    assert collect_sorted_tuples(
        records.read_records(index_df.filter("doc_id IN (3, 39)"), str(tmp_path)),
        "doc_id",
    ) == [(3,), (39,)]


def test_null_ids_sort_first_and_duplicate_rows_are_preserved(spark, tmp_path):
    index_df = write(
        rows(
            spark,
            "doc_id bigint, text string",
            [(5, "a"), (None, "a a"), (5, "a"), (-1, None)],
        ),
        tmp_path,
    )
    assert collect_sorted_tuples(
        records.read_records(index_df, str(tmp_path)), "start", "doc_id"
    ) == [(0, None), (3, -1), (4, 5), (6, 5)]


def test_orphaned_shard_is_ignored_but_corrupt_shard_raises(spark, tmp_path):
    docs = make_documents(spark, ["first text", "second text"])
    index_df = write(docs, tmp_path, shards=1)
    (shard_path,) = tmp_path.glob("records/*.rec")
    shutil.copy(shard_path, shard_path.with_name("000000-lost.rec"))
    assert records.read_records(index_df, str(tmp_path)).count() == 2
    with pytest.raises(FileExistsError):
        write(docs, tmp_path)
    shard_path.write_bytes(shard_path.read_bytes()[:-1])
    with pytest.raises(PythonException, match="damaged"):
        records.read_records(index_df, str(tmp_path)).collect()


def test_decode_record_detects_every_single_bit_flip():
    record = records.encode_record(7, np.array([70_000, 1]))
    assert records.decode_record(record)[1].tolist() == [70_000, 1]
    for bit in range(8 * len(record)):
        with pytest.raises(ValueError, match="damaged"):
            records.decode_record(
                (int.from_bytes(record) ^ 1 << bit).to_bytes(len(record))
            )


def test_word_encoder_returns_same_ids_after_cache_eviction():
    encode = WordEncoder(
        lambda words: [list(word.encode()) for word in words], capacity=30
    )
    for seed in range(6):
        texts = [generate_prose(seed, 20), "", generate_prose(seed + 1, 5)]
        expected = [list(text.replace(" ", "").encode()) for text in texts]
        assert encode(Words.split(pa.array(texts))).to_pylist() == expected
