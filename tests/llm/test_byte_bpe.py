"""Test SentencePiece-based encoding against tiktoken, and decoding back to bytes."""

import base64
import hashlib
import random

import pytest
import tiktoken

from tapeline.llm import corpus, queries
from tapeline.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, parse_ranks
from tests.compare import collect_sorted_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, column, make_documents, generate_prose


def make_tiktoken_encoding(rank_file):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=parse_ranks(rank_file),
        special_tokens={},
    )


def make_rank_file(*tokens):
    token_ranks = [
        *((bytes([byte]), byte) for byte in range(256)),
        *zip(tokens, range(300, 999, 10)),
    ]
    return b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for token, rank in token_ranks
    )


def assert_matches_tiktoken(spark, rank_file, texts):
    bpe = ByteBpe(spark, rank_file)
    actual = collect_sorted_tuples(
        bpe.encode_documents(make_documents(spark, texts)).withColumn(
            "decoded", bpe.decode()
        )
    )
    expected = make_tiktoken_encoding(rank_file).encode_ordinary_batch(
        [text or "" for text in texts]
    )
    assert actual == [
        (i, ids, len(ids), (text or "").encode())
        for i, (ids, text) in enumerate(zip(expected, texts))
    ]


@pytest.mark.parametrize("name", [queries.BYTE_BPE_RANKS_FILE, "byte_bpe_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(1)
    alphabet = [*map(chr, range(0x250)), *"    \n\n''stdellaa00", *" 　​星ж\U0001f600"]
    random_texts = ["".join(rng.choices(alphabet, k=size)) for size in range(300)]
    assert_matches_tiktoken(
        spark,
        corpus.read_tokenizer_file(name),
        [*EDGE_CASE_TEXTS, *random_texts, generate_prose(1, 60_000), " " * 5000],
    )


def test_pre_tokenization_matches_tiktoken_across_unicode_versions(spark):
    """After a letter or digit, "'s" is its own pre-token; any other symbol is grouped with the apostrophe."""
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = [
        "".join(
            f"{chr(code_point)}'s " for code_point in code_points[start : start + 64]
        )
        for start in range(0, len(code_points), 64)
    ]
    assert_matches_tiktoken(spark, make_rank_file(b"'s"), texts)


def test_ties_merge_leftmost_first_and_whole_tokens_skip_merging(spark):
    assert_matches_tiktoken(
        spark,
        make_rank_file(b"aa", b"xyz", b"bc", b"ab"),
        ["aaa", "xyz", "xyzx", "abc", "aabcab"],
    )


def test_unknown_ids_decode_to_null(spark):
    token_ids = [[97, 300], None, [299], [97, -1], [10**6], [None]]
    ids_df = spark.createDataFrame(enumerate(token_ids), "doc_id int, ids array<int>")
    decoded_df = ids_df.withColumn(
        "bytes", ByteBpe(spark, make_rank_file(b"\0\xff")).decode()
    )
    assert column(decoded_df, "bytes") == [b"a\0\xff", b"", None, None, None, None]


def test_parse_ranks_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        parse_ranks(b"YQ== 0")


def test_query_hashes_token_ids_and_decoded_bytes(spark, sample_dir):
    texts = column(corpus.read(spark, sample_dir, "documents"), "text")
    expected = make_tiktoken_encoding(
        corpus.read_tokenizer_file(queries.BYTE_BPE_RANKS_FILE)
    ).encode_ordinary_batch(texts)
    assert collect_sorted_tuples(queries.byte_bpe_round_trip(spark, sample_dir)) == [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(part.encode()).hexdigest()
                for part in (",".join(map(str, ids)), text)
            ),
        )
        for doc_id, (ids, text) in enumerate(zip(expected, texts))
    ]
