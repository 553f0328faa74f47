"""Byte-level BPE tokenizer built from a rank file and backed by SentencePiece.

Rank-based BPE repeatedly merges the adjacent pair whose concatenation has the lowest rank. SentencePiece's BPE
merges the pair whose concatenation has the highest score, and both break ties by taking the leftmost pair. A
model whose pieces are the tokens, one character per byte, scored by negative rank and with normalisation
disabled, therefore produces the same ids. That model is serialised directly from the vocabulary, without training.
"""

import base64
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tapeline.llm.corpus import sanitize_text
from tapeline.llm.tasks import map_values
from tapeline.llm.words import WordEncoder, Words, list_array, list_offsets

# Pre-tokenization pattern used by the public byte-level vocabularies. Tokens never cross a pre-token boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches characters unassigned in Arrow's Unicode tables, the only ones on which newer regex engines disagree.
_UNASSIGNED_CHAR_PATTERN = r"[^\pL\pN\pM\pP\pS\pZ\pC]"

# Map byte b to the letter U+0100 + b, so pieces never contain whitespace, control characters or partial characters.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}


class ByteBpe:
    """Column functions for a BPE vocabulary. Each rank file line has a Base64 token and its rank, which is its id."""

    def __init__(
        self, spark: SparkSession, rank_file: bytes, split_pattern: str = SPLIT_PATTERN
    ):
        self._model = spark.sparkContext.broadcast(
            serialise_model(parse_ranks(rank_file))
        )
        self._split_pattern = split_pattern

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text as token ids, treating special tokens as plain text. Null or empty text gives an empty array."""
        model, pattern = self._model, self._split_pattern
        return map_values(
            lambda texts: _load_codec(model.value).encode(texts, pattern),
            "array<int>",
            sanitize_text(text),
        )

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode token ids to bytes. A null array gives empty bytes; any out-of-vocabulary id gives null."""
        model = self._model
        return map_values(
            lambda id_lists: _load_codec(model.value).decode(id_lists), "binary", ids
        )

    def encode_documents(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids`` and ``n_tokens`` for each row, including duplicates. Other columns are ignored."""
        return docs.select("doc_id", self.encode().alias("ids")).withColumn(
            "n_tokens", F.size("ids").cast("long")
        )


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a rank file into a token-to-rank mapping. All 256 single-byte tokens must be present."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.strip().splitlines())
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a token for every byte.")
    return ranks


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """Serialise the tokens as a SentencePiece ``ModelProto``. Piece 0 is the required but unused unknown piece."""
    pieces = [_encode_proto_field(1, b"<unk>") + _encode_proto_field(3, 2)]
    for token in filter(None, ranks):
        pieces.append(
            _encode_proto_field(1, _token_to_piece(token).encode())
            + _encode_proto_field(2, -float(ranks[token]))
        )
    bpe_trainer = _encode_proto_field(3, 2)
    # Disable the dummy prefix, extra whitespace removal and whitespace escaping.
    identity_normaliser = (
        _encode_proto_field(1, b"identity")
        + _encode_proto_field(3, 0)
        + _encode_proto_field(4, 0)
        + _encode_proto_field(5, 0)
    )
    return (
        b"".join(_encode_proto_field(1, piece) for piece in pieces)
        + _encode_proto_field(2, bpe_trainer)
        + _encode_proto_field(3, identity_normaliser)
    )


def split_pre_tokens(texts: pa.Array, split_pattern: str) -> pa.ListArray:
    """Split each text into matches of the pattern, using Unicode 16 letter and digit classes like tiktoken.

    ``regex`` is faster but uses a later Unicode version, so texts with recent characters fall back to ``tokenizers``.
    """
    regex_findall = regex.compile(split_pattern).findall
    fallback_pre_tokenize = Split(
        Regex(split_pattern), "removed", invert=True
    ).pre_tokenize_str

    def split_text(text: str, use_fallback: bool) -> pa.ListArray:
        return pa.array(
            [
                (
                    [match for match, _ in fallback_pre_tokenize(text)]
                    if use_fallback
                    else regex_findall(text)
                )
            ],
            pa.list_(pa.string()),
        )

    has_unassigned_chars = pc.match_substring_regex(texts, _UNASSIGNED_CHAR_PATTERN)
    return pa.concat_arrays(
        list(map(split_text, texts.to_pylist(), has_unassigned_chars.to_pylist()))
    )


class _Codec:
    """Encoder and decoder for a loaded SentencePiece model. Token ranks are recovered from piece scores."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        piece_ids = list(range(1, len(self._processor)))
        self._rank_of_piece = -np.array(
            [0, *self._processor.get_score(piece_ids)], np.int32
        )
        tokens = np.full(self._rank_of_piece.max() + 2, None)
        for rank, piece in zip(
            self._rank_of_piece[1:], self._processor.id_to_piece(piece_ids)
        ):
            tokens[rank] = _piece_to_token(piece)
        self._tokens = pa.array(tokens, pa.binary())
        self._encode_words = WordEncoder(self._encode_pre_tokens)

    def encode(self, texts: pa.Array, split_pattern: str) -> pa.ListArray:
        piece_ids = self._encode_words(Words.of(split_pre_tokens(texts, split_pattern)))
        return list_array(
            list_offsets(piece_ids), self._rank_of_piece[piece_ids.flatten().to_numpy()]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        oov_index = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > oov_index), oov_index, ids)
        )
        return pc.binary_join(list_array(list_offsets(id_lists), tokens), b"")

    def _encode_pre_tokens(self, pre_tokens: list[str]) -> list[list[int]]:
        """Encode pre-tokens as piece ids. Those in the vocabulary stay whole, even if no merges would produce them."""
        mapped_pre_tokens = [
            _token_to_piece(pre_token.encode()) for pre_token in pre_tokens
        ]
        bpe_encodings = self._processor.encode(mapped_pre_tokens, num_threads=1)
        return [
            [exact_id] if exact_id else piece_ids
            for exact_id, piece_ids in zip(
                self._processor.piece_to_id(mapped_pre_tokens), bpe_encodings
            )
        ]


@lru_cache(maxsize=1)
def _load_codec(model: bytes) -> _Codec:
    return _Codec(model)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _piece_to_token(piece: str) -> bytes:
    return piece.translate(_CHAR_TO_BYTE).encode("latin-1")


def _encode_proto_field(field_number: int, value: bytes | int | float) -> bytes:
    """Encode one field in the Protocol Buffers wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
