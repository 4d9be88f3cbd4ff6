"""Byte-level BPE tokenisation with a published vocabulary, backed by SentencePiece.

The vocabulary's ranks are serialised as a SentencePiece model, without any training: each byte maps to one Unicode
character, each token to the piece made of those characters, and a piece's score is its negated rank, so that the
highest-scoring merge is the lowest-ranked one. The ids match those of tiktoken's `encode_ordinary`.

All functions preserve every row and column, overwriting any input column named like an output column. Null text is
encoded as an empty string, null ids decode to empty bytes, and special tokens are treated as ordinary text.
"""

import base64
import os
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainloom.llm.rows import batched_udf, unpack_rows
from rainloom.llm.text import null_to_empty

# The published pre-tokenisation pattern. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Byte b maps to code point U+0100 + b, a range with no special meaning to SentencePiece.
BYTE_TO_CODEPOINT = {byte: 0x100 + byte for byte in range(256)}
CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in BYTE_TO_CODEPOINT.items()}

# Enum values from SentencePiece's model format.
NORMAL_PIECE, UNKNOWN_PIECE, BPE_MODEL = 1, 2, 2

PRE_TOKEN_CACHE_SIZE = 300_000
MAX_CACHED_PRE_TOKEN_LENGTH = 64


@dataclass(frozen=True)
class Tokenizer:
    """A serialised SentencePiece model and its split pattern, small enough to ship in every task closure."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_tokens(
        cls, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Build a tokenizer from distinct tokens in rank order, which must include all 256 single bytes."""
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        return cls(_serialise_model_proto(tokens), pattern)

    @classmethod
    def from_rank_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        """Load a file with one Base64 token and rank per line. Defaults to the 50k vocabulary in $TOKENIZER_DIR."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
        ) as rank_file:
            tokens = {
                int(rank): base64.b64decode(token)
                for token, rank in filter(None, map(bytes.split, rank_file))
            }
        if sorted(tokens) != list(range(len(tokens))):
            raise ValueError("Ranks must count up from 0 without gaps")
        return cls.from_tokens([tokens[rank] for rank in range(len(tokens))], pattern)

    def encoder(self) -> Callable[[str], np.ndarray]:
        pre_tokenise = regex.compile(self.pattern).findall
        lookup_ids = _PreTokenCache(self.model).__getitem__
        return lambda text: np.frombuffer(
            b"".join(map(lookup_ids, pre_tokenise(text))), "<i4"
        )

    def decoder(self) -> Callable[[list[int] | None], bytes | None]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        pieces = processor.id_to_piece(list(range(processor.unk_id())))
        tokens = {
            rank: piece.translate(CODEPOINT_TO_BYTE).encode("latin-1", "ignore")
            for rank, piece in enumerate(pieces)
        }

        def to_bytes(ids: list[int] | None) -> bytes | None:
            try:
                return b"".join(map(tokens.__getitem__, ids or ()))
            except KeyError:
                return None

        return to_bytes


def encode(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add a `token_ids` column with the encoding of the full text."""
    return docs.withColumn(
        "token_ids",
        batched_udf(tokenizer.encoder, "array<int>")(null_to_empty(text_column)),
    )


def decode(
    docs: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column with the decoded bytes, or null if any id is null or out of vocabulary."""
    return docs.withColumn(
        "decoded", batched_udf(tokenizer.decoder, "binary")(F.col(ids_column))
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Apply `encode` and then `decode` in a single Python UDF pass."""

    def make_round_trip_fn() -> Callable[[str], tuple]:
        to_ids = tokenizer.encoder()
        to_bytes = tokenizer.decoder()
        return lambda text: (ids := to_ids(text), to_bytes(ids.tolist()))

    result = batched_udf(
        make_round_trip_fn, "struct<ids: array<int>, decoded: binary>"
    )(null_to_empty(text_column))
    packed = docs.select(F.struct("*").alias("row"), result.alias("both"))
    return unpack_rows(
        packed, token_ids=F.col("both.ids"), decoded=F.col("both.decoded")
    )


class _PreTokenCache(dict):
    """A bounded cache of packed token ids, keyed by pre-token because most pre-tokens recur."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.unknown = self.processor.unk_id()

    def __missing__(self, pre_token: str) -> bytes:
        piece = _bytes_to_unicode(pre_token.encode())
        # An in-vocabulary pre-token encodes as a single token, even if no merge sequence produces it.
        piece_id = self.processor.piece_to_id(piece)
        ids = self.processor.encode(piece) if piece_id == self.unknown else [piece_id]
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(self) >= PRE_TOKEN_CACHE_SIZE:
            self.clear()
        if len(pre_token) <= MAX_CACHED_PRE_TOKEN_LENGTH:
            self[pre_token] = packed
        return packed


def _bytes_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_CODEPOINT)


def _serialise_model_proto(tokens: Sequence[bytes]) -> bytes:
    """Serialise a ModelProto message with pieces (field 1), a trainer spec (2) and a normaliser spec (3)."""
    # Pieces cannot be empty, so an empty token gets a placeholder character that no byte maps to.
    scored_pieces = [
        (_bytes_to_unicode(token) or "∅", -rank, NORMAL_PIECE)
        for rank, token in enumerate(tokens)
    ]
    pieces = [
        _encode_field(
            1,
            _encode_field(1, piece.encode())
            + _encode_field(2, float(score))
            + _encode_field(3, piece_type),
        )
        for piece, score, piece_type in [*scored_pieces, ("<unk>", 0, UNKNOWN_PIECE)]
    ]
    model_type = _encode_field(3, BPE_MODEL)
    vocabulary_size = _encode_field(4, len(pieces))
    unknown_id = _encode_field(40, len(tokens))
    # Disable fields 3 to 5, which would add a leading space, trim whitespace and escape it.
    normaliser_spec = (
        _encode_field(1, b"identity")
        + _encode_field(3, False)
        + _encode_field(4, False)
        + _encode_field(5, False)
    )
    return (
        b"".join(pieces)
        + _encode_field(2, model_type + vocabulary_size + unknown_id)
        + _encode_field(3, normaliser_spec)
    )


def _encode_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one field in the protobuf wire format."""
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
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
