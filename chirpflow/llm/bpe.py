"""Byte-level BPE token ids of texts, and texts of token ids.

A vocabulary of ranked byte strings becomes a sentencepiece BPE model: every
byte is mapped to one printable character, a piece scores minus its rank, and
the normaliser changes nothing.  sentencepiece then merges the best-ranked
neighbours first, as byte-level BPE does.  A text is split into pre-tokens,
which are encoded one by one.  Decoding maps ids back to bytes.

Ids travel packed, as little-endian unsigned 32-bit integers in one binary
value: the layout of token files that training jobs map into memory.
"""

from __future__ import annotations

import base64
from array import array
from functools import cache

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

#: Pre-tokens: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Pre-tokens whose ids a task remembers, and the longest of them.
REMEMBERED, REMEMBERED_CHARS = 300_000, 64

#: Each byte as one printable character that is no white space.
BYTE_CHARS = [chr(0x2800 + byte) for byte in range(256)]


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Byte strings and ranks of a file with ``<base64> <rank>`` lines."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def to_chars(token: bytes) -> str:
    return "".join(map(BYTE_CHARS.__getitem__, token))


def build_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece model; piece i has rank i, the last is unknown.

    Ranks must run from 0 without gaps and hold every single byte.
    """
    model = sentencepiece_model_pb2.ModelProto()
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        model.pieces.add(piece=to_chars(token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(ranks)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class PackedIds(dict):
    """Packed ids by pre-token, encoded when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=build_model(ranks)).encode

    def __missing__(self, token: str) -> bytes:
        raw = token.encode()
        rank = self.ranks.get(raw)
        packed = array("I", [rank] if rank is not None else self.encode(to_chars(raw))).tobytes()
        if len(token) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[token] = packed
        return packed


class Codec:
    """Encodes and decodes Arrow arrays; builds its tables once per process."""

    def __init__(self, spark: SparkSession, vocabulary_path: str):
        with open(vocabulary_path, "rb") as file:
            self.vocabulary = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Packed ids of each text, without special tokens; null as empty.

        Bytes that aren't UTF-8 become U+FFFD.
        """
        vocabulary = self.vocabulary

        @F.arrow_udf("binary")
        def encoded(texts: pa.Array) -> pa.Array:
            split, ids = regex.compile(SPLIT_PATTERN).findall, packed_ids(vocabulary.value)
            lookup = ids.__getitem__
            return pa.array((b"".join(map(lookup, split(text.as_py()))) for text in texts), pa.binary())

        # Deterministic functions are copied into each expression that uses them,
        # and decoding what was encoded would then encode every text again.
        return encoded.asNondeterministic()(F.coalesce(F.make_valid_utf8(text), F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The bytes that packed ids stand for; null as empty."""
        vocabulary = self.vocabulary

        @F.arrow_udf("binary")
        def decoded(packed: pa.Array) -> pa.Array:
            token = tokens_by_id(vocabulary.value).__getitem__
            return pa.array((b"".join(map(token, array("I", ids.as_py() or b""))) for ids in packed), pa.binary())

        return decoded(ids)


@cache
def packed_ids(vocabulary: bytes) -> PackedIds:
    return PackedIds(parse_ranks(vocabulary))


@cache
def tokens_by_id(vocabulary: bytes) -> list[bytes]:
    ranks = parse_ranks(vocabulary)
    return sorted(ranks, key=ranks.__getitem__)


def count_ids(ids: Column) -> Column:
    """Number of packed ids."""
    return (F.octet_length(ids) / 4).cast("long")
