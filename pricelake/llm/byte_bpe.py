"""Byte-level BPE: exact token ids of whole texts, and the way back to bytes.

A rank file (one base64 token and its rank a line) is turned into a
SentencePiece BPE model in memory.  Each byte becomes one letter, each token the
string of its bytes' letters, scored by its negative rank, so SentencePiece
merges in the order of the ranks.  Normalisation is off.  Texts are cut by the
vocabulary's split pattern, each piece is encoded on its own, and ids are decoded
by looking up the bytes of each id.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import texts

#: One letter for each byte value; any 256 distinct letters serve.
LETTERS = {value: chr(0x100 + value) for value in range(256)}
#: Distinct pre-tokens whose ids a task remembers.
REMEMBERED = 400_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, each at the index of its rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes(out) + bytes([value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protobuf field: varint, 32-bit float or length-delimited bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised SentencePiece BPE model in which a token's id is its rank.

    The format asks for an unknown piece; it comes last and no text can yield it.
    """
    pieces = [
        _field(1, _field(1, token.decode("latin-1").translate(LETTERS).encode()) + _field(2, float(-rank)))
        for rank, token in enumerate(tokens)
    ]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2)  # the model type: BPE
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, normalizer)


class Encoder(dict):
    """Maps a pre-token to its ids as packed 32-bit integers."""

    def __init__(self, tokens: list[bytes]):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=piece_model(tokens))
        self.split = regex.compile(texts.PRE_TOKEN).findall

    def __missing__(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(LETTERS)
        packed = np.array(self.model.encode(letters), np.int32).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = packed
        return packed

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))

    def lists(self, column: pa.Array) -> pa.ListArray:
        """The ids of each text of an Arrow column."""
        packed = [self.ids(text) for some in texts.sliced(column) for text in some]
        ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _joined(tokens: list[bytes], ids: pa.ListArray) -> pa.Array:
    """The bytes of each list of ids."""
    flat = ids.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    starts = np.r_[0, ends[:-1]] if len(ends) else ends
    return pa.array([b"".join(map(tokens.__getitem__, flat[a:b].tolist())) for a, b in zip(starts, ends)], pa.binary())


def encode(text: Column, ranks_path: str) -> Column:
    """Token ids of a text column, as array<int>."""

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(read_ranks(ranks_path))
        yield from map(encoder.lists, batches)

    return token_ids(text)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that an array<int> column of token ids stands for; null ids give none."""

    @F.arrow_udf("binary")
    def token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = read_ranks(ranks_path)
        for column in batches:
            yield _joined(tokens, column)

    return token_bytes(ids)


def encode_and_decode(text: Column, ranks_path: str) -> Column:
    """Struct of a text's `ids`, as `encode` gives them, and of `decoded`, the bytes that `decode` makes of them.

    Each task needs one Python worker for both; `decode` after `encode` takes two at a time.
    """

    @F.arrow_udf("ids array<int>, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = read_ranks(ranks_path)
        encoder = Encoder(tokens)
        for column in batches:
            ids = encoder.lists(column)
            yield pa.StructArray.from_arrays([ids, _joined(tokens, ids)], ["ids", "decoded"])

    return both(text)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; per document the number of tokens and
    SHA-256 digests of its ids (decimal, joined by spaces) and of the decoded bytes."""
    ranks_path = texts.vocabulary_file()
    docs = texts.documents(spark, root, "doc_id", "text")
    coded = docs.select("doc_id", encode_and_decode(F.col("text"), ranks_path).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
