"""Byte-level BPE encoding and decoding through a sentencepiece model.

The rank file of a byte-level vocabulary is turned into a sentencepiece BPE model as it
stands: every byte is mapped to a printable letter, a piece scores the negative of its
rank, and nothing is normalised. The best-scoring merge is then the one of least rank.
Texts are cut by the vocabulary's split pattern, each part is encoded by itself, and
decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import struct
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from ledgerlens.llm.tables import add_columns

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts of a text kept with their ids, so that common words are encoded once.
CACHED_PARTS = 250_000

_printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
_others = [b for b in range(256) if b not in _printable]
#: The letter that stands for each byte in the pieces of byte-level vocabularies.
BYTE_LETTERS = {**{b: chr(b) for b in _printable}, **{b: chr(256 + i) for i, b in enumerate(_others)}}


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, in order of rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _message(number: int, body: bytes) -> bytes:
    return _varint(number << 3 | 2) + _varint(len(body)) + body


def _number(number: int, value: int) -> bytes:
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """The vocabulary as a serialised sentencepiece model with ids equal to ranks."""
    score = lambda rank: _varint(2 << 3 | 5) + struct.pack("<f", -rank)
    out = [_message(1, _message(1, "".join(map(BYTE_LETTERS.get, piece)).encode()) + score(rank) + _number(3, 1))
           for rank, piece in enumerate(pieces)]
    unknown = _message(1, _message(1, b"<unk>") + score(len(pieces)) + _number(3, 2))
    trainer = _message(2, _number(3, 2) + _number(4, len(pieces) + 1) + _number(40, len(pieces)))
    normalizer = _message(3, _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0))
    return b"".join([*out, unknown, trainer, normalizer])


class ByteBpe:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, pieces: list[bytes]):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(pieces))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.letters = {b: letter for b, letter in BYTE_LETTERS.items()}
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        parts, known = self.split(text), self.known
        new = [p for p in set(parts) if p not in known]
        if len(known) + len(new) > CACHED_PARTS:
            known.clear()
            new = list(set(parts))
        mapped = [p.encode().decode("latin-1").translate(self.letters) for p in new]
        for part, ids in zip(new, self.model.encode(mapped, num_threads=1)):
            known[part] = struct.pack(f"<{len(ids)}I", *ids)
        return b"".join([known[p] for p in parts])


_loaded: dict[str, ByteBpe] = {}


def _tokenizer(pieces: list[bytes], vocabulary: str) -> ByteBpe:
    """The tokenizer of a Python worker, which keeps the one of its last vocabulary only."""
    if vocabulary not in _loaded:
        _loaded.clear()
        _loaded[vocabulary] = ByteBpe(pieces)
    return _loaded[vocabulary]


def encode_texts(docs: DataFrame, pieces: list[bytes], text_col: str = "text") -> DataFrame:
    """Add ``ids``: the token ids as little-endian unsigned 32-bit integers in one binary.

    A null text gives no ids, like an empty one. A column named ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    vocabulary = sha256(b"".join(struct.pack("<I", len(p)) + p for p in pieces)).hexdigest()

    def ids(texts: pa.Array) -> list[pa.Array]:
        encode = _tokenizer(shared.value, vocabulary).encode
        return [pa.array([encode(t.as_py() or "") for t in texts], pa.binary())]

    return add_columns(docs, text_col, "ids binary", ids)


def decode_ids(docs: DataFrame, pieces: list[bytes], ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``: the bytes that the ids stand for; null ids give none."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def decoded(ids: pa.Array) -> list[pa.Array]:
        piece = shared.value.__getitem__
        return [pa.array([b"".join(map(piece, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in ids], pa.binary())]

    return add_columns(docs, ids_col, "decoded binary", decoded)
