"""Byte-level BPE through a sentencepiece model built from the vocabulary.

A vocabulary of byte strings with merge ranks becomes a sentencepiece BPE model
in memory: each byte maps to one character, each byte string to a piece whose
score is its negative rank, and normalisation is off.  The best-scored merge is
then the lowest-ranked one, so sentencepiece cuts a pre-token as the vocabulary's
own merge rule does.  Decoding looks the byte strings up by their ids.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame

from seatcast.llm.staging import with_columns
from seatcast.llm.texts import pieces

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# One character for each byte, outside the characters that sentencepiece treats specially.
ALPHABET = "".join(chr(0x100 + b) for b in range(256))
NORMAL, UNKNOWN = 1, 2
# Pre-tokens whose ids a task remembers, and the most characters of one.
CACHED = 500_000
CACHED_CHARS = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a base64 byte string and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protobuf field: an integer, a float, or a length and bytes."""
    def varint(n: int) -> bytes:
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def serialised_model(ranks: dict[bytes, int]) -> bytes:
    """The sentencepiece model file: pieces in order of rank, then the unknown piece."""
    def piece(text: str, score: float, kind: int) -> bytes:
        return _field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind))
    ordered = sorted(ranks, key=ranks.__getitem__)
    body = b"".join(piece(mapped(token), -float(i), NORMAL) for i, token in enumerate(ordered))
    unknown = len(ordered)
    trainer = _field(3, 2) + _field(4, unknown + 1) + _field(40, unknown)  # 2: BPE
    # No dummy prefix, no removal or escaping of white space.
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return body + piece("<unk>", 0.0, UNKNOWN) + _field(2, trainer) + _field(3, normaliser)


def mapped(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", ALPHABET)[0]


class ByteBpe:
    """Encodes texts to ids and decodes ids to bytes.  Travels to tasks as the rank table."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=serialised_model(self.ranks))

    @cached_property
    def _by_rank(self) -> np.ndarray:
        return np.array(sorted(self.ranks.values()), np.int32)

    @cached_property
    def _tokens(self) -> pa.Array:
        """The byte string of each id; NULL where the vocabulary skips an id."""
        tokens = [None] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return pa.array(tokens, pa.binary())

    @cached_property
    def _cut(self) -> dict[str, bytes]:
        """Ids of pre-tokens met so far, four bytes each."""
        return {}

    def encode_all(self, texts: list[str]) -> pa.ListArray:
        """Ids of each text; every match of the split pattern is encoded by itself."""
        split, cut = regex.compile(SPLIT).findall, self._cut
        parts = [split(text) for text in texts]
        met = set().union(*parts)
        if len(cut) + len(met) > CACHED:
            cut.clear()
        to_cut = []
        for part in met.difference(cut):
            data = part.encode()
            # A pre-token that is a token stays whole, whatever its merges would give.
            if data in self.ranks:
                cut[part] = np.int32(self.ranks[data]).tobytes()
            else:
                to_cut.append((part, mapped(data)))
        for i in range(0, len(to_cut), 10_000):
            some = to_cut[i:i + 10_000]
            for (part, _), ids in zip(some, self._model.encode([m for _, m in some], num_threads=1),
                                      strict=True):
                cut[part] = self._by_rank[ids].tobytes()
        found = [b"".join(map(cut.__getitem__, part)) for part in parts]
        for part in met:
            if len(part) > CACHED_CHARS:
                del cut[part]
        bounds = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(bounds.astype(np.int32), np.frombuffer(b"".join(found), np.int32))

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; none for NULL."""
        bounds = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()], dtype=np.int32)
        tokens = pa.ListArray.from_arrays(bounds, self._tokens.take(ids.flatten()))
        return pc.binary_join(tokens, b"")


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``token_ids``, without special tokens.

    A NULL or empty text has no tokens.  A column of that name is replaced.
    """
    bpe, docs = ByteBpe(ranks), docs.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            ids = bpe.encode_all([t or "" for t in piece.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*piece.columns, ids],
                                             names=[*piece.schema.names, "token_ids"])
    return docs.mapInArrow(run, with_columns(docs, "token_ids array<int>"))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that ``token_ids`` stand for."""
    bpe, encoded = ByteBpe(ranks), encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                decoded = bpe.decode_all(part.column("token_ids"))
                yield pa.RecordBatch.from_arrays([*part.columns, decoded],
                                                 names=[*part.schema.names, "decoded"])
    return encoded.mapInArrow(run, with_columns(encoded, "decoded binary"))
