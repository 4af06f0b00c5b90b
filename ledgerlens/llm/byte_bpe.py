"""Byte-level BPE with a sentencepiece model built straight from a rank file.

A rank file lists byte strings with their merge ranks.  Every byte is mapped
to one letter, so each vocabulary entry becomes a text piece; its score is
its negative rank, so that the piece with the lowest rank merges first.  The
normaliser is the identity.  Texts are cut by the vocabulary's split pattern
and the cuts are encoded one by one, which gives the ids that the rank file
prescribes.  Decoding maps ids to pieces and their letters back to bytes.
"""

from __future__ import annotations

import base64
import functools
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CACHED_WORDS = 400_000
"""Encoded cuts that a worker remembers; it starts afresh beyond that many."""

_FIRST_LETTER = 0x100
_LETTERS = {b: _FIRST_LETTER + b for b in range(256)}
_BPE_MODEL = 2
_UNKNOWN_PIECE = 2


def byte_letters(data: bytes) -> str:
    """One letter per byte."""
    return data.decode("latin-1").translate(_LETTERS)


def letter_bytes(text: str) -> bytes:
    """The bytes behind :func:`byte_letters`."""
    return bytes(ord(c) - _FIRST_LETTER for c in text)


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in pairs)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _float(field: int, value: float) -> bytes:
    return _varint(field << 3 | 5) + struct.pack("<f", value)


def _message(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def build_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks.

    The format asks for an unknown piece; it follows the vocabulary and is
    never produced, since all 256 bytes are pieces.
    """
    pieces = [
        _message(1, _message(1, byte_letters(token).encode()) + _float(2, -rank)) for rank, token in enumerate(tokens)
    ]
    pieces.append(_message(1, _message(1, b"<unk>") + _float(2, 0.0) + _number(3, _UNKNOWN_PIECE)))
    unused = 2**64 - 1  # -1: no such piece
    trainer = _number(3, _BPE_MODEL) + _number(40, len(tokens)) + b"".join(_number(f, unused) for f in (41, 42, 43))
    # No added prefix, no removed and no escaped white space.
    normaliser = _message(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + _message(2, trainer) + _message(3, normaliser)


class Coder:
    """Encodes and decodes single texts with one model."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._cuts = regex.compile(SPLIT_PATTERN).findall
        self._known: dict[str, bytes] = {}
        last = self._model.get_piece_size() - 1
        self._bytes = pa.array([letter_bytes(self._model.id_to_piece(i)) for i in range(last)], pa.binary())

    def encode(self, text: str) -> bytes:
        """Token ids of ``text``, packed as 32-bit integers."""
        cuts = self._cuts(text)
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        known = self._known
        new = list(set(cuts).difference(known))
        if new:
            coded = self._model.encode([byte_letters(c.encode()) for c in new], num_threads=1)
            known.update(zip(new, (struct.pack(f"={len(ids)}i", *ids) for ids in coded), strict=True))
        return b"".join(map(known.__getitem__, cuts))

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; null texts have none."""
        packed = [self.encode(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of token ids; null lists give none."""
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        return pc.binary_join(pa.ListArray.from_arrays(ends, self._bytes.take(ids.flatten())), b"")


@functools.lru_cache(maxsize=2)
def coder(model: bytes) -> Coder:
    """One coder per model and Python worker."""
    return Coder(model)


def encode(text: Column | str, model: bytes) -> Column:
    """Token ids of a text column as ``array<int>``; a null text has none."""

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return coder(model).encode_all(texts)

    # So declared, it is never evaluated a second time for an expression over its result.
    return token_ids.asNondeterministic()(text)


def decode(ids: Column | str, model: bytes) -> Column:
    """The bytes that an ``array<int>`` of token ids stands for; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decoded(arrays: pa.Array) -> pa.Array:
        return coder(model).decode(arrays)

    return decoded(ids)


def encode_and_decode(text: Column | str, model: bytes) -> Column:
    """Token ids of a text column and the bytes they stand for, as ``struct<token_ids, decoded>``.

    Equal to :func:`decode` over :func:`encode`, but a task needs one Python
    worker for both, with one copy of the model and of the remembered cuts.
    """

    @F.arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def coded(texts: pa.Array) -> pa.Array:
        ids = coder(model).encode_all(texts)
        return pa.StructArray.from_arrays([ids, coder(model).decode(ids)], names=["token_ids", "decoded"])

    # As for encode().
    return coded.asNondeterministic()(text)
