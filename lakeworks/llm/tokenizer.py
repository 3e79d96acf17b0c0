"""Byte-level BPE encoding and decoding from a table of merge ranks.

The ranks are serialised as a sentencepiece BPE model: each token's bytes
become characters, its score is its negative rank, and normalisation changes
nothing. Sentencepiece then merges the neighbours with the lowest rank first,
which is what the ranks mean. Each match of the split pattern is encoded by
itself; decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
import struct

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeworks.llm.text import BLOCK

#: The public split pattern of the rank files: contractions, words, numbers, marks and white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: What its classes hold among the characters up to U+00FF, where the standard matcher finds the same pieces in half the time.
LETTERS, NUMBERS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
LATIN_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
                 rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
#: Byte b stands as the character 256 + b: a letter that sentencepiece gives no meaning of its own.
BYTE_LETTERS = {b: 256 + b for b in range(256)}
#: Pre-tokens whose ids a worker remembers before it starts afresh.
REMEMBERED = 100_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line) in rank order."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def _field(number: int, content: bytes | int | float) -> bytes:
    """One protocol buffer field: bytes, a small whole number or a 32-bit float."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(content, bytes):
        return varint(number << 3 | 2) + varint(len(content)) + content
    if isinstance(content, float):
        return varint(number << 3 | 5) + struct.pack("<f", content)
    return varint(number << 3) + varint(content)


def as_letters(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_LETTERS)


def serialise(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks; the unknown piece comes last."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _field(1, as_letters(t).encode()) + _field(2, -float(rank)) + _field(3, normal)) for rank, t in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(40, len(tokens))
    keep_text = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, keep_text)


class Codec:
    """Encodes texts to ids and back; it remembers the ids of recent pre-tokens."""

    def __init__(self, tokens: list[bytes], model: bytes | None = None):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model or serialise(tokens))
        self.known: dict[str, bytes] = {}
        self.widths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.widths) - self.widths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def split(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return _SPLIT(text)
        return _SPLIT_LATIN(text)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text, null counting as empty, as little-endian unsigned 32-bit numbers."""
        found = self.split(text or "")
        try:
            return np.frombuffer(b"".join(map(self.known.__getitem__, found)), "<u4")
        except KeyError:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            new = list(set(found).difference(self.known))
            letters = [as_letters(w.encode("utf-8", "replace")) for w in new]
            for word, ids in zip(new, self.pieces.encode(letters, num_threads=1)):
                self.known[word] = np.array(ids, "<u4").tobytes()
        return np.frombuffer(b"".join(map(self.known.__getitem__, found)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for, a block of ids at a time."""
        out = []
        for at in range(0, len(ids), BLOCK):
            block = ids[at : at + BLOCK].astype(np.int64)
            widths = self.widths[block]
            ends = np.cumsum(widths)
            shift = np.repeat(self.starts[block] - ends + widths, widths)
            out.append(self.bytes[shift + np.arange(len(shift))].tobytes())
        return b"".join(out)


_SPLIT, _SPLIT_LATIN = regex.compile(PATTERN).findall, re.compile(LATIN_PATTERN).findall


@functools.lru_cache(maxsize=1)
def _codec(tokens: tuple[bytes, ...], model: bytes) -> Codec:
    """One codec per worker process, so that later tasks find the pre-tokens of earlier ones."""
    return Codec(list(tokens), model)


def encode(tokens: list[bytes], text: Column) -> Column:
    """The ids of each text as an array of int; null counts as empty."""
    packed, model = tuple(tokens), serialise(tokens)

    def each(texts: pd.Series) -> pd.Series:
        codec = _codec(packed, model)
        return texts.map(lambda t: codec.encode(t).astype(np.int32))

    return F.pandas_udf(each, "array<int>")(text)


def decode(tokens: list[bytes], ids: Column) -> Column:
    """The bytes that an array of ids stands for; null counts as empty."""
    packed, model = tuple(tokens), serialise(tokens)

    def each(column: pd.Series) -> pd.Series:
        codec = _codec(packed, model)
        return column.map(lambda row: codec.decode(np.array([] if row is None else row, np.int64)))

    return F.pandas_udf(each, "binary")(ids)


def digest(tokens: list[bytes], text: Column) -> Column:
    """A struct of ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` from one round trip of each text."""
    packed, model = tuple(tokens), serialise(tokens)

    def row(codec: Codec, text: str | None) -> tuple[int, str, str]:
        ids = codec.encode(text)
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()

    def each(texts: pd.Series) -> pd.DataFrame:
        codec = _codec(packed, model)
        return pd.DataFrame([row(codec, t) for t in texts], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.pandas_udf(each, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)
