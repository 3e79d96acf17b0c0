"""Vectorised views of one text: words, word hashes and hashed character n-grams.

Each function takes a whole text, however long, and works through it in
blocks so that memory stays within a few times the text itself.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import SparkSession

BLOCK = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
WORD = r"[^\x20\x09-\x0D]+"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Texts that a Python worker holds at a time.
TEXTS_AT_A_TIME = 500


def few_at_a_time(spark: SparkSession) -> None:
    """Hand whole texts to Python in small batches, as a batch of long ones is held several times over."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_A_TIME)


def utf8(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text with A-Z lower-cased; null counts as empty."""
    return _LOWER[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words: runs of bytes other than space, tab and line breaks."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


@functools.lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, for offsets below 2**bits."""
    tables = []
    for base in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)):
        steps = np.full(1 << bits, base, np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    return tables[0], tables[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = BLOCK) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; spans come in order of their start.

    The polynomial hash of a span is the difference of two running sums, so
    the cost depends on the text's length, not on the number of words.
    """
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        first = int(starts[done])
        upto = max(done + 1, int(np.searchsorted(ends, first + block, "right")))
        last = int(ends[done:upto].max())
        power, inverse = _powers(max(12, (last - first).bit_length()))
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum((data[first:last].astype(np.uint64) + np.uint64(1)) * power[: last - first], out=sums[1:])
        a, b = starts[done:upto] - first, ends[done:upto] - first
        out[done:upto] = (sums[b] - sums[a]) * inverse[a]
        done = upto
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    values = np.sort(values, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return values[first], np.diff(first, append=len(values))


def gram_counts(text: str | None, sizes: tuple[int, ...] = (1, 2, 3)) -> tuple[np.ndarray, np.ndarray]:
    """The 16-bit buckets hit by the text's hashed character n-grams, and how often each is hit."""
    text = text or ""
    longest = max(sizes)
    hits = [np.zeros(0, np.uint16)]
    for at in range(0, len(text), BLOCK):
        codes = np.frombuffer(text[at : at + BLOCK + longest - 1].encode("utf-32-le", "replace"), np.uint32)
        hashed = np.zeros(len(codes), np.uint32)
        for n in range(1, min(longest, len(codes)) + 1):
            hashed = (hashed[: len(codes) - n + 1] + codes[n - 1 :]) * np.uint32(0x9E3779B1)
            if n in sizes:
                own = hashed[:BLOCK]
                hits.append((((own ^ (own >> np.uint32(15))) * np.uint32(0x85EBCA77)) >> np.uint32(16)).astype(np.uint16))
    return tally(np.concatenate(hits))
