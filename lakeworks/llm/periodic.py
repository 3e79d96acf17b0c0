"""Periodic runs of words: stretches that repeat one block of words at least four times.

Words are compared as hashes, over many texts laid end to end. A run of
period q holds a block of L words, q <= L < 2q, that starts at a multiple of
L/2, together with its copy q words on. No copy comes sooner, as the run would
then have a smaller period. So one question for each dyadic block is enough:
where is its next occurrence, within the L words after its start? The blocks
equal to it form one range of the suffix array, and a wavelet tree over the
array finds the smallest later position in that range. Blocks next to each
other with the same answer form a progression; its step is the candidate
period, held against the words themselves to find where the run ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeworks.llm.text import span_hashes, word_spans

#: Fewest words of a run, and fewest periods in it.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Bytes of text that are searched together; a longer text is searched alone.
TOGETHER = 1 << 20


def suffix_order(words: np.ndarray, longest: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray, int]]]:
    """The suffixes whose first two words repeat, ordered, and the repeated blocks with their ranges in that order.

    Each entry of the list holds the blocks' starts, the first and last place
    of their equals, and their length. Suffixes are told apart up to
    ``longest`` words, by doubling; only those that still have equals are
    sorted again.
    """
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    order = np.argsort(pairs, kind="stable")
    new = np.concatenate([[True], pairs[order[1:]] != pairs[order[:-1]]]) if len(order) else np.zeros(0, bool)
    alone = new & np.append(new[1:], True)
    order, new = order[~alone], new[~alone]
    # A suffix without equals gets a place that no other has, beyond all others.
    place = np.arange(len(words), dtype=np.int64) + len(words)
    open_at, length, blocks = np.arange(len(order)), 2, []
    while len(open_at):
        heads = np.flatnonzero(new)
        sizes = np.diff(heads, append=len(new))
        first = np.repeat(open_at[heads], sizes)
        here = order[open_at]
        place[here] = first
        many = np.repeat(sizes, sizes) > 1
        wanted = many & (here % (length // 2) == 0)
        blocks.append((here[wanted], first[wanted], (first + np.repeat(sizes, sizes))[wanted], length))
        if 2 * length > longest:
            break
        open_at, here, first = open_at[many], here[many], first[many]
        after = place[np.minimum(here + length, len(words) - 1)] + (here + length >= len(words)) * (here + 2 * len(words))
        again = np.lexsort((after, first))
        order[open_at] = here[again]
        first, after = first[again], after[again]
        new = np.concatenate([[True], (first[1:] != first[:-1]) | (after[1:] != after[:-1])]) if len(first) else np.zeros(0, bool)
        length *= 2
    return order, blocks


class WaveletTree:
    """Order questions on ranges of a list of the numbers 0 to n-1, many at a time."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(max(1, int(len(values)).bit_length()) - 1, -1, -1):
            high = (values >> bit & 1).astype(bool)
            ones = np.concatenate([[0], np.cumsum(high)])
            self.levels.append((bit, ones, len(values) - int(ones[-1])))
            values = np.concatenate([values[~high], values[high]])

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest number above ``value`` among the places low to high-1, or -1."""
        a, b, below, least = low, high, np.zeros(len(low), np.int64), value + 1
        for bit, ones, zeros in self.levels:
            one_a, one_b, up = ones[a], ones[b], (least >> bit & 1).astype(bool)
            below = below + np.where(up, b - a - (one_b - one_a), 0)
            a, b = np.where(up, zeros + one_a, a - one_a), np.where(up, zeros + one_b, b - one_b)
        found, left, a, b = np.zeros(len(low), np.int64), below, low, high
        none = below >= high - low
        left = np.where(none, 0, left)
        for bit, ones, zeros in self.levels:
            one_a, one_b = ones[a], ones[b]
            here = b - a - (one_b - one_a)
            up = left >= here
            found |= up.astype(np.int64) << bit
            left = np.where(up, left - here, left)
            a, b = np.where(up, zeros + one_a, a - one_a), np.where(up, zeros + one_b, b - one_b)
        return np.where(none, -1, found)


def equal_words(words: np.ndarray, start: np.ndarray, period: np.ndarray, step: int) -> np.ndarray:
    """How many words on from ``start``, in direction ``step``, equal the word one period after them."""
    count, live, reach = np.zeros(len(start), np.int64), np.arange(len(start)), 16
    while len(live):
        at = start[live, None] + step * (count[live, None] + np.arange(reach))
        other = at + period[live, None]
        inside = (at >= 0) & (other < len(words))
        same = inside & (words[np.where(inside, at, 0)] == words[np.where(inside, other, 0)])
        whole = same.all(axis=1)
        count[live] += np.where(whole, reach, same.argmin(axis=1))
        live, reach = live[whole], 2 * reach
    return count


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows of start, length and smallest period of every run, by start and period; no run is cut short.

    ``longest`` is the length of the longest text in ``words``.
    """
    order, blocks = suffix_order(words, longest // 2)
    if not blocks:
        return np.zeros((0, 3), np.int64)
    at, low, high = (np.concatenate([b[i] for b in blocks]) for i in range(3))
    length = np.concatenate([np.full(len(b[0]), b[3]) for b in blocks])
    known = np.sort(order)
    following = WaveletTree(np.searchsorted(known, order)).successor(low, high, np.searchsorted(known, at))
    period = np.where(following < 0, 0, known[following] - at)
    near = (period <= length) & ((2 * period > length) | (length == 2)) & (period > 0)
    at, length, period = at[near], length[near], period[near]
    turn = np.lexsort((at, period, length))
    at, length, period = at[turn], length[turn], period[turn]
    goes_on = (length[1:] == length[:-1]) & (period[1:] == period[:-1]) & (at[1:] - at[:-1] == length[1:] // 2)
    begins = np.concatenate([[True], ~goes_on]) if len(at) else np.zeros(0, bool)
    at, period = at[begins], period[begins]
    before = equal_words(words, at - 1, period, -1)
    runs = np.stack([at - before, before + equal_words(words, at, period, 1) + period, period], axis=1)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)]
    runs = np.unique(runs, axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def search(texts: list[bytes]) -> Iterator[tuple[list[list[int]], bytes]]:
    """The runs of each text, and the text without their repeats."""
    hashes, sizes = [], []
    for number, text in enumerate(texts):
        data = np.frombuffer(text, np.uint8)
        # Words of different texts are made different, so no run crosses from one to the next.
        own = span_hashes(data, *word_spans(data)) ^ np.uint64((number + 1) * 0xD1342543DE82EF95 % 2**64)
        hashes.append(own)
        sizes.append(len(own))
    runs = find_runs(np.concatenate(hashes), max(sizes))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    cuts = np.searchsorted(runs[:, 0], starts)
    for number, text in enumerate(texts):
        own = runs[cuts[number] : cuts[number + 1]] - [starts[number], 0, 0]
        words = text.split()
        if len(own):
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, own[:, 0] + own[:, 2], 1)
            np.add.at(edges, own[:, 0] + own[:, 1], -1)
            words = compress(words, (np.cumsum(edges[:-1]) == 0).tolist())
        yield own.tolist(), b" ".join(words)


def periodic_runs(text: Column) -> Column:
    """``runs`` and ``collapsed`` of each text; null counts as empty.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period``
    of every stretch of at least six words and four periods that no
    neighbouring word extends, by start and period. ``collapsed`` joins the
    words by one space, of each run only the first period. A text without
    words has no runs and collapses to an empty text.
    """

    def each(texts: pd.Series) -> pd.DataFrame:
        found, held, size = [], [], 0
        for text in texts:
            held.append((text or "").encode("utf-8", "replace"))
            size += len(held[-1])
            if size >= TOGETHER:
                found += search(held)
                held, size = [], 0
        found += search(held) if held else []
        return pd.DataFrame({"runs": [r for r, _ in found], "collapsed": [c.decode("utf-8") for _, c in found]})

    found = F.pandas_udf(each, "runs array<array<long>>, collapsed string")(text)
    named = F.transform(found["runs"], lambda r: F.struct(r[0].alias("start"), r[1].alias("length"), r[2].alias("period")))
    return F.struct(named.alias("runs"), found["collapsed"].alias("collapsed"))
