"""Log probabilities of texts under a hashed maximum-entropy language model.

The chance of a word is the chance of its class given the words before it,
times its share of the class. Classes are formed by word endings, and chosen
in two steps: one of eight groups, then one of the eight classes in it, so a
word costs 16 outputs instead of 64. Each step is a softmax over hashed
features of the context: the word before, the one before that with a gap, and
pairs of classes, next to each other and further back. A word's share of its
class is its count over all training texts.

Words are 64-bit hashes whose lowest bits hold the class. Texts are scored in
parts: each part's distinct words are counted once, joined with the counts of
all parts by word, and come back to their part as its own small dictionary, so
no machine ever holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.llm.text import span_hashes, word_spans
from lakeworks.session import run_dir

#: Groups of classes, and classes in each.
GROUPS = 8
CLASSES = GROUPS * GROUPS
#: Rows that a context has in the weight table: one to choose the group, and one for each group to choose the class.
STEPS = GROUPS + 1
END = np.uint64(CLASSES - 1)
FEATURES = 4
#: There are 2**BITS contexts up to TABLE_WORDS training words, and twice as many for each four times the words.
BITS = 13
TABLE_WORDS = 1 << 22
#: Rows of the weight table that one task averages.
BLOCK_ROWS = STEPS << 10
BATCH = 4096
#: Squared slope that a row starts with: one sighting of a context moves its odds a little, not all the way.
FIRST = 4.0
#: Bound of a weight, so that the odds of any context stay within single precision.
MOST = 20
PART_BYTES = 8 << 20
#: Texts scored at a time, so that what their words need stays small.
TEXTS = 100
SALTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
#: Class of a word by its last two bytes.
KINDS = (np.arange(1 << 16, dtype=np.uint64) * SALTS[0] >> np.uint64(40)) % END
#: A product with it puts the sum of a row in each of the row's places.
SUMS = np.ones((GROUPS, GROUPS), np.float32)
#: Bytes of text hashed at a time, few enough for the processor's cache.
HASH_BLOCK = 1 << 14


def tokens_of(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts as hashes, one end token after each text, and each text's number of tokens; null counts as empty."""
    coded = [(text or "").encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b"\n".join(coded).lower(), np.uint8)
    starts, ends = word_spans(data)
    ending = data[ends - 1].astype(np.int64) << 8 | data[np.maximum(starts, ends - 2)]
    upto = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in coded], dtype=np.int64))
    lengths = np.diff(upto, prepend=0) + 1
    words = np.full(len(starts) + len(coded), END, np.uint64)
    inside = np.ones(len(words), bool)
    inside[np.cumsum(lengths) - 1] = False
    words[inside] = span_hashes(data, starts, ends, HASH_BLOCK) & ~np.uint64(CLASSES - 1) | KINDS[ending]
    return words, lengths


def tokens(text: str | None) -> np.ndarray:
    """The words of one text as hashes, then one end token."""
    return tokens_of([text])[0]


def classes(words: np.ndarray) -> np.ndarray:
    return (words & END).astype(np.int64)


def table_bits(words: int) -> int:
    """Bits of a context's number, for so many training words."""
    return BITS + max(0, int(np.ceil(np.log2(max(1, words) / TABLE_WORDS) / 2)))


def contexts(words: np.ndarray, starts: np.ndarray, rows: int) -> np.ndarray:
    """Contexts of each position of some texts, among ``rows`` (a power of two): n-gram and skip features, hashed.

    ``starts`` are the positions where texts begin; what comes before a text counts as end tokens.
    """
    before = np.concatenate([np.full(4, END, np.uint64), words])
    past = []
    for back in (1, 2, 3, 4):
        past.append(before[4 - back : 4 - back + len(words)].copy())
        for at in range(back):
            first = starts + at
            past[-1][first[first < len(words)]] = END
    last, second, third, fourth = past
    pair = lambda a, b: (a & END) * np.uint64(CLASSES) + (b & END) + np.uint64(1)
    found = np.stack([last, second, pair(last, second), pair(third, fourth)])
    found *= SALTS[:, None]
    found >>= np.uint64(65 - rows.bit_length())
    return found.view(np.int64)


def choices(words: np.ndarray, lengths: np.ndarray, table_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The choices of group and class for each word of some texts: their rows in the weight table, the step, and the outcome.

    A text's choices lie together, first those of groups, then those of classes.
    """
    starts = np.cumsum(lengths) - lengths
    base = contexts(words, starts, table_rows // STEPS) * STEPS
    kind = classes(words)
    group, member = kind // GROUPS, kind & (GROUPS - 1)
    second = np.repeat(np.tile([False, True], len(lengths)), np.repeat(lengths, 2))
    first, then = np.flatnonzero(~second), np.flatnonzero(second)
    rows, steps, outcomes = np.empty((FEATURES, len(second)), np.int64), np.zeros(len(second), np.int64), np.empty(len(second), np.int64)
    steps[then] = 1 + group
    outcomes[first], outcomes[then] = group, member
    for own, context in zip(rows, base):
        own[first], own[then] = context, context + 1 + group
    return rows, steps, outcomes


def step_bias(totals: np.ndarray) -> np.ndarray:
    """Logarithms of each group's share of all words, then of each class's share of its group."""
    share = ((totals + 0.5) / (totals.sum() + 0.5 * CLASSES)).reshape(GROUPS, GROUPS)
    whole = share.sum(axis=1)
    return np.log(np.vstack([whole, share / whole[:, None]])).astype(np.float32)


def odds(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Logarithms of the outcomes' unscaled odds, one row for each choice."""
    out = bias.take(steps, axis=0)
    for own in rows:
        out += weights.take(own, axis=0)
    return out


def text_scores(weights: np.ndarray, bias: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log10 probability of the classes of each text's words, a small batch at a time."""
    rows, steps, outcomes = choices(words, lengths, len(weights))
    logs = np.empty(len(steps))
    for at in range(0, len(steps), BATCH):
        batch = slice(at, at + BATCH)
        found = odds(weights, bias, rows[:, batch], steps[batch])
        logs[batch] = found[np.arange(len(found)), outcomes[batch]] - np.log(np.exp(found) @ SUMS[0])
    return np.add.reduceat(logs, 2 * (np.cumsum(lengths) - lengths)) / np.log(10)


def class_scores(weights: np.ndarray, bias: np.ndarray, words: np.ndarray) -> float:
    """Log10 probability of the classes of one text's words."""
    return float(text_scores(weights, bias, words, np.array([len(words)]))[0])


def update(weights: np.ndarray, seen: np.ndarray, bias: np.ndarray, words: np.ndarray, lengths: np.ndarray, rate: float = 0.25) -> None:
    """One pass of adaptive gradient steps over some texts, in place."""
    rows, steps, outcomes = choices(words, lengths, len(weights))
    place, turn = np.empty(len(weights), np.uint16), np.arange(FEATURES * BATCH, dtype=np.uint16)
    whole_rows = weights.view(f"V{4 * GROUPS}").ravel()
    for at in range(0, len(steps), BATCH):
        batch = slice(at, at + BATCH)
        miss = np.exp(odds(weights, bias, rows[:, batch], steps[batch]))
        miss /= miss @ SUMS
        miss[np.arange(len(miss)), outcomes[batch]] -= 1
        # Number the rows that the batch hits, each once, by which of its hits comes last.
        own = rows[:, batch].ravel()
        place[own] = turn[: len(own)]
        hit = own.take(np.flatnonzero(place.take(own) == turn[: len(own)]))
        place[hit] = turn[: len(hit)]
        number = place.take(own).astype(np.int64)
        slope = np.array([np.bincount(number, part, len(hit)) for part in np.tile(miss.T.astype(np.float64), FEATURES)], np.float32)
        squares = seen.take(hit) + (slope * slope).mean(axis=0)
        seen[hit] = squares
        slope *= rate / np.sqrt(squares)
        changed = weights.take(hit, axis=0)
        changed -= slope.T
        whole_rows[hit] = np.clip(changed, -MOST, MOST, out=changed).view(whole_rows.dtype).ravel()


def train(texts: DataFrame, bias: np.ndarray, workers: int = 8, rounds: int = 3, bits: int = BITS) -> np.ndarray:
    """Weights of the class softmax, from synchronous rounds of distributed gradient updates over all texts.

    In each round every worker starts from the shared weights and updates
    them on its own texts. Each row of the table is then averaged by how much
    each worker learned about it, so what only one of them saw is kept whole.
    Weights travel in half precision.
    """
    dealt = texts.coalesce(workers)
    weights, seen = np.zeros((STEPS << bits, GROUPS), np.float32), np.full(STEPS << bits, FIRST, np.float32)

    def average(parts: pd.DataFrame) -> pd.DataFrame:
        gains = np.stack([np.frombuffer(g, np.float32) for g in parts["gain"]])
        total = np.maximum(gains.sum(axis=0), np.float32(1e-30))
        mixed = sum(np.frombuffer(w, np.float16).reshape(-1, GROUPS) * (g / total)[:, None] for w, g in zip(parts["weights"], gains))
        return pd.DataFrame({"block": parts["block"].iloc[:1], "weights": [mixed.astype(np.float16).tobytes()],
                             "gain": [((gains * gains).sum(axis=0) / total).astype(np.float32).tobytes()]})

    for _ in range(rounds):

        def step(batches: Iterator[pd.DataFrame], weights: np.ndarray = weights, seen: np.ndarray = seen) -> Iterator[pd.DataFrame]:
            own, squares, size = weights.copy(), seen.copy(), 0
            for batch in batches:
                words, lengths = tokens_of(batch["text"])
                update(own, squares, bias, words, lengths)
                size += len(words)
            for at in range(0, len(own) if size else 0, BLOCK_ROWS):
                block = slice(at, at + BLOCK_ROWS)
                yield pd.DataFrame({"block": [at], "weights": [own[block].astype(np.float16).tobytes()], "gain": [(squares[block] - seen[block]).tobytes()]})

        shape = "block long, weights binary, gain binary"
        found = dealt.mapInPandas(step, shape).groupBy("block").applyInPandas(average, shape).collect()
        weights, seen = weights.copy(), seen.copy()
        for row in found:
            gain = np.frombuffer(row.gain, np.float32)
            block = np.arange(row.block, row.block + len(gain))[gain > 0]
            weights[block] = np.frombuffer(row.weights, np.float16).reshape(-1, GROUPS)[gain > 0]
            seen[block] += gain[gain > 0]
    return weights


def score(documents: DataFrame, learn: Column) -> DataFrame:
    """Token counts and log10 probabilities of every document, learned from the rows where ``learn`` is true.

    Returns ``doc_id``, ``learned`` (the value of ``learn``), ``n_tokens``,
    ``n_known`` (tokens that training texts hold), ``train_tokens``,
    ``base_score`` (by word frequency alone) and ``score`` (by the model).
    Word counts and class weights both come from all training texts.
    """
    rows = documents.select("doc_id", "text", learn.alias("learned"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // PART_BYTES + 1)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", F.xxhash64("text")), F.lit(parts)).cast("int"))

    def count(part: pd.DataFrame) -> pd.DataFrame:
        words, lengths = tokens_of(part["text"])
        learned = np.repeat(part["learned"].to_numpy(bool), lengths)
        every, place = np.unique(words, return_inverse=True)
        return pd.DataFrame({"part": part["part"].iloc[0], "word": every.view(np.int64),
                             "n": np.bincount(place[learned], minlength=len(every))})

    own = rows.groupBy("part").applyInPandas(count, "part int, word long, n long")
    same = Window.partitionBy("word")
    folder = run_dir(documents.sparkSession, "word-counts")
    (own.withColumn("total", F.sum("n").over(same)).withColumn("first", F.min("part").over(same) == F.col("part"))
     .drop("n").write.parquet(folder))
    counted = documents.sparkSession.read.schema("part int, word long, total long, first boolean").parquet(folder)
    totals, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    kind = F.col("word").bitwiseAND(F.lit(CLASSES - 1))
    for row in counted.where("first AND total > 0").groupBy(kind.alias("kind")).agg(F.sum("total"), F.count(F.lit(1))).collect():
        totals[row[0]], distinct[row[0]] = row[1], row[2]
    everything = int(totals.sum())
    bias = step_bias(totals)
    # Workers and table both grow with the square root of the input, so what a round exchanges grows with the input.
    weights = train(rows.where("learned").select("text"), bias, workers=int(np.ceil(np.sqrt(parts))) + 6, bits=table_bits(everything))
    log_class_size = np.log10(totals + 0.5 * (distinct + 1))
    log_all_size = np.log10(everything + 0.5 * (distinct.sum() + 1))

    def judge(part: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        known, often, out = pd.Index(counts["word"]), counts["total"].to_numpy(), []
        for at in range(0, len(part), TEXTS):
            words, lengths = tokens_of(part["text"].iloc[at : at + TEXTS])
            starts = np.cumsum(lengths) - lengths
            seen = often[known.get_indexer(words.view(np.int64))]
            often_seen = np.log10(seen + 0.5)
            out.append(pd.DataFrame({
                "n_tokens": lengths, "n_known": np.add.reduceat(seen > 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(often_seen - log_all_size, starts),
                "score": text_scores(weights, bias, words, lengths) + np.add.reduceat(often_seen - log_class_size[classes(words)], starts)}))
        scored = pd.concat(out, ignore_index=True)
        return pd.concat([part[["doc_id", "learned"]].reset_index(drop=True), scored.assign(train_tokens=everything)], axis=1)

    key = documents.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("part").cogroup(counted.groupBy("part")).applyInPandas(
        judge, f"doc_id {key}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
