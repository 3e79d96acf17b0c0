"""Document quality as a pairwise ranking.

Under the Bradley-Terry model, the chance that one document is preferred to
another depends on the difference of their scores. The scores are linear in a
few measurements of the text, learned from pairs of a good and a poor
document by logistic loss on the difference of their measurements. A quantile
of the training scores then becomes the line between keep and reject.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lakeworks.llm.text import span_hashes, word_spans
from lakeworks.session import run_dir

KEEP_FROM = 0.3
#: Documents of which one block holds the measurements, and how many of them have the rarer label.
BLOCK_ROWS = 20_000
BLOCK_LEAST = 1_000
#: Steps of a raw score's unit in which the line between keep and reject is found.
STEPS = 256


def measure(text: str | None) -> np.ndarray:
    """Shares and amounts of repetition, symbols, capitals, digits and short lines in a whole text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    starts, ends = word_spans(data)
    words, size = max(1, len(starts)), max(1, len(data))
    hashes = span_hashes(data, starts, ends)
    kind = np.bincount(_KIND[data], minlength=6)
    ends_in = _KIND[data[ends - 1]] if len(ends) else np.zeros(0, np.uint8)
    lone = (ends - starts == 1) & (ends_in >= 4) if len(ends) else ends_in
    repeats = np.count_nonzero(hashes[1:] == hashes[:-1])
    amounts = np.array([repeats, kind[1], kind[2], kind[4], kind[5], np.count_nonzero(ends_in == 5), np.count_nonzero(lone)], float)
    sizes = np.array([words, size, size, size, size, words, words], float)
    shares = amounts / sizes
    distinct = len(np.unique(hashes)) / words
    return np.concatenate([np.sqrt(shares), np.minimum(1, 20 * shares), np.log1p(amounts),
                           [distinct, np.log1p(words), np.log1p(words) * distinct, size / words / 10]])


#: Kinds of bytes: 0 other letters and spaces, 1 capitals, 2 digits, 3 sentence marks, 4 brackets and quotes, 5 other symbols.
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = 5
_KIND[97:123] = 0
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[ord(c) for c in ".,;:?-"]] = 3
_KIND[[ord(c) for c in "()[]{}<>'\"/"]] = 4


@dataclass
class Ranking:
    """Score weights; ``line`` is the raw score from which a document is kept."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    line: float

    def scale(self, measured: np.ndarray) -> np.ndarray:
        return np.clip((measured - self.centre) / self.spread, -8, 8)

    def raw(self, measured: np.ndarray) -> np.ndarray:
        return self.scale(measured) @ self.weights

    def score(self, text: str | None) -> float:
        """0 to 1, rising with quality; exactly the kept documents reach ``KEEP_FROM``."""
        margin = float(self.raw(measure(text))) - self.line
        return float(1 / (1 + (1 / KEEP_FROM - 1) * np.exp(-np.clip(margin, -500, 500))))


def pair_gaps(good: np.ndarray, poor: np.ndarray, seed: int = 5) -> np.ndarray:
    """Differences of measurements in random pairs of a good and a poor document, each document in at least four pairs."""
    rng = np.random.default_rng(seed)
    size = 4 * max(len(good), len(poor))
    better, worse = (x[rng.permutation(np.resize(np.arange(len(x)), size))] for x in (good, poor))
    return better - worse


def blocks(rows: DataFrame, sizes: dict[bool, int], model: Ranking) -> DataFrame:
    """The scaled measurements in blocks of about ``BLOCK_ROWS`` documents, one row each, to draw pairs from.

    Every document is in a block. Those of a rare label are in several, so
    that no block lacks partners for its other documents.
    """
    count = sum(sizes.values()) // BLOCK_ROWS + 1
    copies = F.when(F.col("good"), min(count, BLOCK_LEAST * count // sizes[True] + 1)).otherwise(min(count, BLOCK_LEAST * count // sizes[False] + 1))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        scaled = model.scale(np.stack(block["measured"])).astype(np.float32)
        order = np.lexsort(scaled.T)
        scaled, good = scaled[order], block["good"].to_numpy(bool)[order]
        return pd.DataFrame({"good": [scaled[good].tobytes()], "poor": [scaled[~good].tobytes()]})

    dealt = rows.select("good", "measured", F.explode(F.sequence(F.lit(1), copies)).alias("copy"), "ticket")
    return (dealt.groupBy(F.pmod(F.pmod("ticket", F.lit(count)) + F.col("copy"), F.lit(count)).alias("block"))
            .applyInPandas(pack, "good binary, poor binary"))


def newton_sums(paired: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Slope (first column) and curvature of the logistic loss, summed over the pairs of all blocks."""
    width = len(weights)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            for kinds in zip(batch["good"], batch["poor"]):
                good, poor = (np.frombuffer(x, np.float32).reshape(-1, width).astype(float) for x in kinds)
                if len(good) and len(poor):
                    gaps = pair_gaps(good, poor)
                    wrong = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
                    total += np.column_stack([gaps.T @ wrong, (gaps * (wrong * (1 - wrong))[:, None]).T @ gaps])
        yield pd.DataFrame({"sums": [total.ravel()]})

    return sum(np.array(r.sums) for r in paired.mapInPandas(add, "sums array<double>").collect()).reshape(width, width + 1)


def dividing_line(rows: DataFrame, model: Ranking, poor: int) -> float:
    """The raw score below which as many documents lie as are ``poor``, counted over all rows in steps of 1 / ``STEPS``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                steps, often = np.unique(np.floor(model.raw(np.stack(batch["measured"])) * STEPS), return_counts=True)
                yield pd.DataFrame({"step": steps.astype(np.int64), "often": often})

    found = rows.select("measured").mapInPandas(count, "step long, often long").groupBy("step").agg(F.sum("often").alias("often")).collect()
    found.sort()
    cut = int(np.searchsorted(np.cumsum([r.often for r in found]), poor))
    return (found[cut].step + found[min(cut + 1, len(found) - 1)].step) / 2 / STEPS


def train(documents: DataFrame, labels: DataFrame, rounds: int = 12, shrink: float = 1.0) -> Ranking | None:
    """Learn from every labelled document by Newton steps; None unless both labels occur.

    ``labels`` holds ``doc_id`` and ``label``: 1 good, 0 poor; rows with a
    null label are left out. Texts are measured where they are stored, and
    only sums over pairs of documents leave the executors.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "quality-measurements")

    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(measure)

    known = labels.where(F.col("label").isNotNull()).select("doc_id", (F.col("label") == 1).alias("good"))
    (documents.select("doc_id", F.pandas_udf(measured, "array<double>")("text").alias("measured")).join(known, "doc_id")
     .select("good", "measured", F.xxhash64("doc_id", "measured").alias("ticket")).write.parquet(f"{folder}/documents"))
    rows = spark.read.schema("good boolean, measured array<double>, ticket long").parquet(f"{folder}/documents")
    sizes = {r.good: r["count"] for r in rows.groupBy("good").count().collect()}
    if len(sizes) < 2:
        return None
    width = len(measure(None))
    moments = rows.agg(*(f(F.col("measured")[i]) for f in (F.avg, F.stddev_pop) for i in range(width))).first()
    model = Ranking(np.array(moments[:width]), np.array(moments[width:]) + 1e-6, np.zeros(width), 0.0)
    blocks(rows, sizes, model).write.parquet(f"{folder}/blocks")
    paired = spark.read.schema("good binary, poor binary").parquet(f"{folder}/blocks")
    for _ in range(rounds):
        sums = newton_sums(paired, model.weights)
        slope, bend = sums[:, 0] - shrink * model.weights, sums[:, 1:] + shrink * np.eye(width)
        model.weights = model.weights + np.linalg.solve(bend, slope)
    model.line = dividing_line(rows, model, sizes[False])
    return model


def quality(model: Ranking | None, text: Column) -> Column:
    """The quality score of a text, 0 to 1; null counts as empty.

    Without a model every document scores 0.5.
    """
    if model is None:
        return F.lit(0.5)

    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return F.pandas_udf(scores, DoubleType())(text)
