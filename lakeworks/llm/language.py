"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weighted counts of hashed one- to three-character
n-grams. The weights are learned with the follow-the-regularised-leader rule,
whose L1 part keeps most of them at exactly zero and whose L2 part bounds the
rest. A temperature fitted on examples the weights never saw turns the scores
into probabilities that mean what they say.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.samples import per_class
from lakeworks.llm.text import gram_counts

BUCKETS = 1 << 16
UNDETERMINED = "und"
Sparse = tuple[np.ndarray, np.ndarray]


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and of texts that hit each n-gram bucket, over all rows of ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hits = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                hits[gram_counts(text)[0]] += 1
            hits[BUCKETS] += len(batch)
        found = np.flatnonzero(hits)
        yield pd.DataFrame({"bucket": found, "texts": hits[found]})

    total = np.zeros(BUCKETS + 1, np.int64)
    for row in texts.select("text").mapInPandas(count, "bucket int, texts long").groupBy("bucket").agg(F.sum("texts")).collect():
        total[row[0]] = row[1]
    return int(total[BUCKETS]), total[:BUCKETS]


def weigh(counts: Sparse, rarity: np.ndarray) -> Sparse:
    """TF-IDF values of unit length; a constant last entry carries the class bias."""
    at, hits = counts
    values = np.log1p(hits) * rarity[at]
    values /= max(1e-12, float(np.sqrt(values @ values)))
    return np.append(at.astype(np.int64), BUCKETS), np.append(values, 0.1)


@dataclass
class LanguageModel:
    """Weights by bucket and language; languages are in ascending order."""

    languages: list[str]
    weights: np.ndarray
    rarity: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ties go to the first language."""
        at, values = weigh(gram_counts(text), self.rarity)
        chances = softmax(values @ self.weights[at] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(margins: np.ndarray) -> np.ndarray:
    odds = np.exp(margins - margins.max())
    return odds / odds.sum()


def follow_leader(examples: list[Sparse], labels: list[int], classes: int, passes: int = 3, rate: float = 1.0,
                  l1: float = 0.02, l2: float = 0.001, seed: int = 11) -> np.ndarray:
    """Weights that minimise the past losses plus elastic-net and proximal terms, updated after each example."""
    rng = np.random.default_rng(seed)
    pull, seen = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def leader(pulls: np.ndarray, squares: np.ndarray) -> np.ndarray:
        return -np.sign(pulls) * np.maximum(np.abs(pulls) - l1, 0) / ((1 + np.sqrt(squares)) / rate + l2)

    for _ in range(passes):
        for i in rng.permutation(len(examples)):
            at, values = examples[i]
            weights = leader(pull[at], seen[at])
            miss = softmax(values @ weights)
            miss[labels[i]] -= 1
            slope = values[:, None] * miss
            squares = seen[at] + slope * slope
            pull[at] += slope - (np.sqrt(squares) - np.sqrt(seen[at])) / rate * weights
            seen[at] = squares
    return leader(pull, seen)


def best_temperature(margins: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the true classes of unseen examples are likeliest."""

    def loss(temperature: float) -> float:
        scaled = margins / temperature
        top = scaled.max(axis=1)
        return float((top + np.log(np.exp(scaled - top[:, None]).sum(axis=1)) - scaled[np.arange(len(labels)), labels]).sum())

    return min(np.geomspace(0.05, 5, 60), key=loss) if len(labels) else 1.0


def train(documents: DataFrame, most: int = 600) -> LanguageModel | None:
    """Learn from ``text`` and non-null ``lang``; None if no row has both.

    N-gram rarity is counted over all rows. The weights are fitted on about
    ``most`` documents of each language, every fifth of which is kept aside
    for the temperature.
    """
    rows = documents.select("doc_id", F.lower("text").alias("text"), "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    total, texts = document_frequencies(rows)
    if not total:
        return None
    rarity = np.log((1 + total) / (1 + texts)) + 1
    picked = per_class(rows, "lang", "doc_id", most)

    def tallied(column: pd.Series) -> pd.DataFrame:
        both = [gram_counts(t) for t in column]
        return pd.DataFrame({"at": [b[0].astype(np.int32) for b in both], "hits": [b[1].astype(np.int32) for b in both]})

    found = picked.select("doc_id", "lang", F.pandas_udf(tallied, "at array<int>, hits array<int>")("text").alias("grams")).collect()
    found.sort(key=lambda r: (r.lang, r.doc_id is None, r.doc_id, r.grams.at))
    languages = sorted({r.lang for r in found})
    examples = [weigh((np.array(r.grams.at, np.int64), np.array(r.grams.hits)), rarity) for r in found]
    labels = [languages.index(r.lang) for r in found]
    aside = [i for i in range(len(found)) if i % 5 == 4]
    rest = [i for i in range(len(found)) if i % 5 != 4]
    weights = follow_leader([examples[i] for i in rest], [labels[i] for i in rest], len(languages))
    margins = np.array([examples[i][1] @ weights[examples[i][0]] for i in aside]).reshape(len(aside), len(languages))
    return LanguageModel(languages, weights.astype(np.float32), rarity.astype(np.float32),
                         best_temperature(margins, np.array([labels[i] for i in aside], np.int64)))


def identify(model: LanguageModel | None, text: Column) -> Column:
    """A struct of ``lang`` and ``score``: the likeliest learned language and its probability.

    A text that is null or has no letter, and every text if nothing could be
    learned, gets the language ``und`` with score 0.
    """
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) if t is not None else (UNDETERMINED, 0.0) for t in texts], columns=["lang", "score"])

    spoken = F.when(text.rlike(r"\p{L}"), F.lower(text))
    return F.pandas_udf(predict, "lang string, score double")(spoken)
