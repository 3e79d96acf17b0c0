"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds one weight per term. The factorization machine also
gives each term a short vector, and each pair of terms in a text adds the
inner product of their vectors, so an insult next to a group mention can
count for more than the two apart. The pair sum over a whole text costs one
pass: it is half of the squared sum of vectors minus the sum of squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lakeworks.llm.samples import per_class
from lakeworks.llm.text import span_hashes, tally, utf8

STEM = 4


def terms(text: str | None, bits: int) -> np.ndarray:
    """Buckets of the distinct terms: each run of letters, and its first bytes as a stem.

    Stems let inflected forms share what was learned about one of them.
    """
    data = utf8(text)
    letter = np.zeros(len(data) + 2, bool)
    letter[1:-1] = ((data >= 97) & (data <= 122)) | (data >= 128)
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    starts, ends = edges[::2], edges[1::2]
    stems = span_hashes(data, starts, np.minimum(starts + STEM, ends)) ^ np.uint64(0x5851F42D4C957F2D)
    both = np.concatenate([span_hashes(data, starts, ends), stems])
    return tally((both >> np.uint64(64 - bits)).astype(np.int32))[0]


@dataclass
class FactorizationMachine:
    """Weights by term bucket; ``score`` is the probability of the label."""

    bits: int
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def margin(self, found: np.ndarray) -> float:
        own = self.factors[found]
        together = own.sum(axis=0)
        return float(self.bias + self.linear[found].sum() + 0.5 * (together @ together - (own * own).sum()))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(terms(text, self.bits)), -500, 500))))


def without_copies(found: list[np.ndarray], labels: list[int], most: float = 0.8) -> list[tuple[np.ndarray, int]]:
    """The examples without those that share over ``most`` of their terms with an earlier one of the same label.

    Only texts with the same three smallest buckets are compared, as near
    copies mostly have; others stay.
    """
    kept: dict[tuple, list[np.ndarray]] = {}
    out = []
    for own, label in zip(found, labels):
        like = kept.setdefault((label, *own[:3]), [])
        shared = (len(np.intersect1d(own, other, assume_unique=True)) for other in like)
        if not any(n >= most * (len(own) + len(other) - n) for n, other in zip(shared, like)):
            like.append(own)
            out.append((own, label))
    return out


def telling(found: list[np.ndarray], labels: list[int], bits: int, least: float) -> np.ndarray:
    """Buckets whose document shares under the two labels differ by ``least`` standard errors."""
    hits = [np.bincount(np.concatenate([f for f, y in zip(found, labels) if y == label]), minlength=1 << bits)
            for label in (0, 1)]
    sizes = [max(1, labels.count(label)) for label in (0, 1)]
    pooled = (hits[0] + hits[1] + 1) / (sum(sizes) + 2)
    error = np.sqrt(pooled * (1 - pooled) * (1 / sizes[0] + 1 / sizes[1]))
    return np.abs(hits[1] / sizes[1] - hits[0] / sizes[0]) >= least * error


def fit(found: list[np.ndarray], labels: list[int], bits: int = 18, width: int = 4, passes: int = 12,
        rate: float = 0.3, least: float = 4.0, seed: int = 7) -> FactorizationMachine:
    """Logistic loss by adaptive gradient steps over the terms that tell the labels apart.

    All other terms stay at zero, so a long harmless text does not add up
    noise. Near copies count once.
    Without examples, or with one label only, the score is the share of
    positive labels smoothed towards one half.
    """
    rng = np.random.default_rng(seed)
    once = without_copies(found, labels)
    found, labels = [f for f, _ in once], [y for _, y in once]
    positive = (sum(labels) + 0.5) / (len(labels) + 1)
    model = FactorizationMachine(bits, float(np.log(positive / (1 - positive))), np.zeros(1 << bits),
                                 rng.normal(0, 0.01, (1 << bits, width)))
    if len(set(labels)) < 2:
        model.factors[:] = 0
        return model
    kept = telling(found, labels, bits, least)
    model.factors[~kept] = 0
    found = [f[kept[f]] for f in found]
    seen, seen_factors = np.full(1 << bits, 1e-2), np.full((1 << bits, width), 1e-2)
    for _ in range(passes):
        for i in rng.permutation(len(found)):
            at = found[i]
            slope = 1 / (1 + np.exp(-np.clip(model.margin(at), -30, 30))) - labels[i]
            model.bias -= 0.02 * slope
            seen[at] += slope * slope
            model.linear[at] -= rate * slope / np.sqrt(seen[at])
            own = model.factors[at]
            pull = slope * (own.sum(axis=0) - own)
            seen_factors[at] += pull * pull
            model.factors[at] -= 0.2 * rate * pull / np.sqrt(seen_factors[at])
    return model


def train(documents: DataFrame, labels: DataFrame, most: int = 4000, bits: int = 18) -> FactorizationMachine:
    """Learn from about ``most`` documents of each label.

    ``labels`` holds ``doc_id`` and ``label`` (0 or 1; null rows are left
    out). Only hashed terms reach the machine that fits the model.
    """
    picked = per_class(labels.select("doc_id", "label"), "label", "doc_id", most)

    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: terms(t, bits))

    rows = (documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("doc_id", "label", F.pandas_udf(hashed, "array<int>")("text").alias("found")).collect())
    rows.sort(key=lambda r: (r.doc_id, r.label, r.found))
    return fit([np.array(r.found, np.int64) for r in rows], [int(r.label) for r in rows], bits)


def toxicity(model: FactorizationMachine, text: Column) -> Column:
    """The probability that a text is toxic, 0 to 1; null counts as an empty text."""

    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return F.pandas_udf(scores, DoubleType())(text)
