"""Approximate nearest neighbours by stable random projections and a kd-tree.

Vectors are projected to a few Gaussian directions. The projected distance of
two vectors, squared and divided by their true squared distance, follows a
chi-square distribution. Each query takes the cells of a kd-tree over the
projected vectors in order of distance and verifies their vectors in full. It
stops once a vector as near as its k-th best would, with the wanted
confidence, have been met in an earlier cell.

Inner products are searched as distances: one more component gives all vectors
of a shard the same length, and then the nearest has the largest product.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame

from lakeworks.llm.shards import Best, search

CELL = 128
DIRECTIONS = 8


def reached(ratio: np.ndarray, freedom: int = DIRECTIONS) -> np.ndarray:
    """The chi-square distribution function for an even number of degrees of freedom."""
    half = np.minimum(ratio, 1e4) / 2
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2))


def cells(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """The leaves of a kd-tree that halves the widest direction."""
    if len(rows) <= CELL:
        return [rows]
    order = rows[np.argsort(points[rows, np.ptp(points[rows], axis=0).argmax()], kind="stable")]
    middle = len(rows) // 2
    return cells(points, order[:middle]) + cells(points, order[middle:])


def products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Inner products added up component by component, so that equal vectors always score the same."""
    total = np.zeros((len(queries), len(points)))
    for i in range(points.shape[1]):
        total += queries[:, i, None] * points[None, :, i]
    return total


def look(ids: np.ndarray, points: np.ndarray, queries: np.ndarray, best: Best, confidence: float, seed: int) -> None:
    """Offer vectors cell by cell until the stopping test holds for every query."""
    directions = np.random.default_rng(seed).normal(size=(points.shape[1] + 1, DIRECTIONS))
    squares = (points * points).sum(axis=1)
    longest = squares.max()
    level = np.append(points, np.sqrt(np.maximum(0, longest - squares))[:, None], axis=1) @ directions
    asked = queries @ directions[:-1]
    leaves = cells(level, np.arange(len(points)))
    low, high = (np.stack([f(level[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
    away = np.zeros((len(queries), len(leaves)))
    for i in range(DIRECTIONS):
        away += np.maximum(0, np.maximum(low[:, i] - asked[:, i, None], asked[:, i, None] - high[:, i])) ** 2
    order = np.argsort(away, axis=1, kind="stable")
    lengths = (queries * queries).sum(axis=1)
    live = np.arange(len(queries))
    for step in range(len(leaves)):
        turn = order[live, step]
        farthest = np.maximum(longest + lengths[live] - 2 * best.least(live), 1e-12)
        going = reached(away[live, turn] / farthest) < confidence
        live, turn = live[going], turn[going]
        if not len(live):
            break
        for leaf in np.unique(turn):
            rows, own = live[turn == leaf], points[leaves[leaf]]
            # A fast product, right to the last few bits, tells which queries the slower sum is for.
            close = (queries[rows] @ own.T).max(axis=1) + 1e-9 * (1 + longest + lengths[rows])
            rows = rows[close >= best.least(rows)]
            best.offer(rows, ids[leaves[leaf]], products(queries[rows], own))


def nearest(vectors: DataFrame, chosen: Column, k: int = 20, confidence: float = 0.98, seed: int = 3) -> DataFrame:
    """About the k largest inner products of each chosen vector with all others; see ``shards.search``."""
    return search(vectors, chosen, k, lambda ids, points, queries, best: look(ids, points, queries, best, confidence, seed))
