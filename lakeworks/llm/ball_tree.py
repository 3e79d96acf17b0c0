"""Exact search for the largest inner products with ball trees.

Every node of a shard's tree is a ball around its vectors. No vector in a ball
has a larger inner product with a query than the centre's plus the query's
length times the radius, so a node whose bound is below the query's k-th score
is passed over whole. The node with the higher bound is searched first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from lakeworks.llm.shards import Best, search

LEAF = 64


@dataclass
class Ball:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[Ball, Ball] | None


def grow(points: np.ndarray, rows: np.ndarray) -> Ball:
    """Split the points between two far ones until a ball is small or all its points are equal."""
    own = points[rows]
    centre = own.mean(axis=0)
    away = np.linalg.norm(own - centre, axis=1)
    radius = float(away.max())
    if len(rows) <= LEAF or radius == 0:
        return Ball(rows, centre, radius, None)
    one = own[away.argmax()]
    other = own[np.linalg.norm(own - one, axis=1).argmax()]
    order = np.argsort(own @ (other - one), kind="stable")
    middle = len(rows) // 2
    return Ball(rows, centre, radius, (grow(points, rows[order[:middle]]), grow(points, rows[order[middle:]])))


def look(ids: np.ndarray, points: np.ndarray, queries: np.ndarray, best: Best) -> None:
    """Offer every vector that can be among the best of a query."""
    lengths = np.linalg.norm(queries, axis=1)
    # Products of whole numbers are exact in doubles up to 2**53; beyond that they are added as integers.
    whole = float(np.abs(points).max()) * float(np.abs(queries).max()) * points.shape[1] < 2**53
    exact = (lambda x: x) if whole else (lambda x: x.astype(np.int64))

    def bounds(ball: Ball, rows: np.ndarray) -> np.ndarray:
        reach = queries[rows] @ ball.centre + lengths[rows] * ball.radius
        return reach + 1e-9 * (1 + np.abs(reach))

    def visit(ball: Ball, rows: np.ndarray) -> None:
        rows = rows[bounds(ball, rows) >= best.least(rows)]
        if not len(rows):
            return
        if ball.halves is None:
            best.offer(rows, ids[ball.rows], (exact(queries[rows]) @ exact(points[ball.rows]).T).astype(best.scores.dtype))
            return
        left, right = ball.halves
        nearer = bounds(left, rows) >= bounds(right, rows)
        visit(left, rows[nearer])
        visit(right, rows)
        visit(left, rows[~nearer])

    visit(grow(points, np.arange(len(points))), np.arange(len(queries)))


def largest_products(vectors: DataFrame, chosen: Column, k: int = 5, whole: bool = False) -> DataFrame:
    """The k largest inner products of each chosen vector with all others; see ``shards.search``.

    With ``whole``, all components are whole numbers, and so are the scores:
    exact as long as they fit 64 bits.
    """
    return search(vectors, chosen, k, look, score="long" if whole else "double")
