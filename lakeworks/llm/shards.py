"""Searches of a set of query vectors against all vectors, shard by shard.

Vectors are dealt to shards and queries to blocks, both of bounded size. One
shard is searched first; the k-th best score each query finds there is shared
with all other shards, which then only look for something better.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NOBODY = np.iinfo(np.int64).max


def lowest(kind: np.dtype | type) -> float | int:
    """What stands for no score yet."""
    return int(np.iinfo(kind).min) if np.issubdtype(kind, np.integer) else float("-inf")


class Best:
    """The k best matches so far of each query, higher scores first, ties to the smaller id.

    Scores are of the type of ``floors``: whole numbers stay exact beyond 2**53.
    """

    def __init__(self, ids: np.ndarray, floors: np.ndarray, k: int):
        self.own, self.floors, self.k = ids, floors, k
        self.nothing = lowest(floors.dtype)
        self.scores = np.full((len(ids), k), self.nothing, floors.dtype)
        self.ids = np.full((len(ids), k), NOBODY)

    def least(self, rows: np.ndarray) -> np.ndarray:
        """The score that a new match of these queries has to reach."""
        return np.maximum(self.floors[rows], self.scores[rows, -1])

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Scores of some vectors (columns) for some queries (rows); a query's own vector is left out."""
        better = (scores >= self.least(rows)[:, None]).any(axis=1)
        rows, scores = rows[better], scores[better]
        scores = np.where(ids[None, :] == self.own[rows, None], self.nothing, scores)
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        ids[scores == self.nothing] = NOBODY
        falling = ~scores if scores.dtype.kind == "i" else -scores  # the lowest whole number has no negative
        order = np.lexsort((ids, falling), axis=1)[:, : self.k]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(ids, order, axis=1)


def search(vectors: DataFrame, chosen: Column, k: int, look: Callable[[np.ndarray, np.ndarray, np.ndarray, Best], None],
           shard_rows: int = 4096, block_rows: int = 4096, score: str = "double") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k best other vectors of each chosen one.

    ``vectors`` holds ``vec_id`` and ``vector`` (array of double); rows with
    a null in either, and empty vectors, take no part, and vectors of
    different length are never compared. A repeated query id asks once, with
    the smallest of its vectors; a vector with the query's id is its own.
    ``look`` gets a shard's ids and vectors, a block's queries, and the
    ``Best`` to offer matches to. ``score`` is the type of the scores, double
    or long.
    """
    kind = np.int64 if score == "long" else np.float64
    vectors = vectors.where("vec_id IS NOT NULL AND size(vector) > 0").select("vec_id", "vector", F.size("vector").alias("width"))
    queries = vectors.where(chosen).groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("width", F.size("vector"))
    shards, blocks = (int(df.count() // most + 1) for df, most in ((vectors, shard_rows), (queries, block_rows)))
    deal = lambda name, n: F.pmod(F.xxhash64(F.lit(name), F.col("vec_id")), F.lit(n)).cast("int").alias(name)
    every = lambda name, first, n: F.explode(F.sequence(F.lit(first), F.lit(n - 1))).alias(name)
    cell = ["width", "shard", "block"]

    def visit(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        best = Best(block["vec_id"].to_numpy(), block["least"].to_numpy(kind), k)
        look(shard["vec_id"].to_numpy(), np.stack(shard["vector"]), np.stack(block["vector"]), best)
        rows, places = np.nonzero(best.ids != NOBODY)
        return pd.DataFrame({"query_id": best.own[rows], "vec_id": best.ids[rows, places], "score": best.scores[rows, places]})

    def run(asked: DataFrame, first: int, upto: int) -> DataFrame:
        held = vectors.select("*", deal("shard", shards)).where(F.col("shard").between(first, upto - 1))
        held = held.select("*", every("block", 0, blocks))
        asked = asked.select("vec_id", "vector", "width", "least", deal("block", blocks), every("shard", first, upto))
        asked = asked.toDF(*asked.columns)  # columns of its own, apart from those of the shards
        return held.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInPandas(visit, f"query_id long, vec_id long, score {score}")

    nothing = F.lit(lowest(kind)).cast(score)
    found = run(queries.withColumn("least", nothing), 0, 1)
    if shards > 1:
        reached = (found.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") == k).drop("n"))
        asked = queries.join(reached, "vec_id", "left").withColumn("least", F.coalesce("least", nothing))
        found = found.union(run(asked, 1, shards))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
