"""Vector searches against brute force, with ties, repeats and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeworks.llm import ball_tree, projections, queries


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(900, 12)) + 2 * rng.normal(size=(9, 12)).repeat(100, axis=0)
    rows[200:420] = rows[200]  # a common vector, repeated
    return np.round(rows * 16)


def table(spark, rows: np.ndarray):
    good = [(i, r.tolist(), "x") for i, r in enumerate(rows)]
    return spark.createDataFrame(good + [(None, rows[0].tolist(), "x"), (5000, None, "x"), (5010, [], "x"), (5020, [1.0, 2.0], "x"), good[0]],
                                 "vec_id long, vector array<double>, score string")


def best(rows: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    scores = rows @ rows[query]
    order = sorted((-s, i) for i, s in enumerate(scores) if i != query)
    if query:  # the first row is in the table twice
        order = sorted([*order, (-scores[0], 0)])
    return [(i, -s) for s, i in order[:k]]


def grouped(found) -> dict[int, list[tuple[int, float]]]:
    out: dict[int, list] = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_ball_tree_is_exact_over_many_shards(spark, vectors):
    from lakeworks.llm.shards import search

    found = grouped(search(table(spark, vectors), F.col("vec_id") % 10 == 0, 5, ball_tree.look, shard_rows=200, block_rows=40))
    assert found == {q: best(vectors, q, 5) for q in range(0, 900, 10)}


def test_few_candidates_and_empty_tables(spark, vectors):
    few = table(spark, vectors[:4])
    assert {q: len(m) for q, m in grouped(ball_tree.largest_products(few, F.lit(True))).items()} == {0: 3, 1: 4, 2: 4, 3: 4}
    assert ball_tree.largest_products(few.limit(0), F.lit(True)).count() == 0
    assert projections.nearest(few.limit(0), F.lit(True)).count() == 0


def test_projections_find_nine_in_ten(spark, vectors):
    found = grouped(projections.nearest(table(spark, vectors), F.col("vec_id") % 10 == 0, k=20))
    hits = 0
    for query in range(0, 900, 10):
        least = best(vectors, query, 20)[-1][1]
        assert found[query] == sorted(found[query], key=lambda m: (-m[1], m[0]))
        assert all(score == pytest.approx(vectors[i] @ vectors[query]) for i, score in found[query])
        hits += sum(score >= least for _, score in found[query])
    assert hits >= 0.9 * 20 * 90


def test_stopping_test_is_the_chi_square_distribution():
    draws = (np.random.default_rng(1).normal(size=(20_000, projections.DIRECTIONS)) ** 2).sum(axis=1)
    for ratio in (2.0, 8.0, 15.0):
        assert float(projections.reached(np.array(ratio))) == pytest.approx((draws <= ratio).mean(), abs=0.02)


def test_whole_scores_are_exact_beyond_doubles(spark):
    rng = np.random.default_rng(5)
    rows = rng.integers(-(2**28), 2**28, (300, 4)).tolist()
    rows[7] = rows[9]
    table = spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)], "vec_id long, vector array<double>")
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    for found in (ball_tree.largest_products(table, F.col("vec_id") % 10 == 0, whole=True),
                  ball_tree.search(table, F.col("vec_id") % 10 == 0, 5, ball_tree.look, shard_rows=60, score="long")):
        got = grouped(found)
        for q in range(0, 300, 10):
            assert got[q] == [(i, -s) for s, i in sorted((-product(rows[i], rows[q]), i) for i in range(300) if i != q)[:5]]


def test_registered_searches_leave_unusable_vectors_out(spark, scratch_dir):
    """Vectors made up for the test: null, with null, not-a-number and infinite components, and zero."""
    rng = np.random.default_rng(6)
    good = {i: rng.normal(size=3).astype("float32").tolist() for i in range(1, 101)}
    odd = {0: None, 200: [1.0, None, 2.0], 300: [float("nan"), 1.0, 1.0], 400: [1.0, float("inf"), 0.0], 500: [0.0, 0.0, 0.0]}
    spark.createDataFrame(list((good | odd).items()), "vec_id long, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    steps = {i: [int(np.floor(256 * x)) for x in v] for i, v in (good | {500: odd[500]}).items()}
    exact = grouped(queries.exact_matches(spark, scratch_dir))
    assert set(exact) == {50, 100, 500}
    for q, matches in exact.items():
        order = sorted((-sum(a * b for a, b in zip(steps[i], steps[q])), i) for i in steps if i != q)
        assert matches == [(i, -s) for s, i in order[:5]]
    near = grouped(queries.near_matches(spark, scratch_dir))
    assert set(near) == {20, 40, 60, 80, 100} and all(len(m) == 20 and not {i for i, _ in m} & set(odd) for m in near.values())
