"""Shared word pairs, periodic runs and the divergence of sources, against plain versions of each."""

from __future__ import annotations

import hashlib
import os
import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from lakeworks.llm import divergence, minhash, periodic, queries
from tests.llm.rows import corpus, documents, odd_texts, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def word_pairs(text: str | None, size: int = 2) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").translate(LOWER))
    own = min(size, len(words))
    return {tuple(words[i : i + own]) for i in range(len(words) - own + 1)} if own else set()


def plain_groups(rows: list[tuple[int, str | None]], percent: int = 80) -> dict[int, tuple[int, int]]:
    """Set size and smallest reachable id of each document, by comparing all pairs."""
    sets = {i: word_pairs(text) for i, text in rows}
    label = {i: i for i in sets}
    near = [(i, j) for i in sets for j in sets if j < i and sets[i] and sets[j]
            and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while True:
        before = dict(label)
        for i, j in near:
            label[i] = label[j] = min(label[i], label[j])
        if label == before:
            return {i: (len(sets[i]), label[i]) for i in sets}


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by trying every period at every word."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            size = end - i + q
            stretch = words[i : i + size]
            if size >= max(6, 4 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((i, size, q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def changed(rng: random.Random, text: str, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
    return " ".join(words)


@pytest.mark.parametrize("asking, asked", [(512, 2048), (3, 5)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, asking, asked):
    """Families of edited copies around the limit; small blocks spread a crowded entry over many tasks."""
    monkeypatch.setattr(minhash, "ASKING", asking)
    monkeypatch.setattr(minhash, "ASKED", asked)
    rng = random.Random(asking)
    texts: list[str | None] = list(odd_texts())
    for family in range(8):
        base = sentence(rng, "aa", 60)
        texts += [changed(rng, base, rng.randint(0, 6)) for _ in range(5 + 6 * family)]
    texts += ["Ba", "ba", "ba lo", "BA\tlo", "ba lo ba", texts[-1]]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    found = minhash.near_duplicates(documents(spark, [(*r, None, None) for r in rows])).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found) and len(found) == len(rows)


def test_groups_of_repeated_and_missing_ids(spark):
    one, two = sentence(random.Random(1), "aa", 40), sentence(random.Random(2), "bb", 40)
    rows = [(5, one), (5, two), (7, two), (9, one), (None, one), (None, "zu"), (4, None), (4, None)]
    found = minhash.near_duplicates(documents(spark, [(*r, None, None) for r in rows])).collect()
    assert sorted(map(str, [(r.doc_id, r.component_id, r.kept) for r in found])) == sorted(map(str, [
        (5, 5, True), (5, 5, True), (7, 5, False), (9, 5, False), (None, 5, False), (None, None, True), (4, 4, True), (4, 4, True)]))
    assert minhash.near_duplicates(documents(spark, [(1, "ba lo", None, None)]).limit(0)).count() == 0


def test_runs_equal_those_of_every_period():
    rng = random.Random(3)
    texts = ["", "a", "a a a a a", "a a a a a a", "a b a b a b a b", "a b a b a b a", "a b c " * 50 + "a b", "a a b " * 4 + "a a a a a a"]
    for _ in range(1500):
        words = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choices("abcdefg", k=rng.randint(1, 9)) * rng.randint(2, 7)
        texts.append(" ".join(words))
    for text, (runs, collapsed) in zip(texts, periodic.search([t.encode() for t in texts])):
        words = text.split()
        expected = plain_runs(words)
        assert [tuple(r) for r in runs] == expected, text
        repeats = {i for start, size, q in expected for i in range(start + q, start + size)}
        assert collapsed.decode() == " ".join(w for i, w in enumerate(words) if i not in repeats)


def test_run_digests_of_odd_rows(spark):
    texts = [*odd_texts(), "a b " * 9 + "c c c c c c", "x y x y x y\nx y x y x y"]
    found = {r.doc_id: r for r in queries.run_digests(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])).collect()}
    digest = lambda text: hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 2)]
        repeats = {i for start, size, q in runs for i in range(start + q, start + size)}
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        r = found[i]
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *longest)
        assert r.exponent_milli == (1000 * r.length // r.period if runs else None)
        assert r.runs_sha256 == digest("".join(f"{a},{b},{c}\n" for a, b, c in runs))
        assert r.collapsed_sha256 == digest(" ".join(w for i, w in enumerate(words) if i not in repeats))
    assert queries.run_digests(documents(spark, [(1, "ba", None, None)]).limit(0)).count() == 0


def reference(rows) -> list[tuple]:
    con = duckdb.connect()
    con.register("documents", rows.select("doc_id", "text", "lang", "source").toPandas())
    return sorted(map(tuple, con.execute(divergence.DIVERGENCE_SQL).fetchall()))


@pytest.mark.parametrize("sources, terms", [(24, 8192), (1, 7)])
def test_divergence_equals_the_plain_query(spark, monkeypatch, sources, terms):
    """Small blocks spread one language over many cells."""
    monkeypatch.setattr(divergence, "SOURCE_BLOCK", sources)
    monkeypatch.setattr(divergence, "TERM_BLOCK", terms)
    docs = corpus(spark, 90).where("doc_id IS NULL OR doc_id < 90 OR length(text) < 1000 OR text IS NULL")
    # A source without terms, one of a language that keeps none, and one alone in its language.
    docs = docs.union(documents(spark, [(900, "123", "aa", "empty"), (901, "once", "cc", "one"), (902, "twice", "cc", "two"), (903, "zu zu", "dd", "s0")]))
    assert sorted(map(tuple, divergence.audit(docs).collect())) == reference(docs)
    assert divergence.audit(docs.limit(0)).count() == 0


def test_registered_jobs_over_the_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    assert sorted(map(tuple, queries.source_divergence(spark, odd_dir).collect())) == reference(docs)
    groups = queries.shared_shingle_groups(spark, odd_dir)
    assert groups.count() == docs.count()
    assert not groups.where(~F.col("doc_id").isNull() & (F.col("component_id") > F.col("doc_id"))).count()
