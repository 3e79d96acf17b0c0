"""Learned text scores: accuracy on made-up held-out texts, and defined results for odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeworks.llm import language, language_model, quality, toxicity
from lakeworks.llm.samples import in_fold, per_class
from lakeworks.llm.text import BLOCK, gram_counts, span_hashes, utf8, word_spans
from tests.llm.rows import corpus, documents, odd_texts, sentence


def test_word_hashes_depend_on_the_word_alone():
    text = "ba lo ba " * (BLOCK // 5)
    data = utf8(text)
    starts, ends = word_spans(data)
    hashes = span_hashes(data, starts, ends)
    assert len(starts) == len(text.split())
    assert len(set(hashes.tolist())) == 2 and (hashes[::3] == hashes[2::3]).all()


def test_gram_counts_are_whole_across_blocks():
    text = "abc" * (BLOCK // 2)
    _, hits = gram_counts(text)
    assert hits.sum() == 3 * len(text) - 3
    assert len(hits) == 9
    assert not len(gram_counts(None)[0])


def test_per_class_is_bounded_and_repeatable(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 10 == 0, "rare").when(F.col("id") % 10 < 9, "common").alias("kind"))
    picked = per_class(rows, "kind", "id", 100)
    sizes = {r.kind: r["count"] for r in picked.groupBy("kind").count().collect()}
    assert 60 < sizes["rare"] < 140 and 60 < sizes["common"] < 140 and None not in sizes
    assert sorted(picked.collect()) == sorted(per_class(rows, "kind", "id", 100).collect())
    assert per_class(rows.limit(0), "kind", "id", 100).count() == 0


def test_language_of_unseen_texts_and_odd_rows(spark):
    docs = corpus(spark)
    held = in_fold(F.col("doc_id"), 4, 2)
    model = language.train(docs.where(~held))
    found = docs.select("doc_id", "text", "lang", held.alias("held"), language.identify(model, F.col("text")).alias("got")).collect()
    assert all(r.got.lang == r.lang for r in found if r.held and r.lang)
    for r in found:
        assert 0 <= r.got.score <= 1
        assert (r.got.lang == "und") == (r.text is None or not re.search(r"[^\W\d_]", r.text))
    assert language.train(docs.limit(0)) is None
    assert docs.select(language.identify(None, F.col("text")).alias("got")).first().got.lang == "und"


def test_toxicity_learns_pairs_that_single_words_miss():
    """Made-up terms 1 and 2 each occur in harmless texts; only together do they make a text toxic."""
    rng = random.Random(4)
    found, labels = [], []
    for i in range(1500):
        one, two = (i % 4 in (1, 3)), (i % 4 in (2, 3))
        found.append(np.array(sorted({1} if one and not two else {2} if two and not one else {1, 2} if one else set())
                              + sorted(rng.sample(range(10, 4000), 6))))
        labels.append(int(one and two))
    model = toxicity.fit(found, labels, bits=12)
    chance = lambda *terms: 1 / (1 + np.exp(-model.margin(np.array(terms))))
    assert chance(1, 2) > 0.5 > max(chance(1), chance(2))
    both = model.factors[1] @ model.factors[2]
    assert both > 0


def test_only_near_copies_are_left_out_of_training():
    common = [1, 2, 3]
    texts = [np.array(common + list(range(10 * i, 10 * i + 9))) for i in range(1, 40)]
    copies = [np.append(t[:-1], 5000) for t in texts]
    kept = toxicity.without_copies(texts + copies + texts, [1] * 117)
    assert [t.tolist() for t, _ in kept] == [t.tolist() for t in texts]
    assert len(toxicity.without_copies(texts + texts, [0] * 39 + [1] * 39)) == 78


def test_toxicity_of_unseen_texts_and_odd_rows(spark):
    """The made-up word "grumble" stands in for an insult."""
    rng = random.Random(2)
    rows = [(i, sentence(rng, "aa", 40) + (" grumble " if i % 4 == 0 else " ") + sentence(rng, "aa", 10), "aa", "s") for i in range(400)]
    docs = documents(spark, rows + [(400 + i, t, None, None) for i, t in enumerate(odd_texts())])
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    model = toxicity.train(docs, labels.union(spark.createDataFrame([(None, 1), (5, None)], labels.schema)))
    scored = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("score")).collect()}
    assert all((scored[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert all(0 <= s < 0.5 for i, s in scored.items() if i >= 400)
    empty = toxicity.train(docs, labels.limit(0))
    assert empty.score("grumble") == pytest.approx(0.5)


def test_quality_of_unseen_texts_and_odd_rows(spark):
    """Made-up poor texts repeat one word or end every word in symbols."""
    rng = random.Random(3)

    def text(i: int) -> str:
        good = sentence(rng, "aa", 60)
        return good if i % 3 else "ba " * 60 if i % 2 else good.replace(" ", "%%% ")

    docs = documents(spark, [(i, text(i), "aa", "s") for i in range(300)] + [(300 + i, t, None, None) for i, t in enumerate(odd_texts())])
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("label"))
    model = quality.train(docs, labels)
    scored = {r.doc_id: r.score for r in docs.select("doc_id", quality.quality(model, F.col("text")).alias("score")).collect()}
    assert all((scored[i] >= quality.KEEP_FROM) == (i % 3 != 0) for i in range(200, 300))
    assert all(0 <= s <= 1 for s in scored.values())
    assert quality.train(docs, labels.where("label = 1")) is None
    assert docs.select(quality.quality(None, F.col("text")).alias("s")).first().s == 0.5


def test_quality_learns_from_every_labelled_text(spark, monkeypatch):
    """Made-up texts in several blocks; only 1 of 200 is poor, and each of them reaches every block."""
    monkeypatch.setattr(quality, "BLOCK_ROWS", 1000)
    monkeypatch.setattr(quality, "BLOCK_LEAST", 50)
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 200 == 0, "%%% $$$ ba ba").otherwise("ba lo mi ta").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 200 != 0).cast("int").alias("label"))
    sums, seen = quality.newton_sums, []

    def watched(paired, weights):
        if not seen:
            seen.extend((len(r.good) // 4 // len(weights), len(r.poor) // 4 // len(weights)) for r in paired.collect())
        return sums(paired, weights)

    monkeypatch.setattr(quality, "newton_sums", watched)
    model = quality.train(docs, labels)
    assert len(seen) == 10 and sum(good for good, _ in seen) == 8955
    assert {poor for _, poor in seen} == {45}
    assert model.score("ba lo mi ta") >= quality.KEEP_FROM > model.score("%%% $$$ ba ba")


def test_language_model_counts_and_gain(spark):
    docs = corpus(spark, 200)
    learn = ~in_fold(F.col("doc_id"), 5, 1)
    words = re.compile(r"[^\x20\x09-\x0D]+")
    lower = {i: i + 32 for i in range(65, 91)}
    rows = docs.select("doc_id", "text", learn.alias("learn")).collect()
    split = [words.findall((r.text or "").translate(lower)) + [None] for r in rows]
    counts = Counter(w for ws, r in zip(split, rows) if r.learn for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    expected = sorted((str(r.doc_id), len(ws), sum(counts[w] > 0 for w in ws),
                       round(float(sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws)), 4))
                      for ws, r in zip(split, rows))
    scored = language_model.score(docs, learn).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 4)) for r in scored) == expected
    assert {r.train_tokens for r in scored} == {total}
    held = [r for r in scored if not r.learned and r.n_tokens > 10]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert language_model.score(docs.limit(0), learn).count() == 0


def test_language_model_learns_from_every_training_text(spark, monkeypatch):
    given = []
    train = language_model.train
    monkeypatch.setattr(language_model, "train", lambda texts, *a, **b: given.append(texts.count()) or train(texts, *a, **b))
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("ba lo "), F.col("id") % 7).alias("text"))
    assert language_model.score(docs, F.col("doc_id") >= 1000).count() == 12_000
    assert given == [11_000]


def test_feature_table_grows_with_the_training_words():
    sizes = [language_model.table_bits(n) for n in (0, 10**6, 10**8, 10**10, 10**12)]
    assert sizes[0] == sizes[1] == language_model.BITS
    assert sizes[1] < sizes[2] < sizes[3] < sizes[4]


def test_context_that_one_worker_alone_saw_is_not_watered_down(spark):
    """Seven of eight made-up parts never hold the word "zu", after which "lo" always comes."""
    texts = spark.createDataFrame([("zu lo " * 300 if i == 0 else "ba mi " * 300,) for i in range(8)], "text string").repartition(8)
    bias = language_model.step_bias(np.zeros(language_model.CLASSES))
    weights = language_model.train(texts, bias, workers=8)
    words = language_model.tokens("zu lo " * 5)[:10]
    chance = 10 ** (language_model.class_scores(weights, bias, words) - language_model.class_scores(weights, bias, words[:-1]))
    assert chance > 0.7  # an eighth of what was learned would give 0.05


def test_texts_taken_together_are_read_as_alone():
    texts = ["ba lo mi", None, "ta", *odd_texts(), "Ba LO mi ta ren"]
    words, lengths = language_model.tokens_of(texts)
    alone = [language_model.tokens(t) for t in texts]
    assert lengths.tolist() == [len(w) for w in alone] and (words == np.concatenate(alone)).all()
    weights = np.random.default_rng(1).normal(size=(language_model.STEPS << language_model.BITS, language_model.GROUPS)).astype(np.float32)
    bias = language_model.step_bias(np.arange(language_model.CLASSES))
    together = language_model.text_scores(weights, bias, words, lengths)
    assert together == pytest.approx([language_model.class_scores(weights, bias, w) for w in alone], rel=1e-5)
    assert np.isfinite(language_model.text_scores(np.sign(weights) * language_model.MOST, bias, words, lengths)).all()


def test_weight_update_follows_the_gradient():
    words, lengths = language_model.tokens_of(["ba lo ba lo ba lo", "mi ta", ""])
    bias = language_model.step_bias(np.ones(language_model.CLASSES))
    weights = np.zeros((language_model.STEPS << language_model.BITS, language_model.GROUPS), np.float32)
    seen = np.full(len(weights), language_model.FIRST, np.float32)
    rows, steps, outcomes = language_model.choices(words, lengths, len(weights))
    slope = np.zeros(weights.shape)
    for row, step, outcome in zip(rows.T, steps, outcomes):
        chance = np.exp(bias[step]) / np.exp(bias[step]).sum()
        for hit in row:
            slope[hit] += chance - np.eye(language_model.GROUPS)[outcome]
    squares = language_model.FIRST + (slope**2).mean(axis=1)
    language_model.update(weights, seen, bias, words, lengths)
    assert np.allclose(seen, squares, atol=1e-4) and np.allclose(weights, -0.25 * slope / np.sqrt(squares)[:, None], atol=1e-5)


def test_class_and_share_probabilities_sum_to_one():
    weights = np.random.default_rng(1).normal(size=(language_model.STEPS << language_model.BITS, language_model.GROUPS)).astype(np.float32)
    bias = language_model.step_bias(np.arange(language_model.CLASSES))
    words = language_model.tokens("ba lo mi ta")
    chances = []
    for kind in range(language_model.CLASSES):
        last = np.append(words[:-1], np.uint64(kind))
        chances.append(10 ** (language_model.class_scores(weights, bias, last) - language_model.class_scores(weights, bias, words[:-1])))
    assert sum(chances) == pytest.approx(1, abs=1e-4)
