"""Near duplicates, source mixing, tokenization, URL rules and the pipeline, against plain versions of each."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lakeworks.llm import mixing, simhash, tokenizer, urls
from lakeworks.llm.graph import components
from lakeworks.llm.labelled_urls import labelled_urls
from lakeworks.llm.queries import URL_RULES, url_model
from tests.llm.rows import corpus, documents, odd_texts


def connected(pairs: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    """Smallest reachable node of each node, by repeated relabelling."""
    label = {n: n for n in nodes}
    while True:
        before = dict(label)
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(1)
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (7, 6)]
    pairs += [(rng.randint(300, 380), rng.randint(300, 380)) for _ in range(50)]
    expected = {n: c for n, c in connected(pairs, sorted({n for p in pairs for n in p})).items() if n != c}
    links = spark.createDataFrame(pairs + [(None, 5)], "node long, neighbour long")
    assert {r.node: r.component for r in components(links).collect()} == expected
    assert components(links.limit(0)).count() == 0


def test_fingerprint_follows_its_definition():
    text = "Ba lo\tMI  ta ba lo mi É"
    shingles = ["ba lo mi", "lo mi ta", "mi ta ba", "ta ba lo", "ba lo mi", "lo mi É"]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % 2**64 == expected
    assert simhash.fingerprint("Ba") % 2**64 == xxhash.xxh64_intdigest(b"ba", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" ") == 0


@pytest.mark.parametrize("crowd", [50, 3])
def test_links_connect_what_all_pairs_connect(spark, crowd):
    """Random families of fingerprints; a low crowd limit sends them through meeting points."""
    rng = random.Random(crowd)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for centre in list(prints)[:6]:
        for _ in range(30):
            prints.add(centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 3))}))
    prints = sorted(prints)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    near = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    found = simhash.links(spark.createDataFrame(list(zip(signed, range(len(prints)))), "print long, node long"), crowd).collect()
    nodes = list(range(len(prints)))
    assert connected([tuple(r) for r in found], nodes) == connected(near, nodes)


def test_near_duplicates_of_odd_rows(spark):
    docs = corpus(spark)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    by_id = {r.doc_id: r.component_id for r in found}
    assert by_id[120] == by_id[121] == by_id[122] == 120  # null, empty and blank texts
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_id_with_two_texts_is_two_documents(spark):
    """Which groups join must not depend on the ids; of each group one row stays."""
    one, two = "ba lo mi ta ren " * 9, "orn wei zsch ess uk " * 9
    docs = documents(spark, [(5, one, "aa", "s"), (5, two, "aa", "s"), (7, two, "aa", "s"), (9, one, "aa", "s"), (9, one, "aa", "s"), (None, "zu", "aa", "s"), (None, two, "aa", "s")])
    found = {(r.doc_id, r.print, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    a, b, c = (simhash.fingerprint(t) for t in (one, two, "zu"))
    assert found == {(5, a, 5), (5, b, 5), (7, b, 5), (9, a, 5), (None, c, None), (None, b, 5)}
    kept = simhash.one_of_each(docs)
    assert sorted(map(str, [(r.doc_id, r.text) for r in kept.collect()])) == sorted(map(str, [(5, one), (5, two), (None, "zu")]))
    assert kept.columns == docs.columns and simhash.one_of_each(docs.limit(0)).count() == 0


def test_targets_fill_up_by_weight(spark):
    sources = spark.createDataFrame([(10, 5.0), (100, 2.0), (1000, 1.0)], "source_size long, weight double")
    found = lambda table, total: [r[0] for r in table.orderBy("source_size").select(mixing.targets(table, total)).collect()]
    assert found(sources, 500.0) == [20.0, 200.0, 280.0]
    assert found(sources, 5000.0) == [20.0, 200.0, 2000.0]
    assert found(spark.createDataFrame([(0, 1.0), (0, 1.0)], sources.schema), 0.0) == [0.0, 0.0]


def test_apportionment_follows_highest_quotients(spark):
    rng = np.random.default_rng(2)
    for case in range(16):
        wanted = rng.integers(0, (50, 3, 1e6)[case % 3], (6, 40)[case % 2]).astype(float)
        blocks = int(rng.integers(0, (40, 900)[case % 2]))
        seats = np.zeros(len(wanted), np.int64)
        for _ in range(blocks if wanted.sum() else 0):
            seats[(wanted / (2 * seats + 1)).argmax()] += 1
        shards = spark.createDataFrame(list(enumerate(wanted.tolist())), "place int, wanted double").coalesce(2)
        assert [r.quota for r in mixing.apportion(shards, blocks, ["place"]).orderBy("place").collect()] == seats.tolist()


def test_blocks_are_dealt_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 700)
    docs = documents(spark, [(i, "ba " * (1 + i % 90), "aa", "abc"[min(i % 7, 2)]) for i in range(900)])
    rows = mixing.mix(docs, ["doc_id", "source"]).select("document.*", "size", "source_size", "target", "taken").collect()
    assert len(rows) == 900 and all(0 <= r.taken <= 2 * r.size for r in rows)
    for name in "abc":
        own = [r for r in rows if r.source == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.02 * own[0].target


def test_mix_meets_targets_and_repeats(spark):
    docs = corpus(spark, 600)
    first = mixing.mix(docs, ["doc_id", "source"], block=50)
    rows = first.select("document.*", *first.columns[1:]).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 150
    assert sorted(map(str, rows)) == sorted(map(str, first.repartition(3).select("document.*", *first.columns[1:]).collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def ranks() -> list[bytes]:
    return tokenizer.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_the_rank_tables_own_encoder(spark, ranks):
    plain = tiktoken.Encoding("plain", pat_str=tokenizer.PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})
    rng = random.Random(6)
    letters = [chr(c) for c in [*range(300), 0x2028, 0x2581, 0x3000, 0x4E2D, 0x1F600, 0x661]]
    texts = [*odd_texts(), "I'll say it's 42%!", *("".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(500))]
    docs = documents(spark, [(i, t, None, None) for i, t in enumerate(texts)])
    coded = docs.select("text", tokenizer.encode(ranks, F.col("text")).alias("ids"))
    for r in coded.select("*", tokenizer.decode(ranks, F.col("ids")).alias("back")).collect():
        assert r.ids == plain.encode_ordinary(r.text or "")
        assert bytes(r.back) == (r.text or "").encode()


def test_url_parts_and_rules(spark):
    rules = {"org/": "allow", "example.org/es/": "block"}
    rows = [(1, "https://WWW.Example.ORG/es/1?q#h", "www.example.org", "/es/1", "example.org/es/"),
            (2, "http://example.org?x=/es/", "example.org", "", None), (3, "http://a.org/ES/", "a.org", "/ES/", "org/"),
            (4, "badexample.org/es/", "", "", None), (5, None, "", "", None), (6, "http://notorg/x", "notorg", "/x", None),
            (7, "x://y.org/\n/es/#a://b/", "y.org", "/\n/es/", "org/"), (8, "http://", "", "", None)]
    pages = spark.createDataFrame([(r[0], r[1], "x") for r in rows], "page_id long, url string, rule string")
    found = urls.judge(pages, rules, "allow")
    assert sorted((r.page_id, r.host, r.path, r.rule) for r in found.collect()) == [(r[0], *r[2:]) for r in rows]
    assert {r.page_id: r.verdict for r in found.collect()}[1] == "block"


def test_url_model_judges_unseen_hosts(spark):
    """Made-up labels: paths under /good/ are allowed, under /poor/ blocked."""
    kind = F.when(F.col("id") % 2 == 0, "good").otherwise("poor")
    rows = spark.range(400).select(F.concat(F.lit("h"), "id", F.lit(".com")).alias("host"), F.concat(F.lit("/"), kind, F.lit("/"), "id").alias("path"),
                                   F.when(F.col("id") % 2 == 0, "allow").otherwise("block").alias("verdict"), "id")
    model = urls.train(rows.where("id < 300"))
    unseen = rows.where("id >= 300").select(F.col("id").alias("page_id"), F.concat(F.lit("http://"), "host", "path").alias("url"))
    assert all((r.verdict == "allow") == (r.page_id % 2 == 0) for r in urls.judge(unseen, {}, model).collect())


def test_pipeline_keeps_clean_documents_and_encodes_them(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    good = corpus_pipeline.keep_good(spark, docs, sf_small)
    kept = {r.doc_id for r in good.select("doc_id").collect()}
    clean = [r.doc_id for r in labels.where("quality = 1").collect()]
    assert sum(i in kept for i in clean) >= 0.97 * len(clean)
    once = corpus_pipeline.keep_one_copy(spark, docs.union(docs), sf_small)
    assert once.count() == once.select("doc_id").distinct().count() and once.columns == docs.columns
    wordless = documents(spark, [(1, " ", "aa", "s"), (2, None, "aa", "s"), (3, "ba lo " * 50, "aa", "s")])
    assert {1, 2} <= {r.doc_id for r in corpus_pipeline.mix_sources(spark, wordless, sf_small).collect()}
    out = corpus_pipeline.run(spark, sf_small)
    assert out.columns == ["doc_id", "source", "lang", "token_ids"] and out.count() > 0


def test_smallest_sources_come_near_their_targets(spark):
    sizes = {"a": 60_000, "b": 60_000, "c": 60_000, "d": 40, "e": 80, "f": 1}
    docs = documents(spark, [(i, "ba " * n, "aa", name) for i, (name, n) in enumerate(sizes.items())])
    found = {r.source: r for r in mixing.mix(docs, ["source"]).select("document.source", "target", "taken").collect()}
    assert all(found[name].target == 2 * sizes[name] == found[name].taken for name in "def")


def test_url_model_judges_unseen_hosts_by_their_name(spark):
    """Made-up hosts that no rule covers and the labelled table doesn't hold."""
    bad = ["mega-casino", "poker-pills", "jackpot-bets", "spam-links", "adult-tube"]
    good = ["town-library", "science-museum", "cooking-school", "weather-news", "history-books"]
    names = [url.split("/")[2] for url, _ in labelled_urls()]
    assert not any(name in host for name in bad + good for host in names)
    pages = spark.createDataFrame([(f"{name}{i}", f"http://{name}.example.net{path}") for name in bad + good
                                   for i, path in enumerate(["/en/12", "/de/7.html"])], "page_id string, url string")
    found = urls.judge(pages, URL_RULES, url_model(spark)).collect()
    assert all(r.rule is None for r in found)
    assert {r.page_id: r.verdict for r in found} == {f"{name}{i}": "block" if name in bad else "allow" for name in bad + good for i in (0, 1)}


def test_url_model_lets_unknown_syllables_through(spark):
    """Hosts made of random syllables, with paths of all kinds."""
    rng = random.Random(5)
    name = lambda: "".join(rng.choice("bcdfghklmnprstvwz") + rng.choice("aeiou") + rng.choice(["", "n", "r", "st", "ck"]) for _ in range(rng.randint(2, 4)))
    pages = spark.createDataFrame([(i, f"https://{name()}.{rng.choice(['com', 'net', 'example.net'])}/{name()}/{i}") for i in range(400)], "page_id long, url string")
    found = urls.judge(pages, URL_RULES, url_model(spark))
    assert found.where("verdict = 'block'").count() <= 0.03 * 400
