"""Near-duplicate detection by MinHash signatures, banding and full verification.

Each text's set of word shingles is reduced to the minima of many universal
hash functions. Bands of a few minima are the index: texts that agree in a
band are candidates. Signatures rule out most of them, and the full sets
decide about the rest.

Exact copies share one entry. A large family of near copies fills whole index
entries, and listing its pairs would grow with the square of its size. So each
entry first compares all members with its smallest one. Links join texts to
components; only where an entry still holds several components are members of
the smaller ones compared with all others, in blocks of bounded size, and only
links between components are written.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.graph import components, stored
from lakeworks.llm.text import BLOCK, span_hashes, utf8, word_spans
from lakeworks.session import run_dir

#: With 32 bands of 4 minima, texts of similarity 0.8 miss each other with a chance of 5 in 100 million.
BANDS, ROWS = 32, 4
_DRAWS = np.random.default_rng(11).integers(0, 1 << 63, (2, BANDS * ROWS), np.uint64)
FACTORS, SHIFTS = _DRAWS[0] << np.uint64(1) | np.uint64(1), _DRAWS[1]
#: Share of equal minima below which two texts are ruled out, over six standard errors under a similarity of 0.8.
LEAST_AGREEMENT = 0.55
#: Members that one task compares with each other.
ASKING, ASKED = 512, 2048


def shingles(text: str | None, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, in ascending order; fewer words make one, none make none."""
    data = utf8(text)
    words = span_hashes(data, *word_spans(data))
    own = min(size, len(words))
    if not own:
        return words
    joined = np.full(len(words) - own + 1, own, np.uint64)
    for at in range(own):
        joined = (joined ^ words[at : at + len(joined)]) * np.uint64(0x9E3779B97F4A7C15)
        joined ^= joined >> np.uint64(32)
    return np.unique(joined)


def minima(found: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a text's shingles."""
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for at in range(0, len(found), BLOCK // 512):
        hashed = found[at : at + BLOCK // 512, None] * FACTORS + SHIFTS
        np.minimum(least, (hashed >> np.uint64(32)).min(axis=0).astype(np.uint32), out=least)
    return least


def sketches(text: Column, size: int) -> Column:
    """Number of shingles, a digest of the set, the key of each band, and the signature: one byte of each minimum."""
    salts = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)

    def each(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            found = shingles(text, size)
            if not len(found):
                out.append((0, None, None, None))
                continue
            least = minima(found)
            keys = salts.copy()
            for part in least.reshape(BANDS, ROWS).T:
                keys = (keys ^ part) * np.uint64(0x9E3779B97F4A7C15)
                keys ^= keys >> np.uint64(29)
            order = found * np.uint64(0xC2B2AE3D27D4EB4F)
            digest = f"{len(found):x}-{int(found.sum(dtype=np.uint64)):x}-{int((order ^ order >> np.uint64(31)).sum(dtype=np.uint64)):x}"
            out.append((len(found), digest, keys.view(np.int64), (least & np.uint32(255)).astype(np.uint8).tobytes()))
        return pd.DataFrame(out, columns=["n", "digest", "bands", "signature"])

    return F.pandas_udf(each, "n long, digest string, bands array<long>, signature binary")(text)


def shingle_sets(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``node``, ``found`` (hashes of its shingles) of the documents in ``wanted``; an id with several texts has several rows.

    The ids are written first: Spark then knows how many they are, and moves
    texts only if the ids are too many to send to every task.
    """
    spark = documents.sparkSession
    path = f"{run_dir(spark, 'candidates')}/ids"
    wanted.write.parquet(path)
    each = F.pandas_udf(lambda texts: texts.map(lambda t: shingles(t, size).view(np.int64)), "array<long>")
    own = documents.select(F.col("doc_id").alias("node"), "text").join(spark.read.parquet(path), "node", "leftsemi")
    return own.select("node", each("text").alias("found")).where(F.size("found") > 0).dropDuplicates()


def overlap(one: Column, other: Column) -> Column:
    """The size of the intersection of two sets, for each row."""

    def each(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(ones, others)], dtype="int64")

    return F.pandas_udf(each, "long")(one, other)


def agreement(one: Column, other: Column) -> Column:
    """The share of minima that two signatures have in common, an estimate of the similarity."""

    def each(ones: pd.Series, others: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), -1) for s in (ones, others))
        return pd.Series((a == b).mean(axis=1))

    return F.pandas_udf(each, "double")(one, other)


def alike(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``node``, ``first``) whose sets are similar enough: signatures are compared first, then full sets."""
    ends = lambda rows, name: rows.select(*(F.col(c).alias(name if c == "node" else f"{name}_{c}") for c in rows.columns))
    close = pairs.join(ends(signatures, "node"), "node").join(ends(signatures, "first"), "first")
    close = close.where(agreement(F.col("node_signature"), F.col("first_signature")) >= LEAST_AGREEMENT)
    both = close.select("node", "first").distinct().join(ends(sets, "node"), "node").join(ends(sets, "first"), "first")
    shared, sizes = overlap(F.col("node_found"), F.col("first_found")), F.size("node_found") + F.size("first_found")
    return both.where(shared * (100 + percent) >= sizes * percent).select("node", "first").distinct()


def between(percent: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Compares members of a crowded index entry that belong to different components, and writes what links them."""

    def search(asking: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asking) and len(asked):
            signs = np.frombuffer(b"".join(asked["signature"]), np.uint8).reshape(len(asked), -1)
            sizes = asked["found"].map(len).to_numpy()
            every, flat = np.unique(np.concatenate(asked["found"].to_list()), return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            labels, nodes = asked["label"].to_numpy(), asked["node"].to_numpy()
            for node, label, signature, found in zip(asking["node"], asking["label"], asking["signature"], asking["found"]):
                other = labels != label
                other[other] = (signs[other] == np.frombuffer(signature, np.uint8)).mean(axis=1) >= LEAST_AGREEMENT
                if not other.any():
                    continue
                place = np.minimum(np.searchsorted(every, found), len(every) - 1)
                mark = np.zeros(len(every), np.int64)
                mark[place[every[place] == found]] = 1
                shared = np.add.reduceat(mark[flat], starts)
                linked = other & (shared * (100 + percent) >= (sizes + len(found)) * percent)
                first = np.unique(labels[linked], return_index=True)[1]
                out += [(node, n) for n in nodes[linked][first]]
        return pd.DataFrame(out, columns=["node", "first"])

    return search


def near_duplicates(documents: DataFrame, size: int = 2, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Texts are linked if their sets of shingles (distinct runs of ``size``
    words) share at least ``percent`` of their union. ``component_id`` is the
    smallest ``doc_id`` that links can reach; a text without words is linked
    with nothing. Rows with one id are one document: they share a component,
    whatever their texts. A row without an id gets the component of equal
    texts that have one, else null, and is kept only in that last case.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    rows = stored(documents.select("doc_id", sketches(F.col("text"), size).alias("sketch")).select("doc_id", "sketch.*"))
    copies = (rows.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest")
              .agg(F.min("doc_id").alias("node"), F.min_by(F.struct("bands", "signature"), "doc_id").alias("first")))
    copies = stored(copies.select("digest", "node", "first.*"))
    rows_of = stored(rows.select("doc_id", "n", "digest").join(copies.select("digest", "node"), "digest", "left")
                     .select("doc_id", "n", F.coalesce("node", "doc_id").alias("node")))
    signatures = copies.select("node", "signature")

    held = copies.select("node", F.explode("bands").alias("band"))
    entries = held.groupBy("band").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("members"),
                                       F.bit_xor(F.xxhash64("node")).alias("mark")).where("members > 1")
    # Entries with the same members need one look.
    entries = entries.groupBy("first", "members", "mark").agg(F.min("band").alias("band")).drop("mark")
    members = stored(held.join(entries, "band").where("node <> first"))
    candidates = members.select("node").union(members.select("first")).distinct()
    sets = stored(shingle_sets(documents, candidates, size))
    found = stored(alike(members.select("node", "first").distinct(), signatures, sets, percent))

    labels = components(found)
    labelled = members.where("members > 2").join(labels, "node", "left").select("band", "node", F.coalesce("component", "node").alias("label"))
    parts = labelled.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("band").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.sum("n").alias("all"), F.max("n").alias("most")).where("most < all")
    open_members = stored(labelled.join(largest, "band"))
    full = open_members.join(sets, "node").join(signatures, "node")
    deal = lambda name, n, most: F.pmod(F.xxhash64(F.lit(name), "node"), F.floor(n / most) + 1).cast("int")
    every = lambda n, most: F.explode(F.sequence(F.lit(0), F.floor(n / most).cast("int")))
    few = F.col("all") - F.col("most")
    asking = full.where("label <> largest").select("band", "node", "label", "signature", "found", deal("asking", few, ASKING).alias("i"), every(F.col("all"), ASKED).alias("j"))
    asked = full.select("band", "node", "label", "signature", "found", every(few, ASKING).alias("i"), deal("asked", F.col("all"), ASKED).alias("j"))
    cell = ["band", "i", "j"]
    crossing = asking.groupBy(*cell).cogroup(asked.toDF(*asked.columns).groupBy(*cell)).applyInPandas(between(percent), f"node {key}, first {key}")

    # An id with several texts joins their components.
    several = rows_of.groupBy("doc_id").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last").drop("last")
    same_id = rows_of.join(several, "doc_id").select("node", "first")
    joined = components(found.union(crossing).union(same_id))
    named = rows_of.join(joined, "node", "left").withColumn("component_id", F.coalesce("component", "node"))
    return named.select("doc_id", F.col("n").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
