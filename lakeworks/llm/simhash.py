"""Near-duplicate detection by SimHash fingerprints and multi-index hashing.

Two fingerprints of 64 bits that differ in at most two bits agree up to one
bit in their upper half, or agree exactly in their lower half. So each half is
indexed by value; each fingerprint looks up the small Hamming ball around its
upper half and its lower half as it is, and every match is held against the
whole distance.

A large family of near copies shares its halves, and listing all pairs within
it would grow with the square of its size. Where an index entry is crowded,
the fingerprints that look it up are linked through meeting points instead:
two fingerprints differ in at most two bits exactly if some value lies within
one bit of both. That finds the same links, one row per fingerprint and point.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lakeworks.llm.graph import components, stored
from lakeworks.llm.text import BLOCK, utf8

CROWD = 50


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number.

    Shingles are runs of ``shingle`` words joined by one space, repeats
    included; a shorter text is one shingle, and a text without words has
    fingerprint 0. A bit is set if it is set in over half of the hashes.
    """
    words = utf8(text).tobytes().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    spans = zip(starts.tolist(), ends[last:].tolist())
    count = len(words) - last
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK // 64):
        bits = np.unpackbits(hashes[at : at + BLOCK // 64].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """``fingerprint`` of each text; null counts as empty."""

    def each(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle)).astype("int64")

    return F.pandas_udf(each, LongType())(text)


def _flips(value: Column, bits: int) -> Column:
    """The value and all values one bit away from it."""
    return F.concat(F.array(value), F.transform(F.sequence(F.lit(0), F.lit(bits - 1)),
                                                lambda i: value.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i))))


def links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links that connect all fingerprints at most two bits apart.

    ``prints`` has distinct values ``print`` with an id ``node``; the result
    has two columns of ids. Fingerprints linked directly or through a shared
    neighbour at that distance end up connected, and no others.
    """
    upper = F.shiftrightunsigned("print", 32)
    lower = F.col("print").bitwiseAND(F.lit(0xFFFFFFFF))
    half = lambda name, values: F.transform(values, lambda v: F.struct(F.lit(name).alias("half"), v.alias("value")))
    index = prints.select(F.explode(F.concat(half("u", F.array(upper)), half("l", F.array(lower)))).alias("key"),
                          F.col("print").alias("other"), F.col("node").alias("neighbour"))
    crowded = index.groupBy("key").count().where(F.col("count") > crowd).select("key", F.lit(True).alias("crowded"))
    index = index.join(crowded, "key", "left")
    index = index.where("crowded IS NULL").unionByName(crowded, allowMissingColumns=True)
    lookups = prints.select(F.explode(F.concat(half("u", _flips(upper, 32)), half("l", F.array(lower)))).alias("key"), "print", "node")
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= 2
    found = stored(lookups.join(index, "key").where(F.col("crowded") | ((F.col("print") < F.col("other")) & near))
                   .select("print", "node", "neighbour"))
    points = (found.where("neighbour IS NULL").select("print", "node").distinct()
              .select("node", F.explode(_flips(F.col("print"), 64)).alias("point")))
    first = points.groupBy("point").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("near")).where("near > 1")
    met = points.join(first, "point").where(F.col("node") != F.col("first")).select("node", "first")
    return found.where("neighbour IS NOT NULL").select("node", "neighbour").union(met)


def near_duplicates(documents: DataFrame, shingle: int = 3, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns in ``keep``, ``print``, ``component_id`` and ``group`` of every row.

    Fingerprints at most two bits apart are linked; ``group`` is the smallest
    fingerprint that links can reach, and ``component_id`` the smallest
    ``doc_id`` among the rows of the group, or null if none has one. An id
    that stands for several texts can thus be in several groups, and joins none
    of them.
    """
    rows = stored(documents.select("doc_id", *keep, fingerprints(F.col("text"), shingle).alias("print")))
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("least")))
    joined = components(links(prints.select("print", F.col("print").alias("node"))))
    grouped = stored(prints.join(joined, F.col("print") == F.col("node"), "left").select("print", "least", F.coalesce("component", "print").alias("group")))
    named = grouped.join(grouped.groupBy("group").agg(F.min("least").alias("component_id")), "group")
    return rows.join(named, "print", "left").select("doc_id", *keep, "print", "component_id", "group")


def one_of_each(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """The documents without near copies: of each group one row stays, that with the smallest id, null last.

    Different texts under one id are different documents.
    """
    marked = documents.withColumn("_digest", F.xxhash64("text"))
    found = near_duplicates(marked, shingle, ["_digest"])
    first = found.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_digest")).alias("first"))
    first = first.select(F.col("first.doc_id").alias("_id"), F.col("first._digest").alias("_first"))
    chosen = marked.join(first, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_first")), "leftsemi")
    return chosen.dropDuplicates(["doc_id", "_digest"]).drop("_digest")
