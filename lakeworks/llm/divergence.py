"""How far the word use of each source strays from the other sources of its language.

Every pair of sources is compared over the whole vocabulary of the language.
The work is a cube: one axis of source blocks, the same axis again, and one of
term blocks. A task owns one cell and gets the slices of counts that belong to
it; each slice goes to the few cells of its row and column. The cell's partial
divergences are added up along the term axis. No task holds a whole vocabulary
or all sources, and a source with most of the text is no larger in a cell than
any other, as only counts get there.

All figures are whole numbers: shares of a billion, and their squared
differences over the share that is compared with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.llm.graph import stored

#: Bytes that belong to terms, which are runs of letters: everything but ASCII signs, digits and control characters.
LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Sources and terms in one block of the cube, on average.
SOURCE_BLOCK = 24
TERM_BLOCK = 8192
#: Bytes of text that are counted together, and rows that are handed on at a time.
TOGETHER = 1 << 24
HANDED_ON = 50_000
COLUMNS = ["lang", "source", "term", "n", "documents"]

DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
words AS (SELECT document, lang, source, unnest(terms) AS term FROM texts),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY lang, term HAVING count(DISTINCT document) >= 3),
groups AS (SELECT DISTINCT lang, source FROM texts),
used AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
dense AS (SELECT g.lang, g.source, k.term, coalesce(u.n, 0) AS n FROM groups g JOIN kept k USING (lang) LEFT JOIN used u USING (lang, source, term)),
shares AS (SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // (sum(n) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source)) AS p FROM dense),
overall AS (SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 1) // (sum(n) OVER (PARTITION BY lang) + count(*) OVER (PARTITION BY lang)) AS q FROM kept),
pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL),
terms AS (
    SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // q AS value
    FROM shares JOIN overall USING (lang, term) WHERE n > 0 AND p > q),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank
    FROM (SELECT * FROM pairs UNION ALL SELECT * FROM terms))
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 200
"""


def count_terms(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, term, number of uses and number of texts that hold it, for all texts at once."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    letter = LETTER[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = letter[begins]  # a term never runs on into the next text
    at = np.flatnonzero(first)
    # Only letters are left in the buffer, so each term ends where the next one begins.
    edges = np.append(np.cumsum(letter, dtype=np.int32)[at] - 1, np.count_nonzero(letter)).astype(np.int32)
    found = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(edges), pa.py_buffer(LOWER[data[letter]])]).dictionary_encode()
    kinds = max(1, len(found.dictionary))
    held, uses = np.unique((np.searchsorted(offsets, at, "right") - 1) * kinds + found.indices.to_numpy(), return_counts=True)
    own = groups[held // kinds] * kinds + held % kinds
    order = np.argsort(own, kind="stable")
    starts = np.flatnonzero(np.diff(own[order], prepend=-1))
    own = own[order[starts]]
    holders = np.diff(starts, append=len(order))
    return own // kinds, found.dictionary.take(pa.array(own % kinds)), np.add.reduceat(uses[order], starts) if len(starts) else holders, holders


def term_counts(documents: DataFrame) -> DataFrame:
    """Uses of each term and documents that hold it, by language and source, with one row without a term for each source.

    Null texts, languages and sources count as empty.
    """

    def counted(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        own = pd.MultiIndex.from_arrays([rows["lang"].to_pandas(), rows["source"].to_pandas()])
        groups, names = own.factorize()
        langs, sources = (pa.array(names.get_level_values(i), pa.string()) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([langs, sources, pa.nulls(len(names), pa.string()), *[pa.array([0] * len(names), pa.int64())] * 2], COLUMNS)
        group, terms, uses, holders = count_terms(rows["text"].chunk(0), groups)
        for at in range(0, len(group), HANDED_ON):
            part = slice(at, at + HANDED_ON)
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(group[part])), sources.take(pa.array(group[part])), terms[part],
                                              pa.array(uses[part], pa.int64()), pa.array(holders[part], pa.int64())], COLUMNS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.nbytes
            if size >= TOGETHER:
                yield from counted(held)
                held, size = [], 0
        if held:
            yield from counted(held)

    texts = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    return (texts.mapInArrow(count, "lang string, source string, term string, n long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term with ``n`` uses, in billionths and at least 1; null if there are no terms."""
    whole = lambda c, digits: c.cast(f"decimal({digits},0)")
    billionths = F.call_function("div", whole(n + 1, 20) * whole(F.lit(1_000_000_000), 10), F.nullif(whole(total + terms, 20), F.lit(0)))
    return billionths + 1


def strayed(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def compare(cell: pd.DataFrame) -> pd.DataFrame:
    """Partial divergences of all pairs of sources that meet in one cell.

    Rows without a term stand for the sources: ``p`` is the share of a term
    they never use, ``kept`` the number of terms in the block.
    """
    heads = cell[cell["term"].isna()].sort_values("source")
    names, rare, blocks = heads["source"].to_numpy(), heads["p"].fillna(1).to_numpy(np.int64), heads["block"].to_numpy()
    rows = cell[cell["term"].notna()]
    column, terms = pd.factorize(rows["term"])
    shares = np.repeat(rare[:, None], len(terms), axis=1)
    shares[np.searchsorted(names.astype(object), rows["source"].to_numpy(object)), column] = rows["p"].to_numpy(np.int64)
    unused = int(heads["kept"].iloc[0]) - len(terms)
    out = []
    for i, name in enumerate(names):
        others = np.flatnonzero((blocks != blocks[i]) if cell["one"].iloc[0] != cell["two"].iloc[0] else names != name)
        gap, unused_gap = shares[i] - shares[others], rare[i] - rare[others]
        value = (gap * gap // shares[others]).sum(axis=1) + unused * (unused_gap * unused_gap // rare[others])
        out.append(pd.DataFrame({"lang": cell["lang"].iloc[0], "source": name, "item": names[others], "value": value}))
    return pd.concat(out)


def audit(documents: DataFrame, least_documents: int = 3, most_terms: int = 200) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: what sets each source apart.

    Part ``pair`` ranks all other sources of the language by divergence, the
    farthest first. Part ``term`` ranks the terms that a source uses more than
    its language does, the first ``most_terms`` of them. Terms count if at
    least ``least_documents`` documents of the language hold them; a language
    without such terms has pairs of value 0. Ties go to the smaller item.
    Each row of ``documents`` is a document, repeated ones too.
    """
    counts = stored(term_counts(documents))
    kept = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    kept = stored(kept.where(F.col("documents") >= least_documents).drop("documents"))
    used = stored(counts.drop("documents").join(kept, ["lang", "term"]))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = stored(counts.where("term IS NULL").select("lang", "source").join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                    .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]))
    sources, terms = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.max("terms").alias("terms")).agg(F.max("n"), F.max("terms")).first()
    source_blocks, term_blocks = (sources or 0) // SOURCE_BLOCK + 1, (terms or 0) // TERM_BLOCK + 1

    deal = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    groups = groups.withColumn("block", deal("source", source_blocks))
    measured = used.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    slices = measured.select("lang", "source", "block", "term", "p", deal("term", term_blocks).alias("terms_block"))
    sizes = kept.groupBy("lang", deal("term", term_blocks).alias("terms_block")).agg(F.count(F.lit(1)).alias("kept"))
    heads = (groups.withColumn("terms_block", F.explode(F.sequence(F.lit(0), F.lit(term_blocks - 1)))).join(sizes, ["lang", "terms_block"], "left")
             .select("lang", "source", "block", "terms_block", F.coalesce("kept", F.lit(0)).alias("kept"), share(F.lit(0), F.col("total"), F.col("terms")).alias("p")))
    meeting = F.explode(F.sequence(F.lit(0), F.lit(source_blocks - 1)))
    cells = (slices.unionByName(heads, allowMissingColumns=True).withColumn("other", meeting)
             .withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other")).drop("other"))
    partial = cells.groupBy("lang", "one", "two", "terms_block").applyInPandas(compare, "lang string, source string, item string, value long")
    pairs = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    above = measured.withColumn("q", share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).where("p > q")
    telling = above.select("lang", "source", F.col("term").alias("item"), strayed(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pairs, "pair").union(ranked(telling, "term").where(F.col("rank") <= most_terms))
