"""Mixing document sources to target weights.

Each source's documents are dealt to shards and laid end to end in a seeded
order; equal blocks of words are the unit of the mix. Sainte-Lague
apportionment gives each next block to the shard, of whichever source, with
the highest quotient of its target and twice its blocks so far plus one. This
turns targets into whole numbers of blocks. A shard's quota takes all its
blocks as often as it can and then a seeded, evenly spread choice of them once
more.

Sources and shards stay in tables. Levels and quotients that all of them share
are found by a few sums over these tables.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeworks.llm.text import WORD
from lakeworks.operators.relational import sequential_id
from lakeworks.session import shared_dir

WEIGHTS = (5.0, 2.0, 1.0)
#: Slots that a source's documents are dealt to by hash, and the words of a shard made of them.
SLOTS = 1 << 16
SHARD_WORDS = 250_000
#: Blocks that a shard and the smallest target have at least, as far as they have so many words.
LEAST_BLOCKS = 256


def word_count(text: Column) -> Column:
    """Number of words; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sources: DataFrame, total: float, most: float = 2.0) -> Column:
    """Shares of ``total`` by ``weight``, none above ``most`` times its ``source_size``.

    What a source can't take is shared again by weight among the others until
    none is above. If all are full, the rest of the total is left untaken.
    """
    cap, weight = most * F.col("source_size"), F.col("weight")
    level = 0.0
    while True:
        full = cap < F.lit(level) * weight
        taken, free = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, weight))).first()
        if not free:
            return cap
        higher = (total - (taken or 0.0)) / free
        if higher <= level:
            return F.least(cap, F.lit(level) * weight)
        level = higher


def apportion(shards: DataFrame, blocks: int, order: Sequence[str], points: int = 30) -> DataFrame:
    """The shards with their ``quota``: Sainte-Lague seats for what they have ``wanted``.

    ``blocks`` whole blocks go to the highest quotients wanted / (2 seats + 1);
    equal quotients go to the earlier shard in ``order``. A shard's seats
    follow from the lowest quotient that still wins one. Each pass over the
    shards tries many values for it at once.
    """
    wanted = F.col("wanted")

    def seats(least: float) -> Column:
        return F.floor((wanted / F.lit(least) + 1) / 2)

    total, highest = shards.agg(F.sum("wanted"), F.max("wanted")).first()
    if blocks <= 0 or not total:
        return shards.withColumn("quota", F.lit(0).cast("long"))
    # All seats are won at ``low``; at ``high`` none is yet, and later no more than there are.
    low, high, won = total / (2 * blocks + shards.count()) * (1 - 1e-9), highest * (1 + 1e-9), 0
    while won < blocks and high / low > 1 + 1e-13:
        tried = np.geomspace(low, high, points + 2)[1:-1].tolist()
        for least, n in zip(tried, shards.agg(*[F.sum(seats(x)) for x in tried]).first()):
            if n > blocks:
                low = max(low, least)
            else:
                high, won = least, n
                break
    dealt = shards.withColumn("quota", seats(high))
    if won == blocks:
        return dealt
    # The last blocks go one each to shards whose next quotients are equal.
    following = dealt.withColumn("falling", -wanted / (2 * F.col("quota") + 1)).where(F.col("falling") <= -low * (1 - 1e-12))
    lucky = sequential_id(following.select("falling", *order), ["falling", *order], "turn").where(F.col("turn") < blocks - won)
    more = dealt.join(lucky.select(*order, F.lit(1).alias("extra")), list(order), "left")
    return more.withColumn("quota", F.col("quota") + F.coalesce("extra", F.lit(0))).drop("extra")


def mix(documents: DataFrame, keep: Sequence[str] = ("doc_id",), weights: tuple[float, ...] = WEIGHTS,
        total_share: float = 1.5, most: float = 2.0, block: int = 500, seed: int = 1) -> DataFrame:
    """``document``, a struct of the columns in ``keep``, with its ``size``, ``source_size``, ``target`` and ``taken``.

    Sources in ascending order, null last, are weighted by repeating
    ``weights``. ``taken`` counts the words the mix takes from a document,
    repeats included, and is at most ``most`` (a whole number) times its size;
    null and empty texts have size 0, and nothing is taken from them. Blocks
    have ``block`` words, or fewer if the smallest target asks for it. Sizes
    and order depend on the rows alone, so reruns agree.
    """
    shared_dir(documents.sparkSession)
    dealt = F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64("text"))
    rows = (documents.select(F.struct(*keep).alias("document"), "doc_id", "source", word_count(F.col("text")).alias("size"), dealt.alias("dealt"))
            .withColumn("slot", F.pmod(F.xxhash64("dealt"), F.lit(SLOTS)).cast("int")))
    slots = rows.groupBy("source", "slot").agg(F.sum("size").alias("words")).checkpoint()
    sizes = slots.groupBy("source", F.col("source").isNull().alias("nameless")).agg(F.sum("words").alias("source_size"))
    sources = sequential_id(sizes, ["nameless", "source"], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = sources.select("place", F.col("source").alias("name"), "source_size", weight.alias("weight"),
                             (F.floor(F.col("source_size") / SHARD_WORDS) + 1).alias("parts")).checkpoint()
    total = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = sources.withColumn("target", targets(sources, total, most).cast("double"))
    goal, smallest = sources.agg(F.sum("target"), F.min(F.when(F.col("target") > 0, F.col("target")))).first()
    length = int(max(1, min(block, min(smallest or 0, SHARD_WORDS) // LEAST_BLOCKS)))

    def placed(table: DataFrame) -> DataFrame:
        """Rows with what is known of their source, and their shard: neighbouring slots of about equal size together."""
        shard = F.floor(F.col("slot") * F.least("parts", F.lit(SLOTS)) / SLOTS)
        return table.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn("shard", shard)

    shards = placed(slots).groupBy("place", "shard", "target", "source_size").agg(F.sum("words").alias("held"))
    shards = shards.select("place", "shard", F.greatest(F.lit(1), F.ceil(F.col("held") / length)).alias("blocks"),
                           F.coalesce(F.try_divide(F.col("target") * F.col("held"), "source_size"), F.lit(0.0)).alias("wanted")).checkpoint()
    quotas = apportion(shards, round((goal or 0) / length), ["place", "shard"])
    quotas = quotas.select("place", "shard", "blocks", F.least("quota", int(most) * F.col("blocks")).alias("quota"))
    order = Window.partitionBy("place", "shard").orderBy("dealt", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = placed(rows).join(quotas, ["place", "shard"]).withColumn("end", F.sum("size").over(order))
    extra = F.expr("quota % blocks")

    def before(words: Column) -> Column:
        """Words taken from the first ``words`` words of a shard."""
        whole = F.floor(words / length)
        start = F.pmod(F.xxhash64(F.lit(seed), F.col("place"), F.col("shard")), F.col("blocks"))
        chosen = F.floor((whole * extra + start) / F.col("blocks"))
        here = F.floor(((whole + 1) * extra + start) / F.col("blocks")) - chosen
        chosen = chosen - F.floor(start / F.col("blocks"))
        return F.floor(F.col("quota") / F.col("blocks")) * words + chosen * length + here * (words - whole * length)

    taken = (before(F.col("end")) - before(F.col("end") - F.col("size"))).cast("long")
    return ends.select("document", "size", "source_size", "target", taken.alias("taken"))
