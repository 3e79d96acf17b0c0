"""Price-bar analytics: ranges, returns, trends, levels, volume outliers and sampling.

Moving windows run over blocks of a symbol's bars, each with the few bars
before it copied in. One symbol is thus worked on by many tasks, whether it has
a bar a day or a bar a second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from lakeworks.operators.cleaning import row_hash

BAR_COLUMNS = ["symbol", "Date", "Open", "High", "Low", "Close", "Volume"]
#: Bars of one symbol that one task works on.
BLOCK_BARS = 100_000
#: Groups that rows are dealt to by hash before some of them are drawn.
SLOTS = 1 << 16


def in_blocks(bars: DataFrame, carry: int, block: int = BLOCK_BARS, span: str = "month") -> DataFrame:
    """The bars with their ``place`` in their symbol, its number of bars ``in_all``, and their ``block``.

    The last ``carry`` bars before a block are copied into it, marked
    ``carried``: drop them once the windows are computed. Places count from 0
    in the order of ``Date``; they come from the number of bars in each
    ``span`` of time, so no task ever sorts all bars of a symbol.
    """
    block = max(block, carry, 1)
    cell = F.date_trunc(span, "Date").alias("span")
    by_span = Window.partitionBy("symbol").orderBy("span")
    spans = bars.groupBy("symbol", cell).agg(F.count(F.lit(1)).alias("n")).select(
        F.col("symbol").alias("_symbol"), F.col("span").alias("_span"),
        F.coalesce(F.sum("n").over(by_span.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("symbol")).alias("in_all"))
    local = F.row_number().over(Window.partitionBy("symbol", "span").orderBy("Date"))
    placed = bars.select("*", cell).withColumn("local", local).join(
        spans, F.col("symbol").eqNullSafe(F.col("_symbol")) & F.col("span").eqNullSafe(F.col("_span")))
    placed = placed.select(*bars.columns, (F.col("before") + F.col("local") - 1).alias("place"), "in_all")
    own = F.floor(F.col("place") / block)
    last = (F.col("place") % block >= block - carry) & (F.floor((F.col("in_all") - 1) / block) > own)
    copies = F.when(last, F.array(own, own + 1)).otherwise(F.array(own))
    return placed.select("*", F.posexplode(copies).alias("copy", "block")).withColumn("carried", F.col("copy") == 1).drop("copy")


def _before() -> Window:
    return Window.partitionBy("symbol", "block").orderBy("place")


def daily_range_volume(bars: DataFrame) -> DataFrame:
    return bars.select("symbol", "Date", F.col("High").alias("high"), F.col("Low").alias("low"),
                       (F.col("High") - F.col("Low")).alias("day_range"), F.col("Volume").alias("volume"))


def daily_return() -> Column:
    """Close over the previous bar's close, minus one, for bars in blocks; null for the first bar or a null or zero previous close."""
    prev = F.lag("Close").over(_before())
    return F.when(prev.isNotNull() & (prev != 0), F.col("Close") / prev - 1)


def price_trend(bars: DataFrame, n: int = 20, block: int = BLOCK_BARS) -> DataFrame:
    """Daily return, n-bar moving mean of the close, direction against it, and the latest bar flag."""
    avg = F.avg("Close").over(_before().rowsBetween(-(n - 1), 0))
    out = in_blocks(bars, max(n - 1, 1), block).select(
        "symbol", "Date", F.col("Close").alias("close"), daily_return().alias("daily_return"),
        avg.alias("moving_avg"), (F.col("place") == F.col("in_all") - 1).alias("is_latest"), "carried",
    ).where(~F.col("carried"))
    direction = (
        F.when(F.col("close").isNull() | F.col("moving_avg").isNull(), F.lit(None).cast("string"))
        .when(F.col("close") > F.col("moving_avg"), "up")
        .when(F.col("close") < F.col("moving_avg"), "down")
        .otherwise("flat")
    )
    return out.select("symbol", "Date", "close", "daily_return", "moving_avg", direction.alias("direction"),
                      "is_latest")


def support_resistance(bars: DataFrame, n: int = 20, block: int = BLOCK_BARS) -> DataFrame:
    """Lowest low and highest high of the up to ``n`` previous bars, excluding the current one."""
    prev = _before().rowsBetween(-n, -1)
    out = in_blocks(bars, n, block).select("symbol", "Date", F.min("Low").over(prev).alias("support"),
                                           F.max("High").over(prev).alias("resistance"), "carried")
    return out.where(~F.col("carried")).drop("carried")


def unusual_volume(bars: DataFrame, n: int = 20, z: float = 3.0, block: int = BLOCK_BARS) -> DataFrame:
    """Volume z-score against the up to ``n`` previous bars (sample deviation); flagged at ``|z| >= z``."""
    prev = _before().rowsBetween(-n, -1)
    vol = F.col("Volume").cast("double")
    mean, sd, cnt = F.avg(vol).over(prev), F.stddev_samp(vol).over(prev), F.count(vol).over(prev)
    score = F.when((cnt >= 2) & (sd != 0) & vol.isNotNull(), (vol - mean) / sd)
    out = in_blocks(bars, n, block).select("symbol", "Date", F.col("Volume").alias("volume"), score.alias("z_score"), "carried")
    return out.where(~F.col("carried")).drop("carried").withColumn("is_unusual", F.coalesce(F.abs("z_score") >= z, F.lit(False)))


def volume_return_correlation(bars: DataFrame, block: int = BLOCK_BARS) -> DataFrame:
    """Pearson correlation of volume and daily return per symbol; null below two pairs or with no spread.

    One aggregate over the bars: rows without both values are masked to
    null inside the aggregates, so every symbol appears (with 0 pairs when it
    has none) without a second pass or a join.
    """
    with_ret = in_blocks(bars, 1, block).select("symbol", F.col("Volume").cast("double").alias("v"), daily_return().alias("r"), "carried")
    with_ret = with_ret.where(~F.col("carried"))
    ok = F.col("v").isNotNull() & F.col("r").isNotNull()
    v, ret = F.when(ok, F.col("v")), F.when(ok, F.col("r"))
    agg = with_ret.groupBy("symbol").agg(
        F.count_if(ok).alias("pairs"), F.covar_samp(v, ret).alias("cov"),
        F.stddev_samp(v).alias("sv"), F.stddev_samp(ret).alias("sr"))
    corr = F.when((F.col("pairs") >= 2) & (F.col("sv") != 0) & (F.col("sr") != 0),
                  F.try_divide(F.col("cov"), F.col("sv") * F.col("sr")))
    return agg.select("symbol", F.col("pairs").cast("long").alias("pairs"), corr.alias("correlation"))


def resample_rows(df: DataFrame, n: int, seed: int, draw: str = "draw") -> DataFrame:
    """``n`` rows drawn uniformly and independently with replacement, numbered 0..n-1.

    Rows are dealt to slots by hash and counted. Every draw picks one of all
    rows by number, which the counts turn into a slot and a place in it; only
    rows of the slots picked are then put in order. Identical rows are counted,
    not listed. The same seed and rows always give the same draws, however the
    rows are partitioned.
    """
    slot = F.pmod(row_hash(df.columns)[0], F.lit(SLOTS)).cast("int").alias("_slot")
    held = np.zeros(SLOTS, np.int64)
    for r in df.groupBy(slot).count().collect():  # at most one row per slot
        held[r[0]] = r[1]
    ends = held.cumsum()
    if not ends[-1]:
        return df.limit(0).select(F.lit(0).cast("int").alias(draw), *df.columns)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            slots = np.searchsorted(ends, b["_row"], side="right")
            yield pd.DataFrame({draw: b[draw], "_drawn": slots, "_place": b["_row"] - (ends - held)[slots]})

    rows = df.sparkSession.range(n).select(F.col("id").cast("int").alias(draw),
                                           F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(int(ends[-1]))).alias("_row"))
    draws = rows.mapInPandas(place, f"`{draw}` int, _drawn int, _place long")
    picked = df.select("*", slot).join(F.broadcast(draws.select(F.col("_drawn").alias("_slot")).distinct()), "_slot", "left_semi")
    kinds = picked.groupBy("_slot", *df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    upto = F.sum("_copies").over(Window.partitionBy("_slot").orderBy(*df.columns))
    kinds = kinds.withColumn("_end", upto)
    here = (F.col("_drawn") == F.col("_slot")) & (F.col("_place") < F.col("_end")) & (F.col("_place") >= F.col("_end") - F.col("_copies"))
    return draws.join(kinds, here).select(draw, *df.columns)
