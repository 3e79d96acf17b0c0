"""Operators that work in blocks or in two steps, against the plain forms they stand for."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeworks.operators import bars, cleaning


@pytest.fixture(scope="module")
def minutes(spark):
    """Made-up minute bars: one symbol with most of them, gaps of months, odd prices and a symbol with one bar."""
    rng = random.Random(4)
    start, rows = dt.datetime(2021, 1, 31, 22, 0), []
    for i in range(700):
        day = start + dt.timedelta(minutes=i, days=90 * (i // 300))
        close = rng.choice([None, 0.0, *[rng.uniform(1, 9)] * 8])
        rows.append(("big", day, 1.0, rng.uniform(5, 9), rng.uniform(1, 5), close, rng.choice([None, *[rng.randint(1, 99)] * 9])))
    rows += [("one", start, 1.0, 2.0, 1.0, 1.5, 7), ("two", start, 1.0, 2.0, 1.0, 1.5, 7), ("two", start + dt.timedelta(days=400), 1.0, 3.0, 1.0, 3.0, 9)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "symbol string, Date timestamp_ntz, Open double, High double, Low double, Close double, Volume long").checkpoint()


def by_bar(df) -> dict:
    rows = df.collect()
    found = {(r.symbol, r.Date): tuple(round(x, 9) if isinstance(x, float) else x for x in r[2:]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("block", [1, 20, 33])
def test_windows_in_blocks_equal_plain_windows(minutes, block):
    whole = Window.partitionBy("symbol").orderBy("Date")
    prev = whole.rowsBetween(-20, -1)
    levels = minutes.select("symbol", "Date", F.min("Low").over(prev), F.max("High").over(prev))
    assert by_bar(bars.support_resistance(minutes, block=block)) == by_bar(levels)
    lag = F.lag("Close").over(whole)
    trend = minutes.select("symbol", "Date", F.when(lag != 0, F.col("Close") / lag - 1), F.avg("Close").over(whole.rowsBetween(-19, 0)),
                           F.lead("Date").over(whole).isNull())
    assert by_bar(bars.price_trend(minutes, block=block).select("symbol", "Date", "daily_return", "moving_avg", "is_latest")) == by_bar(trend)
    volume = minutes.select("symbol", "Date", "Volume", F.when((F.count("Volume").over(prev) >= 2) & (F.stddev_samp("Volume").over(prev) != 0),
                                                               (F.col("Volume") - F.avg("Volume").over(prev)) / F.stddev_samp("Volume").over(prev)))
    assert by_bar(bars.unusual_volume(minutes, block=block).drop("is_unusual")) == by_bar(volume)
    pairs = {r.symbol: r.pairs for r in bars.volume_return_correlation(minutes, block=block).collect()}
    both = minutes.select("symbol", (F.when(lag != 0, F.col("Close") / lag).isNotNull() & F.col("Volume").isNotNull()).alias("ok"))
    assert pairs == {r.symbol: r.n for r in both.groupBy("symbol").agg(F.count_if("ok").alias("n")).collect()}


def test_one_symbol_is_spread_over_blocks(minutes):
    placed = bars.in_blocks(minutes, 5, 50)
    sizes = {(r.symbol, r.block): r["count"] for r in placed.groupBy("symbol", "block").count().collect()}
    assert len([s for s, _ in sizes if s == "big"]) == 14 and max(sizes.values()) == 55


@pytest.mark.parametrize("kinds", [None, 1, 3])
def test_duplicates_with_colliding_hashes(spark, monkeypatch, kinds):
    if kinds:
        monkeypatch.setattr(cleaning, "row_hash", lambda columns: [F.pmod(F.xxhash64(*columns), F.lit(kinds)).alias("h")])
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", None, ""]), rng.choice([0.0, -0.0, float("nan"), None]), i % 2) for i in range(60)] + [("alone", 1.0, 5), (None, None, 9)]
    df = spark.createDataFrame(rows, "s string, x double, n int")
    plain = df.groupBy("s", "x", "n").count().collect()
    summary = cleaning.duplicate_summary(df).first()
    assert (summary.rows, summary.surplus) == (len(rows), len(rows) - len(plain))
    assert Counter(map(str, cleaning.deduplicate(df).select("s", F.abs("x"), "n").collect())) == Counter(
        map(str, df.dropDuplicates().select("s", F.abs("x"), "n").collect()))
    assert cleaning.duplicate_rows(df).count() == sum(r["count"] for r in plain if r["count"] > 1)
    empty = cleaning.duplicate_summary(df.limit(0)).first()
    assert (empty.rows, empty.surplus) == (0, 0) and cleaning.deduplicate(df.limit(0)).count() == 0


def test_first_duplicate_shuffle_holds_hashes_only(spark):
    df = spark.createDataFrame([("long text", 1)], "text string, n int")
    _, seen, names = cleaning._split_by_hash(df, df.columns)
    assert [f.dataType.simpleString() for f in seen.schema.fields] == ["bigint", "bigint"] and len(names) == 2


def test_draws_are_uniform_and_need_no_order(spark):
    df = spark.createDataFrame([("hot", None)] * 50 + [(f"r{i}", i) for i in range(50)], "s string, n int")
    counts = Counter()
    for seed in range(3):
        draws = bars.resample_rows(df, 5000, seed).collect()
        assert sorted(r.draw for r in draws) == list(range(5000))
        counts.update(r.s for r in draws)
    assert abs(counts["hot"] - 7500) < 400 and all(80 < counts[f"r{i}"] < 230 for i in range(50))
    again = bars.resample_rows(df.repartition(7, "n"), 5000, 2)
    assert sorted(map(str, again.collect())) == sorted(map(str, draws))
    assert bars.resample_rows(df.limit(0), 10, 1).count() == 0
