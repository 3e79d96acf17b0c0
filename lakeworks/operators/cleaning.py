"""Cleaning operators: sentinels, fills, recodes, deduplication and profiles.

Duplicates are found in two steps. The first counts 128-bit hashes of the rows,
so that nothing but hashes is shuffled; the second compares whole rows, but only
those whose hash was seen twice. Groups are counted with built-in aggregates,
which combine map-side: one that holds a third of all rows shrinks to one partial
row per task before the shuffle, and is never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from lakeworks.functions.text import replace_text, title_case
from lakeworks.operators.relational import null_safe_condition


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim header names; a later column whose trimmed name repeats an earlier one is dropped."""
    seen, cols = set(), []
    for i, name in enumerate(df.columns):
        clean = name.strip()
        if clean in seen:
            continue
        seen.add(clean)
        cols.append((i, clean))
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return positional.select(*[F.col(f"_c{i}").alias(clean) for i, clean in cols])


def sentinels_to_null(df: DataFrame, tokens: Iterable[str] = (" - ", "NULL"), columns: Sequence[str] | None = None) -> DataFrame:
    """Text cells exactly equal to a token become null; other cells are untouched."""
    tokens = list(tokens)
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = set(columns or text_cols) & text_cols
    return df.select(*[
        F.when(~_q(c).isin(tokens), _q(c)).alias(c) if c in targets else _q(c) for c in df.columns
    ])


def fill_nulls(df: DataFrame, number: float = 0.0, text: str = "0.0") -> DataFrame:
    """Numbers get ``number`` and text gets ``text``; dates, times and other types stay null."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.NumericType):
            out.append(F.coalesce(_q(f.name), F.lit(number).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(F.coalesce(_q(f.name), F.lit(text)).alias(f.name))
        else:
            out.append(_q(f.name))
    return df.select(*out)


def fill_where(df: DataFrame, col: str, cond: Column, value) -> DataFrame:
    """Set null cells of ``col`` to ``value`` only on rows meeting ``cond``."""
    return df.withColumn(col, F.when(cond & _q(col).isNull(), F.lit(value)).otherwise(_q(col)))


def recode_values(df: DataFrame, col: str, mapping: dict) -> DataFrame:
    """Whole-value replacement in one column; other values pass through."""
    expr = _q(col)
    for old, new in mapping.items():
        expr = F.when(_q(col) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(col, expr)


def row_hash(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes of a row; equal rows have equal hashes, and a null differs from a missing neighbour."""
    values = [part for c in columns for part in (_q(c).isNull(), _q(c))]
    return [F.xxhash64(F.lit(seed), *values).alias(f"_hash{seed}") for seed in (0, 1)]


def _split_by_hash(df: DataFrame, compare: Sequence[str]) -> tuple[DataFrame, DataFrame, list[str]]:
    """The rows with their hashes, the hashes that two or more rows share, and the names of the hash columns."""
    hashes = row_hash(compare)
    names = df.select(*hashes).columns
    seen = df.select(*hashes).groupBy(*names).agg(F.count(F.lit(1)).alias("_seen")).where("_seen >= 2").drop("_seen")
    return df.select("*", *hashes), seen, names


def deduplicate(df: DataFrame) -> DataFrame:
    """One row of each group of identical rows (null equals null).

    Rows with a hash of their own pass as they are. The input is read three
    times, so it should be stored or cheap to compute, and the same each time.
    """
    hashed, seen, names = _split_by_hash(df, df.columns)
    alone = hashed.join(seen, names, "left_anti").select(*[_q(c) for c in df.columns])
    repeated = hashed.join(seen, names, "left_semi").select(*[_q(c) for c in df.columns])
    return alone.union(repeated.dropDuplicates())


def duplicate_summary(df: DataFrame) -> DataFrame:
    """``rows`` and ``surplus``: rows beyond the first of each identical group."""
    hashed, seen, names = _split_by_hash(df, df.columns)
    groups = hashed.join(seen, names, "left_semi").groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    surplus = groups.select(F.lit(0).cast("long").alias("rows"), (F.col("_n") - 1).alias("surplus"))
    total = df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(0).cast("long").alias("surplus"))
    return total.union(surplus).agg(F.sum("rows").alias("rows"), F.sum("surplus").alias("surplus"))


def duplicate_rows(df: DataFrame, compare: Sequence[str] | None = None, order: str | None = None,
                   keep: str = "all", copies: str = "copies") -> DataFrame:
    """Rows that equal another row on ``compare`` (null equal to null), with their group size.

    ``keep="all"`` lists every copy; ``keep="surplus"`` drops the first copy of
    each group in ``order``. Only rows that share their hash are grouped; the
    per-group counts are joined back to them in the way Spark finds best for
    their real size.
    """
    compare = list(compare or df.columns)
    hashed, seen, names = _split_by_hash(df, compare)
    suspects = hashed.join(seen, names, "left_semi").select(*[_q(c) for c in df.columns])
    agg = [F.count(F.lit(1)).alias(copies)]
    if keep == "surplus":
        agg.append(F.min(_q(order)).alias("_first"))
    groups = suspects.groupBy(*[_q(c) for c in compare]).agg(*agg).where(F.col(copies) >= 2)
    joined = suspects.alias("r").join(groups.alias("g"),
                                      null_safe_condition("r", "g", compare), "inner")
    if keep == "surplus":
        joined = joined.where(F.col(f"r.{order}") != F.col("g._first"))
    return joined.select(*[F.col(f"r.`{c}`") for c in df.columns], F.col(f"g.{copies}"))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Null count of every column, one row per column; a floating NaN counts as null."""
    def missing(f: T.StructField) -> Column:
        c = _q(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return c.isNull() | F.isnan(c)
        return c.isNull()

    counts = df.agg(*[F.count_if(missing(f)).alias(f"n{i}") for i, f in enumerate(df.schema.fields)])
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                      for i, f in enumerate(df.schema.fields)])
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(pairs))


def clean_market_prices(raw: DataFrame) -> DataFrame:
    """Typed, filled and deduplicated commodity prices from the raw export.

    In order: drop the export row number, source id and three mostly empty
    columns; null the sentinels; strip '/Kg' and cast prices and volume to
    double; parse the date; fill nulls (0.0 in numbers, '0.0' in text, dates
    stay null); keep one of each identical row.
    """
    df = raw.drop("row_index", "id", "classification", "grade", "sex")
    df = sentinels_to_null(df, (" - ", "NULL"))
    df = df.select(
        "commodity", "market",
        F.trim(F.replace("wholesale", F.lit("/Kg"), F.lit(""))).try_cast("double").alias("wholesale"),
        F.trim(F.replace("retail", F.lit("/Kg"), F.lit(""))).try_cast("double").alias("retail"),
        F.trim(F.col("supply_volume")).try_cast("double").alias("supply_volume"),
        "county",
        F.try_to_timestamp(F.col("date"), F.lit("yyyy-MM-dd")).cast("date").alias("date"),
    )
    return deduplicate(fill_nulls(df))


def repair_region(df: DataFrame) -> DataFrame:
    """A null super_region becomes 'NA' where the country is US; other nulls stay."""
    return fill_where(df, "super_region", F.col("country_name") == "US", "NA")


def align_visits(visits: DataFrame) -> DataFrame:
    """Weekly visits with the region repaired, '~' in the week replaced and device names title-cased."""
    v = repair_region(visits)
    v = v.withColumn("rpt_week", replace_text("rpt_week", "~", "-"))
    v = recode_values(v, "mobile_indicator_name", {"MBL": "Mobile"})
    return v.withColumn("mobile_indicator_name", title_case("mobile_indicator_name"))


def align_orders(orders: DataFrame) -> DataFrame:
    return repair_region(orders).withColumnRenamed("week", "rpt_week")


VISIT_KEYS = ["rpt_week", "super_region", "country_name", "mobile_indicator_name", "platform_type_name"]


def merge_visits_orders(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Join repaired visits and orders on the five shared columns, null matching null."""
    from lakeworks.operators.relational import merge_null_safe

    merged = merge_null_safe(align_visits(visits), align_orders(orders), VISIT_KEYS)
    return merged.select(*VISIT_KEYS, "visits", "transfer_type", "receive_country", "net_sent_amount_gbp", "net_orders")


def frequent_keys(df: DataFrame, key: str, name: str = "occurrences") -> DataFrame:
    """Non-null values of ``key`` that occur in two or more rows, with their count."""
    return df.where(_q(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) >= 2)
