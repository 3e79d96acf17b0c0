"""Generic relational operators: projection, union, joins, ranking and surrogate ids."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename in one projection, so that renames cannot chain (a->b, b->a swaps)."""
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def drop_columns(df: DataFrame, names: Iterable[str] = (), pattern: str | None = None) -> DataFrame:
    """Drop by name and by a regular expression on the name."""
    import re

    names = set(names)
    rx = re.compile(pattern) if pattern else None
    keep = [c for c in df.columns if c not in names and not (rx and rx.search(c))]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def tag_source(df: DataFrame, name: str, value) -> DataFrame:
    """Add a constant column."""
    return df.withColumn(name, F.lit(value))


def union_common(frames: Sequence[tuple[DataFrame, object]], tag: str | None = None) -> DataFrame:
    """Union on the columns every frame shares, in the first frame's order.

    Each frame is paired with a tag value written to column ``tag``. Rows are
    kept as they are: no distinct.
    """
    shared = [c for c in frames[0][0].columns if all(c in f.columns for f, _ in frames[1:])]
    parts = []
    for f, value in frames:
        part = f.select(*[F.col(f"`{c}`") for c in shared])
        if tag is not None:
            part = part.withColumn(tag, F.lit(value))
        parts.append(part)
    return reduce(lambda a, b: a.unionByName(b), parts)


def enrich_with_lookup(df: DataFrame, dim: DataFrame, cond: Column, how: str = "inner") -> DataFrame:
    """Join a lookup; Spark broadcasts it if its size allows, and splits hot keys otherwise."""
    return df.join(dim, cond, how)


def outer_join_metrics(a: DataFrame, b: DataFrame, keys: Sequence[str], prefixes: tuple[str, str]) -> DataFrame:
    """Full outer join of two keyed aggregates; measures get a prefix and a missing side stays null."""
    def prefixed(df: DataFrame, p: str) -> DataFrame:
        return df.select(*keys, *[F.col(c).alias(f"{p}{c}") for c in df.columns if c not in keys])

    return prefixed(a, prefixes[0]).join(prefixed(b, prefixes[1]), list(keys), "full")


def null_safe_condition(left: str, right: str, keys: Sequence[str]) -> Column:
    """``left.k <=> right.k`` for every key, over two aliased frames."""
    return reduce(lambda x, y: x & y, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def merge_null_safe(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join where null keys match each other; every matching pair is a row."""
    joined = a.alias("l").join(b.alias("r"), null_safe_condition("l", "r", keys), "inner")
    rest_a = [c for c in a.columns if c not in keys]
    rest_b = [c for c in b.columns if c not in keys]
    return joined.select(*[F.col(f"l.{k}").alias(k) for k in keys],
                         *[F.col(f"l.{c}").alias(c) for c in rest_a],
                         *[F.col(f"r.{c}").alias(c) for c in rest_b])


def count_where(df: DataFrame, cond: Column, name: str = "n") -> DataFrame:
    """Rows meeting ``cond`` (null never meets it)."""
    return df.agg(F.count_if(F.coalesce(cond, F.lit(False))).alias(name))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one small
    merge, so the input is never fully sorted.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank, F.row_number().over(w).cast("int"))


def group_minimum(df: DataFrame, keys: Sequence[str], col: str, name: str) -> DataFrame:
    """Attach each group's minimum of ``col`` to every row (null keys form their own group).

    The minimum is a partial-then-final aggregate, so a hot key costs no more
    than any other. Spark joins the per-group result back by broadcast if its
    real size is small, and by a shuffle that splits hot keys otherwise.
    """
    mins = df.groupBy(*keys).agg(F.min(col).alias(name))
    joined = df.alias("t").join(mins.alias("m"),
                                null_safe_condition("t", "m", keys), "left")
    return joined.select(*[F.col(f"t.`{c}`") for c in df.columns], F.col(f"m.{name}"))


def sequential_id(df: DataFrame, order: Sequence[str], name: str = "id", start: int = 0) -> DataFrame:
    """Gap-free ids ``start, start+1, ...`` in the total order given by ``order``.

    The rows are range-partitioned and sorted (equal keys broken by a unique
    tiebreaker, so a hot key is split too), then checkpointed so that the
    counting pass and the numbering pass see the same partitions. Each
    partition numbers its rows locally; the per-partition counts (one row per
    partition) give the offsets. No step gathers the rows into one task.
    """
    # A unique tiebreaker as the last range key spreads rows with equal
    # order keys (say, many copies of one row) over several range partitions
    # instead of one; ties get distinct numbers in an arbitrary order anyway.
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    keys = [*order, "_tie"]
    stored = keyed.repartitionByRange(*[F.col(c) for c in keys]).sortWithinPartitions(*keys).checkpoint(eager=True)
    # The low 33 bits of Spark's increasing id are a row's position in its partition.
    local = stored.withColumns({"_pid": F.spark_partition_id(),
                                "_local": F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))})
    offsets = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).select(
        "_pid", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_off"))
    numbered = local.join(F.broadcast(offsets), "_pid", "left")  # one row per partition
    ident = (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + F.lit(start)).cast("long")
    return numbered.select(ident.alias(name), *[F.col(f"`{c}`") for c in df.columns])


def filter_time_range(df: DataFrame, col: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows with ``start <= col < end`` (either bound optional): bare comparisons the scan can push down."""
    c = F.col(col)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start).cast(df.schema[col].dataType))
    if end is not None:
        cond = cond & (c < F.lit(end).cast(df.schema[col].dataType))
    return df.where(cond)


def concat_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Append same-schema batches by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def sql_over_views(spark, sql: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over frames registered as temporary views under the given names."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = False) -> DataFrame:
    """Cast the named columns; text that does not parse becomes null unless ``strict``.

    A code with a decimal point or exponent, such as ``'1.0'``, still reads as
    the integer 1; all others are read as integers of full precision.
    """
    cast = (lambda c, t: c.cast(t)) if strict else (lambda c, t: c.try_cast(t))
    out = []
    for c in df.columns:
        if c not in types:
            out.append(F.col(f"`{c}`"))
            continue
        target = types[c]
        src = F.col(f"`{c}`")
        value = cast(src, target)
        if target in ("int", "integer", "bigint", "long", "smallint", "tinyint"):
            value = F.when(src.cast("string").rlike("[.eE]"), cast(cast(src, "double"), target)).otherwise(value)
        out.append(value.alias(c))
    return df.select(*out)


_LOADED: dict[str, object] = {}


def apply_in_batches(df: DataFrame, load: Callable[[], object], apply: Callable[[object, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``apply(model, batch)`` for all rows in pandas batches, with the model that ``load()`` returns.

    A model is loaded once in each worker process, however many batches and
    tasks the process handles, and stays until another one is wanted.
    """
    name = uuid.uuid4().hex

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from lakeworks.operators import relational  # the module of this process, which outlives the task

        if name not in relational._LOADED:
            relational._LOADED.clear()
            relational._LOADED[name] = load()
        for batch in batches:
            yield apply(relational._LOADED[name], batch)

    return df.mapInPandas(run, schema)


def materialize(df: DataFrame, name: str, kind: str = "table", location: str | None = None) -> DataFrame:
    """Store a model as a catalog table, a temporary view, or leave it inline (``kind='inline'``)."""
    if kind == "table":
        writer = df.write.mode("overwrite")
        if location:
            writer = writer.option("path", location)
        writer.saveAsTable(name)
        return df.sparkSession.table(name)
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    return df


def rebalance_for_write(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepare rows for a write partitioned by ``keys``.

    The ``rebalance`` hint clusters each output folder's rows together and
    lets adaptive execution split a folder whose rows exceed the advisory
    partition size over several tasks and merge small ones, so a busy folder
    never lands in a single task and quiet folders do not become hundreds of
    tiny files. No counting pass is needed.
    """
    return df.hint("rebalance", *keys)


def reduce_by_key(df: DataFrame, keys: Sequence[str], measures: Sequence[str], count: str = "count") -> DataFrame:
    """Sum of each measure and the row count per key: an associative reduce, combined map-side."""
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures], F.count(F.lit(1)).alias(count))
