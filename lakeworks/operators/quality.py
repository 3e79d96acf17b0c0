"""Data tests: row rules, uniqueness, relationships and freshness.

Every rule is counted in one aggregate pass over the data; failing rows are
a filter of the same input, written out for inspection rather than collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F



@dataclass(frozen=True)
class Rule:
    """One row-level test.

    ``kind`` is ``not_null`` (null breaks), ``accepted_values`` (a non-null
    value outside ``values`` breaks), ``predicate`` (a row where ``predicate``
    is false breaks; null passes) or ``not_empty`` (text that is empty after
    trimming breaks; null passes).
    """

    kind: str
    column: str
    values: tuple = field(default=())
    predicate: str | None = None

    def violation(self) -> Column:
        c = F.col(f"`{self.column}`")
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "accepted_values":
            return c.isNotNull() & ~c.isin(list(self.values))
        if self.kind == "predicate":
            return ~F.coalesce(F.expr(self.predicate), F.lit(True))
        if self.kind == "not_empty":
            return F.coalesce(F.trim(c) == F.lit(""), F.lit(False))
        raise ValueError(f"unknown rule kind {self.kind}")


TRIP_RULES = (
    Rule("not_null", "VendorID"),
    Rule("not_null", "passenger_count"),
    Rule("not_null", "payment_type"),
    Rule("accepted_values", "payment_type", values=(1, 2, 3, 4, 5, 6)),
    Rule("predicate", "total_amount", predicate="total_amount >= 0"),
    Rule("not_empty", "store_and_fwd_flag"),
)


def check_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Violations per rule, counted in a single pass: rule, column_name, violations, passed."""
    counts = df.agg(*[F.count_if(r.violation()).alias(f"v{i}") for i, r in enumerate(rules)])
    rows = F.array(*[
        F.struct(F.lit(r.kind).alias("rule"), F.lit(r.column).alias("column_name"), F.col(f"v{i}").alias("violations"))
        for i, r in enumerate(rules)
    ])
    return counts.select(F.inline(rows)).withColumn("passed", F.col("violations") == 0)


def failing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every row breaking at least one rule, with the names of the rules it breaks."""
    names = F.array_compact(F.array(*[
        F.when(r.violation(), F.lit(f"{r.kind}:{r.column}")) for r in rules
    ]))
    return df.withColumn("failed_rules", names).where(F.size("failed_rules") > 0)


def check_unique(df: DataFrame, keys: Sequence[str], name: str = "occurrences") -> DataFrame:
    """Non-null key values that occur more than once."""
    present = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def check_relationship(child: DataFrame, columns: Sequence[str], parent_keys: DataFrame, key: str = "key") -> DataFrame:
    """Non-null references with no parent: column_name, the value, and the rows holding it.

    The reference columns are unpivoted in one scan and counted per
    (column, value), so only distinct values meet the parent table.
    """
    parents = parent_keys.select(F.col(key).alias("_pk")).distinct()
    refs = child.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
    ]))).where(F.col("value").isNotNull())
    counts = refs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("trips"))
    return counts.join(parents, counts["value"] == parents["_pk"], "left_anti")


def check_freshness(df: DataFrame, ts: str, as_of: str, max_age_seconds: int, by: Sequence[str] = ()) -> DataFrame:
    """Newest time per group, its age in whole seconds at ``as_of``, and whether it is within the limit."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(F.max(ts).alias("newest")).select(
        *by, "newest",
        F.timestamp_diff("SECOND", F.col("newest"), as_of_ts).cast("long").alias("age_seconds"),
    ).withColumn("fresh", F.col("age_seconds") <= max_age_seconds)


@dataclass(frozen=True)
class Audit:
    """A table-level test: a name and an aggregate expression that is true when it passes."""

    name: str
    passes: str


def run_audits(df: DataFrame, audits: Sequence[Audit]) -> DataFrame:
    """Evaluate every audit in one aggregate pass: one row per audit with ``passed``."""
    row = df.agg(*[F.expr(a.passes).alias(f"a{i}") for i, a in enumerate(audits)])
    pairs = F.array(*[F.struct(F.lit(a.name).alias("audit"), F.coalesce(F.col(f"a{i}"), F.lit(False)).alias("passed"))
                      for i, a in enumerate(audits)])
    return row.select(F.inline(pairs))
