"""JSON documents of unknown shape: which fields they hold, and their records as flat tables."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from lakeworks.operators.entities import flatten_struct

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def _no_number(name: str):
    raise ValueError(f"{name} is not JSON")


def document_fields(text: str | None) -> list[tuple[str, int, int, list[str]]] | None:
    """Path, occurrences, nulls and kinds of each field of a JSON object; null for anything else.

    A path joins the names from the outside in with dots; an array's elements
    have its path and ``[]``. Of a name repeated in one object the last counts.
    """
    try:
        document = json.loads(text or "", parse_constant=_no_number)
    except (ValueError, RecursionError):
        return None
    if not isinstance(document, dict):
        return None
    found: dict[str, Counter] = defaultdict(Counter)
    waiting: list[tuple[str, object]] = list(document.items())
    while waiting:
        path, value = waiting.pop()
        found[path][KINDS[type(value)]] += 1
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]
    return [(path, sum(kinds.values()), kinds["null"], sorted(set(kinds) - {"null"})) for path, kinds in found.items()]


def fields_of(text: Column) -> Column:
    return F.pandas_udf(lambda texts: pd.Series([document_fields(t) for t in texts], dtype=object),
                        "array<struct<path: string, values: long, nulls: long, kinds: array<string>>>")(text)


def field_catalog(documents: DataFrame, text: str, groups: list[str]) -> DataFrame:
    """Every field found in the documents of a group, with how many hold it, how often, and what it holds."""
    each = documents.select(*groups, F.inline(fields_of(F.col(text))))
    return each.groupBy(*groups, "path").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("values").alias("values"), F.sum("nulls").alias("nulls"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("kinds")))).alias("kinds"))  # of 32 sets at most


def flat_records(documents: DataFrame, text: str, schema: T.StructType, lists: tuple[str, ...] = ("items", "results")) -> DataFrame | None:
    """A row per element of the documents' lists, nested fields as dotted columns; null if there is no such list.

    ``schema`` has the fields of all documents, so a document that lacks one
    gives null there.
    """
    whole = documents.where(fields_of(F.col(text)).isNotNull()).select(F.from_json(text, schema).alias("document"))
    found = None
    for field in schema.fields:
        if field.name in lists and isinstance(field.dataType, T.ArrayType):
            rows = whole.select(F.explode(f"document.{field.name}").alias("record"))
            rows = flatten_struct(rows, "record") if isinstance(field.dataType.elementType, T.StructType) else rows
            found = rows if found is None else found.unionByName(rows, allowMissingColumns=True)
    return found
