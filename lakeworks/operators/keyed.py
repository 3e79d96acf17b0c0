"""Tables split by a hash of their key, so that a change rewrites only the parts it touches.

A version of such a table is a catalog table whose partitions point at
folders. A change writes new folders for the parts that hold its keys and
registers a version made of these and of the untouched folders. Readers use a
view, which is switched to the new version in one catalog operation: they see
all of a change or nothing, and no file that somebody reads is overwritten.
Earlier versions stay readable under their own names until they are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lakeworks.operators.relational import rebalance_for_write
from lakeworks.session import run_tag
from lakeworks.sources.files import folder_names

PART = "key_part"
VERSION, PARTS, KEY, LOCATION = (f"lakeworks.{name}" for name in ("version", "parts", "key", "location"))


def key_part(key: str, parts: int) -> Column:
    """The part a key belongs to; rows without a key share one part."""
    return F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(parts)).cast("int")


def _settings(spark: SparkSession, table: str) -> dict[str, str]:
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def _publish(spark: SparkSession, table: str, rows: DataFrame, settings: dict[str, str], kept: dict[int, str]) -> None:
    """Write ``rows`` as new parts, and switch readers to a version made of them and of the kept ones."""
    location, tag = settings[LOCATION], run_tag()
    data, version = f"{location}/data/{tag}", f"{table}_{tag}"
    rebalance_for_write(rows, [PART]).write.partitionBy(PART).parquet(data)
    written = {int(n.split("=")[1]): f"{data}/{n}" for n in folder_names(spark, data) if n.startswith(f"{PART}=")}
    places = sorted((kept | written).items())
    spark.createDataFrame(places, "part int, folder string").coalesce(1).write.parquet(f"{location}/parts/{tag}")
    columns = [f for f in rows.schema.fields if f.name != PART]
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    spark.sql(f"CREATE TABLE {version} ({types}, {PART} int) USING parquet PARTITIONED BY ({PART}) LOCATION '{data}'")
    if places:
        spark.sql(f"ALTER TABLE {version} ADD " + " ".join(f"PARTITION ({PART}={n}) LOCATION '{folder}'" for n, folder in places))
    properties = ", ".join(f"'{k}' = '{v}'" for k, v in (settings | {VERSION: tag}).items())
    names = ", ".join(f"`{f.name}`" for f in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ({properties}) AS SELECT {names} FROM {version}")


def create_keyed(rows: DataFrame, table: str, key: str, location: str, parts: int = 16) -> None:
    """Store ``rows`` as a keyed table in ``parts`` parts.

    A part is what a change of one of its keys rewrites: choose their number
    so that a part is some hundred megabytes.
    """
    settings = {KEY: key, PARTS: str(parts), LOCATION: location.rstrip("/")}
    _publish(rows.sparkSession, table, rows.withColumn(PART, key_part(key, parts)), settings, {})


def part_folders(spark: SparkSession, table: str) -> dict[int, str]:
    """The folder of each part of the version that readers see."""
    settings = _settings(spark, table)
    return {r.part: r.folder for r in spark.read.parquet(f"{settings[LOCATION]}/parts/{settings[VERSION]}").collect()}


def change_parts(spark: SparkSession, table: str, touched: Iterable[int], change: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the rows of the touched parts by what ``change`` makes of them; without any, nothing happens."""
    touched = sorted(set(touched))
    if not touched:
        return
    settings = _settings(spark, table)
    old = spark.table(f"{table}_{settings[VERSION]}").where(F.col(PART).isin(touched)).drop(PART)
    new = change(old).select(*old.columns).withColumn(PART, key_part(settings[KEY], int(settings[PARTS])))
    _publish(spark, table, new, settings, {n: f for n, f in part_folders(spark, table).items() if n not in touched})


def parts_of(table: str, keys: DataFrame) -> list[int]:
    """The parts that hold the given keys: at most as many numbers as the table has parts."""
    settings = _settings(keys.sparkSession, table)
    return [r[0] for r in keys.select(key_part(settings[KEY], int(settings[PARTS]))).distinct().collect()]


def upsert_keyed(table: str, batch: DataFrame, removed: DataFrame | None = None) -> None:
    """Rows of ``batch`` replace those of the same key or are added; keys in ``removed`` go.

    The batch holds each key once. Applying it again gives the same table.
    """
    spark = batch.sparkSession
    key = _settings(spark, table)[KEY]
    keys = batch.select(key) if removed is None else batch.select(key).union(removed.select(key))
    change_parts(spark, table, parts_of(table, keys), lambda old: old.join(keys, key, "left_anti").unionByName(batch.select(*old.columns)))


def delete_keyed(table: str, removed: DataFrame) -> None:
    """Remove the rows of the given keys."""
    upsert_keyed(table, removed.sparkSession.table(table).limit(0), removed)


def update_keyed(spark: SparkSession, table: str, condition: Column, assignments: dict[str, Column]) -> None:
    """New values for rows that meet ``condition``; parts without such rows stay as they are."""
    from lakeworks.operators.changes import update_where

    key = _settings(spark, table)[KEY]
    hit = parts_of(table, spark.table(table).where(condition).select(key))
    change_parts(spark, table, hit, lambda old: update_where(old, condition, assignments))
