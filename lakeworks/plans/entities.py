"""Entity jobs over stored paged API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeworks.operators import entities as ops
from lakeworks.operators.documents import field_catalog, flat_records
from lakeworks.session import prepare, run_dir, setting
from lakeworks.sources.files import folder_names, read_json_documents, read_table
from lakeworks.sources.jdbc import jdbc_append


def characters(spark: SparkSession, root: str) -> DataFrame:
    """The character table built from paged API responses (not stored)."""
    prepare(spark)
    return ops.characters(read_table(spark, root, "api_pages"))


def normalize_entities(spark: SparkSession, root: str) -> DataFrame:
    """The entity job: character, episode, location and appearance tables written; the characters read back."""
    paths = write_entities(spark, f"{root}/api_pages.parquet", run_dir(spark, "entities"))
    return spark.read.parquet(paths["characters"])


def episode_appearances(spark: SparkSession, root: str) -> DataFrame:
    """Which characters appear in which episode, with a gap-free surrogate id."""
    prepare(spark)
    return ops.episode_appearances(read_table(spark, root, "api_pages"))


def write_entities(spark: SparkSession, pages_path: str, out_dir: str, jdbc_url: str | None = None,
                   properties: dict | None = None) -> dict[str, str]:
    """Write the character, episode and location tables and the appearance bridge.

    With ``jdbc_url`` each table is also appended to a database table of the
    same name, created when absent.
    """
    prepare(spark)
    pages = spark.read.parquet(pages_path)
    tables = {
        "characters": ops.characters(pages),
        "episodes": ops.episodes(pages),
        "locations": ops.locations(pages),
        "appearances": ops.episode_appearances(pages),
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
        if jdbc_url:
            jdbc_append(spark.read.parquet(paths[name]), jdbc_url, name, properties=properties)
    return paths


_PAGES_CTE = """
WITH d AS (
  SELECT crawl_id, endpoint, page, arg_max(body, fetched_at) AS body FROM api_pages WHERE endpoint = '{endpoint}'
  GROUP BY 1, 2, 3),
s AS (
  SELECT crawl_id, MIN(page) AS stop_page FROM d
  WHERE json_extract(body, '$.info') IS NOT NULL AND json_extract_string(body, '$.info.next') IS NULL GROUP BY 1),
k AS (
  SELECT d.* FROM d LEFT JOIN s USING (crawl_id) WHERE stop_page IS NULL OR page <= stop_page),
r AS (
  SELECT crawl_id, page, unnest(json_extract(body, '$.results[*]')) AS r FROM k)
"""

NORMALIZE_ENTITIES_SQL = _PAGES_CTE.format(endpoint="character") + """
SELECT crawl_id, CAST(json_extract(r, '$.id') AS BIGINT) AS id, json_extract_string(r, '$.name') AS name,
       json_extract_string(r, '$.status') AS status, json_extract_string(r, '$.species') AS species,
       json_extract_string(r, '$.type') AS type, json_extract_string(r, '$.gender') AS gender,
       TRY_CAST(regexp_extract(json_extract_string(r, '$.origin.url'), '[^/]*$') AS BIGINT) AS origin_id,
       TRY_CAST(regexp_extract(json_extract_string(r, '$.location.url'), '[^/]*$') AS BIGINT) AS location_id,
       json_extract_string(r, '$.image') AS image, json_extract_string(r, '$.url') AS url,
       CAST(json_extract_string(r, '$.created') AS TIMESTAMPTZ) AS created
FROM r
"""

EPISODE_APPEARANCES_SQL = _PAGES_CTE.format(endpoint="episode") + """
, e AS (
  SELECT crawl_id, CAST(json_extract(r, '$.id') AS BIGINT) AS episode_id,
         json_extract_string(r, '$.characters[*]') AS chars FROM r),
x AS (
  SELECT crawl_id, episode_id, c.pos, c.url FROM e,
  LATERAL (SELECT unnest(CASE WHEN len(chars) > 0 THEN chars ELSE [NULL] END) AS url,
                  unnest(CASE WHEN len(chars) > 0 THEN range(len(chars)) ELSE [NULL] END) AS pos) c)
SELECT CAST(row_number() OVER (ORDER BY crawl_id, episode_id, pos NULLS FIRST) - 1 AS BIGINT) AS id,
       crawl_id, episode_id, TRY_CAST(regexp_extract(url, '[^/]*$') AS BIGINT) AS character_id
FROM x
"""


def episode_table(spark: SparkSession, root: str) -> DataFrame:
    """The episode table built from paged API responses (character list dropped)."""
    prepare(spark)
    return ops.episodes(read_table(spark, root, "api_pages"))


def location_table(spark: SparkSession, root: str) -> DataFrame:
    """The location table built from paged API responses (resident list dropped)."""
    prepare(spark)
    return ops.locations(read_table(spark, root, "api_pages"))


def video_categories(spark: SparkSession, root: str) -> DataFrame:
    """Regional video category items, one row each, nested fields flattened to dotted column names."""
    prepare(spark)
    return ops.video_categories(read_table(spark, root, "api_pages"))


def catalog_documents(spark: SparkSession, folder: str, out: str, prefix: str) -> DataFrame:
    """Turn folders of crawled JSON files into one catalog table each, and list every field found in them.

    ``folder`` holds a folder ``endpoint=name`` for each kind of document, with
    one document per file. Nothing need be known about their fields. The
    records of an endpoint go to table ``prefix_name``, stored under ``out``.
    Opening a file costs more than reading it, so each is opened once and its
    text stored with the others.
    """
    prepare(spark)
    store = run_dir(spark, "document-texts")
    with setting(spark, "spark.sql.caseSensitive", "true"):  # names may differ by case alone
        for name in folder_names(spark, folder):
            if name.startswith("endpoint="):
                spark.read.option("wholetext", True).text(f"{folder}/{name}").write.parquet(f"{store}/{name}")
                texts = spark.read.schema("value string").parquet(f"{store}/{name}")
                schema = read_json_documents(spark, texts.rdd.map(lambda row: row.value)).schema
                records = flat_records(texts, "value", schema)
                if records is not None:
                    records.write.option("path", f"{out}/{name}").saveAsTable(f"{prefix}_{name.split('=', 1)[1]}")
    return field_catalog(spark.read.parquet(store), "value", ["endpoint"])
