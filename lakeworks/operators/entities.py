"""Paged API responses to entity tables and a bridge table.

A crawl fetches an endpoint page by page until ``info.next`` is null. Over
stored responses that becomes: keep the latest fetch of each page, find each
(crawl, endpoint)'s first last-page with an aggregate, keep pages up to it,
and explode their ``results``. The driver never sees a page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from lakeworks.functions.text import url_id
from lakeworks.operators.relational import sequential_id
from lakeworks.schemas import API_CHARACTER, API_EPISODE, API_LOCATION, API_VIDEO_CATEGORIES, paged_body

RESULT_SCHEMAS = {"character": API_CHARACTER, "episode": API_EPISODE, "location": API_LOCATION}


def latest_fetches(pages: DataFrame, keys: tuple[str, ...] = ("crawl_id", "endpoint", "page")) -> DataFrame:
    """One body per page: the one fetched last (a partial-then-final aggregate)."""
    return pages.groupBy(*keys).agg(F.max_by("body", "fetched_at").alias("body"))


def flatten_api_pages(pages: DataFrame, endpoint: str, result: T.StructType | None = None) -> DataFrame:
    """The ``results`` of an endpoint's pages, from page 1 through the first page with no next page.

    Later pages of a crawl are ignored; a page fetched twice counts once.
    Returns ``crawl_id``, ``page``, ``position`` (index within the page) and
    the typed record ``r``.
    """
    schema = paged_body(result or RESULT_SCHEMAS[endpoint])
    # Parsed pages are stored once: the stop pages and the kept pages both
    # read them, so each body is shuffled and parsed a single time.
    bodies = latest_fetches(pages.where(F.col("endpoint") == endpoint)).select(
        "crawl_id", "page", F.from_json("body", schema).alias("b")).checkpoint(eager=True)
    stops = bodies.where(F.col("b.info").isNotNull() & F.col("b.info.next").isNull()).groupBy("crawl_id").agg(
        F.min("page").alias("stop_page"))
    kept = bodies.join(stops, "crawl_id", "left").where(
        F.col("stop_page").isNull() | (F.col("page") <= F.col("stop_page")))
    return kept.select("crawl_id", "page", F.posexplode("b.results").alias("position", "r"))


def characters(pages: DataFrame) -> DataFrame:
    """The character table: origin and location as ids, the episode list dropped."""
    r = flatten_api_pages(pages, "character")
    return r.select(
        "crawl_id", F.col("r.id").alias("id"), F.col("r.name").alias("name"), F.col("r.status").alias("status"),
        F.col("r.species").alias("species"), F.col("r.type").alias("type"), F.col("r.gender").alias("gender"),
        url_id(F.col("r.origin.url")).alias("origin_id"), url_id(F.col("r.location.url")).alias("location_id"),
        F.col("r.image").alias("image"), F.col("r.url").alias("url"),
        F.col("r.created").try_cast("timestamp").alias("created"),
    )


def episodes(pages: DataFrame) -> DataFrame:
    """The episode table, without its character list."""
    r = flatten_api_pages(pages, "episode")
    return r.select(
        "crawl_id", F.col("r.id").alias("id"), F.col("r.name").alias("name"), F.col("r.air_date").alias("air_date"),
        F.col("r.episode").alias("episode"), F.col("r.url").alias("url"),
        F.col("r.created").try_cast("timestamp").alias("created"),
    )


def locations(pages: DataFrame) -> DataFrame:
    """The location table, without its resident list."""
    r = flatten_api_pages(pages, "location")
    return r.select(
        "crawl_id", F.col("r.id").alias("id"), F.col("r.name").alias("name"), F.col("r.type").alias("type"),
        F.col("r.dimension").alias("dimension"), F.col("r.url").alias("url"),
        F.col("r.created").try_cast("timestamp").alias("created"),
    )


def explode_ids(df: DataFrame, parent: str, urls: str, child: str) -> DataFrame:
    """One row per URL of the list column ``urls`` with the id that ends it, in list order.

    A null or empty list gives one row with a null id.
    """
    exploded = df.select(*[c for c in df.columns if c != urls],
                         F.posexplode_outer(urls).alias("_pos", "_url"))
    return exploded.select(*[c for c in df.columns if c != urls], "_pos", url_id("_url").alias(child))


def episode_appearances(pages: DataFrame) -> DataFrame:
    """Bridge of characters per episode, numbered 0, 1, 2, ... by crawl, episode and list order."""
    eps = flatten_api_pages(pages, "episode").select(
        "crawl_id", F.col("r.id").alias("episode_id"), F.col("r.characters").alias("characters"))
    rows = explode_ids(eps, "episode_id", "characters", "character_id")
    numbered = sequential_id(rows, ["crawl_id", "episode_id", "_pos"], "id", start=0)
    return numbered.select("id", "crawl_id", "episode_id", "character_id")


def video_categories(pages: DataFrame) -> DataFrame:
    """One row per category item of the regional category responses, nested fields as dotted columns."""
    body = latest_fetches(pages.where(F.col("endpoint") == "video_category"), ("crawl_id", "endpoint", "url"))
    items = body.select("crawl_id", F.from_json("body", API_VIDEO_CATEGORIES).alias("b")).select(
        "crawl_id", F.col("b.region").alias("region"), F.explode("b.items").alias("i"))
    return flatten_struct(items.select("crawl_id", "region", "i"), "i")


def flatten_struct(df: DataFrame, col: str) -> DataFrame:
    """Nested struct fields of ``col`` as top-level columns named by their dotted path."""
    def leaves(dtype: T.DataType, path: list[str]):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                yield from leaves(f.dataType, path + [f.name])
        else:
            yield path

    field = df.schema[col].dataType
    others = [c for c in df.columns if c != col]
    quoted = lambda name: "`" + name.replace("`", "``") + "`"
    cols = [F.col(".".join(map(quoted, [col, *p]))).alias(".".join(p)) for p in leaves(field, [])]
    return df.select(*others, *cols)
