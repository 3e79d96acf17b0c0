"""Product extraction from crawled shop pages, and the category reports built on it.

A crawl walks each category page by page until a page lists no products.
Over stored pages that walk becomes two set operations: find each
(crawl, category)'s first empty page with an aggregate, then keep the items
of earlier pages. Nothing is processed page by page on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from lakeworks.functions.text import discount_label
from lakeworks.operators.relational import top_k
from lakeworks.schemas import PRODUCT_PAGE_DATA

# The script element holding the page's data: attributes in any order and
# quoted either way or not at all, content possibly spread over several lines.
NEXT_DATA_PATTERN = (r"""(?is)<script\b(?=[^>]*\sid\s*=\s*(?:"__NEXT_DATA__"|'__NEXT_DATA__'|__NEXT_DATA__[\s>]))"""
                     r"[^>]*>(.*?)</script>")

PRODUCT_COLUMNS = [
    "crawl_id", "category", "page_no", "position", "ProductName", "OriginalPrice", "ApplicablePrice",
    "Type", "PercentageDiscount", "discount_label",
]


def extract_products(pages: DataFrame) -> DataFrame:
    """One row per listed product, pages in order up to each crawl's first empty page.

    A page without a parsable data script is skipped; the first page whose
    product list is empty or null ends its (crawl_id, category) walk, and it
    and every later page give nothing. Missing product keys give nulls, and so
    does a price or discount that is no number, by itself.
    """
    text = F.regexp_extract("html", NEXT_DATA_PATTERN, 1)
    # One parse per page: text that is not JSON lands in the corrupt-record
    # field, a page without the script gives an empty string and a null struct.
    schema = T.StructType(PRODUCT_PAGE_DATA.fields + [T.StructField("_corrupt", T.StringType())])
    data = F.from_json(text, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    parsed = pages.select("crawl_id", "category", "page_no", data.alias("data")).where(
        F.col("data").isNotNull() & F.col("data._corrupt").isNull())
    # The parsed lists are stored once: the stop pages and the items both
    # read them, so each page's HTML is searched and parsed a single time.
    listed = parsed.select(
        "crawl_id", "category", "page_no",
        F.col("data.props.initialState.search.products").alias("products"),
    ).checkpoint(eager=True)
    stops = listed.where(F.coalesce(F.size("products"), F.lit(0)) <= 0).groupBy("crawl_id", "category").agg(
        F.min("page_no").alias("stop_page"))
    kept = listed.join(stops, ["crawl_id", "category"], "left").where(
        F.col("stop_page").isNull() | (F.col("page_no") < F.col("stop_page")))
    items = kept.select("crawl_id", "category", "page_no", F.posexplode("products").alias("position", "p"))
    number = lambda name, kind: F.col(name).try_cast(kind)
    return items.select(
        "crawl_id", "category", "page_no", F.col("position").cast("int").alias("position"),
        F.col("p.name").alias("ProductName"),
        number("p.originalPrice", "decimal(12,2)").alias("OriginalPrice"),
        number("p.applicablePrice", "decimal(12,2)").alias("ApplicablePrice"),
        F.col("p.type").alias("Type"),
        number("p.discount.value", "double").alias("PercentageDiscount"),
        discount_label(number("p.discount.value", "double")).alias("discount_label"),
    )


def average_discount(products: DataFrame) -> DataFrame:
    return products.groupBy(F.col("category")).agg(F.avg("PercentageDiscount").alias("avg_discount"))


def total_discount(products: DataFrame) -> DataFrame:
    diff = F.col("OriginalPrice") - F.col("ApplicablePrice")
    return products.groupBy("category").agg(F.sum(diff).cast("decimal(22,2)").alias("total_discount"))


def price_distribution(products: DataFrame) -> DataFrame:
    price = F.col("ApplicablePrice").cast("double")
    return products.groupBy("category").agg(
        F.min(price).alias("min_price"), F.max(price).alias("max_price"),
        F.avg(price).alias("mean_price"), F.stddev_samp(price).alias("std_price"),
    )


def discounted_counts(products: DataFrame) -> DataFrame:
    return products.where(F.col("PercentageDiscount") > 0).groupBy("category").agg(
        F.count(F.lit(1)).alias("discounted"))


_TIE_BREAK = ("crawl_id", "category", "page_no", "position")
RANKED_COLUMNS = ["rank", "crawl_id", "category", "page_no", "position", "ProductName", "ApplicablePrice",
                  "PercentageDiscount"]


def _ranked(products: DataFrame, present: str, order: list[Column], k: int) -> DataFrame:
    return top_k(products.where(F.col(present).isNotNull()), order + [F.asc(c) for c in _TIE_BREAK], k).select(
        *RANKED_COLUMNS)


def top_by_discount(products: DataFrame, k: int = 10, descending: bool = True) -> DataFrame:
    first = F.desc("PercentageDiscount") if descending else F.asc("PercentageDiscount")
    return _ranked(products, "PercentageDiscount",
                   [first, F.asc_nulls_last("ApplicablePrice"), F.asc_nulls_last("ProductName")], k)


def top_by_price(products: DataFrame, k: int = 10, descending: bool = True) -> DataFrame:
    first = F.desc("ApplicablePrice") if descending else F.asc("ApplicablePrice")
    return _ranked(products, "ApplicablePrice", [first, F.asc_nulls_last("ProductName")], k)


REPORTS = {
    "average_discount_by_category": average_discount,
    "total_discount_by_category": total_discount,
    "price_distribution_by_category": price_distribution,
    "discounted_product_counts": discounted_counts,
    "highest_discounts": lambda p: top_by_discount(p, 10, True),
    "lowest_discounts": lambda p: top_by_discount(p, 10, False),
    "most_expensive_products": lambda p: top_by_price(p, 10, True),
    "cheapest_products": lambda p: top_by_price(p, 10, False),
}
