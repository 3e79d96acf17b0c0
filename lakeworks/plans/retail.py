"""Retail jobs: products from crawled shop pages and the eight category reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeworks.operators import retail as ops
from lakeworks.session import prepare
from lakeworks.sources.files import NO_TEXT, read_table
from lakeworks.sources.sinks import write_csv


def products(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return ops.extract_products(read_table(spark, root, "product_pages"))


def retail_reports(spark: SparkSession, root: str) -> DataFrame:
    """The retail job: products extracted once, eight reports written as CSV, the stored product table returned."""
    from lakeworks.session import run_dir

    paths = publish_retail_reports(spark, f"{root}/product_pages.parquet", run_dir(spark, "retail-reports"))
    return spark.read.parquet(paths["products"])


def publish_retail_reports(spark: SparkSession, pages_path: str, out_dir: str) -> dict[str, str]:
    """The retail job: extract products once, then write every report from that one table.

    The product table is written as Parquet and read back, so the eight
    reports reuse it instead of parsing the pages eight times. Each report is
    written as CSV with a header to its own folder.
    """
    prepare(spark)
    paths = {"products": f"{out_dir}/products"}
    ops.extract_products(spark.read.parquet(pages_path)).write.mode("overwrite").parquet(paths["products"])
    table = spark.read.parquet(paths["products"])
    for name, build in ops.REPORTS.items():
        paths[name] = write_csv(build(table), f"{out_dir}/{name}", single_file=True)
    return paths


def average_discount_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean percentage discount per product category, zeros included."""
    return ops.average_discount(products(spark, root))


def total_discount_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Original minus applicable price summed per category, in exact decimals."""
    return ops.total_discount(products(spark, root))


def price_distribution_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Min, max, mean and sample standard deviation of the applicable price per category."""
    return ops.price_distribution(products(spark, root))


def discounted_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of products with a discount above zero per category."""
    return ops.discounted_counts(products(spark, root))


def highest_discounts(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the largest percentage discount."""
    return ops.top_by_discount(products(spark, root), 10, descending=True)


def lowest_discounts(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the smallest percentage discount."""
    return ops.top_by_discount(products(spark, root), 10, descending=False)


def most_expensive_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the highest applicable price."""
    return ops.top_by_price(products(spark, root), 10, descending=True)


def cheapest_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the lowest applicable price."""
    return ops.top_by_price(products(spark, root), 10, descending=False)


CATEGORY_FILE = "ProductName string, OriginalPrice decimal(12,2), ApplicablePrice decimal(12,2), Type string, PercentageDiscount double"


def combine_category_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """One typed product table from a folder with a CSV file per category; written to ``out`` and read back.

    A file ``<category>.csv`` gives its rows their category; characters that a
    file name can't hold are written there as in a URL, such as ``%2F``. Other
    files are ignored. Quotes inside a cell are doubled, and a cell may span
    lines. A number that does not parse becomes null by itself.
    """
    prepare(spark)
    lines = (spark.read.schema(CATEGORY_FILE).option("header", True).option("multiLine", True)
             .option("escape", '"').option("nullValue", NO_TEXT).option("pathGlobFilter", "*.csv").csv(folder))
    unescaped = lambda text: F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    # Spark reports file names escaped once more.
    name = unescaped(F.regexp_replace(F.col("_metadata.file_name"), r"\.csv$", ""))
    category = F.coalesce(unescaped(name), name)
    lines.select("*", category.alias("Category")).write.parquet(out)
    return spark.read.parquet(out)


PRODUCTS_CTE = """
WITH p AS (
  SELECT crawl_id, category, page_no,
         regexp_extract(html, '(?s)<script[^>]*\\bid\\s*=\\s*"__NEXT_DATA__"[^>]*>(.*?)</script>', 1) AS js
  FROM product_pages),
q AS (
  SELECT crawl_id, category, page_no,
         json_extract(js, '$.props.initialState.search.products') AS prods
  FROM p WHERE js <> '' AND json_valid(js)),
stops AS (
  SELECT crawl_id, category, MIN(page_no) AS stop_page FROM q
  WHERE prods IS NULL OR json_type(prods) <> 'ARRAY' OR json_array_length(prods) = 0 GROUP BY 1, 2),
kept AS (
  SELECT q.* FROM q LEFT JOIN stops USING (crawl_id, category)
  WHERE (stop_page IS NULL OR page_no < stop_page)),
items AS (
  SELECT crawl_id, category, page_no, CAST(i AS INTEGER) AS position, json_extract(prods, '$[' || i || ']') AS item
  FROM kept, range(CAST(json_array_length(prods) AS BIGINT)) t(i)),
products AS (
  SELECT crawl_id, category, page_no, position,
         json_extract_string(item, '$.name') AS ProductName,
         CAST(json_extract_string(item, '$.originalPrice') AS DECIMAL(12,2)) AS OriginalPrice,
         CAST(json_extract_string(item, '$.applicablePrice') AS DECIMAL(12,2)) AS ApplicablePrice,
         json_extract_string(item, '$.type') AS Type,
         CAST(json_extract_string(item, '$.discount.value') AS DOUBLE) AS PercentageDiscount
  FROM items)
"""

RETAIL_REPORTS_SQL = PRODUCTS_CTE + """
SELECT *, CASE WHEN PercentageDiscount IS NULL THEN 'No discount'
               WHEN PercentageDiscount = floor(PercentageDiscount) THEN CAST(CAST(PercentageDiscount AS BIGINT) AS VARCHAR) || '%'
               ELSE CAST(PercentageDiscount AS VARCHAR) || '%' END AS discount_label
FROM products
"""

AVERAGE_DISCOUNT_BY_CATEGORY_SQL = PRODUCTS_CTE + """
SELECT category, AVG(PercentageDiscount) AS avg_discount FROM products GROUP BY 1
"""

TOTAL_DISCOUNT_BY_CATEGORY_SQL = PRODUCTS_CTE + """
SELECT category, CAST(SUM(OriginalPrice - ApplicablePrice) AS DECIMAL(22,2)) AS total_discount FROM products GROUP BY 1
"""

PRICE_DISTRIBUTION_BY_CATEGORY_SQL = PRODUCTS_CTE + """
SELECT category, MIN(CAST(ApplicablePrice AS DOUBLE)) AS min_price, MAX(CAST(ApplicablePrice AS DOUBLE)) AS max_price,
       AVG(CAST(ApplicablePrice AS DOUBLE)) AS mean_price, STDDEV_SAMP(CAST(ApplicablePrice AS DOUBLE)) AS std_price
FROM products GROUP BY 1
"""

DISCOUNTED_PRODUCT_COUNTS_SQL = PRODUCTS_CTE + """
SELECT category, COUNT(*) AS discounted FROM products WHERE PercentageDiscount > 0 GROUP BY 1
"""

_RANKED = """
SELECT CAST(row_number() OVER (ORDER BY {order}, crawl_id, category, page_no, position) AS INTEGER) AS rank,
       crawl_id, category, page_no, position, ProductName, ApplicablePrice, PercentageDiscount
FROM products WHERE {present} IS NOT NULL
ORDER BY rank LIMIT 10
"""

HIGHEST_DISCOUNTS_SQL = PRODUCTS_CTE + _RANKED.format(
    order="PercentageDiscount DESC, ApplicablePrice ASC NULLS LAST, ProductName ASC NULLS LAST",
    present="PercentageDiscount")
LOWEST_DISCOUNTS_SQL = PRODUCTS_CTE + _RANKED.format(
    order="PercentageDiscount ASC, ApplicablePrice ASC NULLS LAST, ProductName ASC NULLS LAST",
    present="PercentageDiscount")
MOST_EXPENSIVE_PRODUCTS_SQL = PRODUCTS_CTE + _RANKED.format(
    order="ApplicablePrice DESC, ProductName ASC NULLS LAST", present="ApplicablePrice")
CHEAPEST_PRODUCTS_SQL = PRODUCTS_CTE + _RANKED.format(
    order="ApplicablePrice ASC, ProductName ASC NULLS LAST", present="ApplicablePrice")
