"""Cleaning jobs: the commodity price export and the weekly visits and orders tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeworks.operators import cleaning as ops
from lakeworks.operators.quality import check_unique as unique_check
from lakeworks.session import prepare, run_dir
from lakeworks.sources.files import read_table
from lakeworks.sources.jdbc import jdbc_append
from lakeworks.sources.sinks import write_csv

# --- commodity prices --------------------------------------------------------


def clean_market_prices(spark: SparkSession, root: str) -> DataFrame:
    """Typed, deduplicated commodity prices from the raw export, written as CSV with a report of the duplicates removed."""
    prepare(spark)
    work = run_dir(spark, "market-prices")
    raw = read_table(spark, root, "market_prices")
    ops.clean_market_prices(raw).write.parquet(f"{work}/cleaned")
    cleaned = spark.read.parquet(f"{work}/cleaned")
    write_csv(cleaned, f"{work}/csv")
    received, kept = raw.count(), cleaned.count()
    report = spark.createDataFrame([(received, kept, received - kept)], "received long, kept long, removed long")
    report.write.parquet(f"{work}/duplicates_removed")
    return cleaned


_MARKET_CLEAN_CTE = """
WITH s AS (
  SELECT CASE WHEN commodity IN (' - ', 'NULL') THEN NULL ELSE commodity END AS commodity,
         CASE WHEN market IN (' - ', 'NULL') THEN NULL ELSE market END AS market,
         CASE WHEN wholesale IN (' - ', 'NULL') THEN NULL ELSE wholesale END AS wholesale,
         CASE WHEN retail IN (' - ', 'NULL') THEN NULL ELSE retail END AS retail,
         CASE WHEN supply_volume IN (' - ', 'NULL') THEN NULL ELSE supply_volume END AS supply_volume,
         CASE WHEN county IN (' - ', 'NULL') THEN NULL ELSE county END AS county,
         CASE WHEN date IN (' - ', 'NULL') THEN NULL ELSE date END AS date
  FROM market_prices),
t AS (
  SELECT COALESCE(commodity, '0.0') AS commodity, COALESCE(market, '0.0') AS market,
         COALESCE(TRY_CAST(trim(replace(wholesale, '/Kg', '')) AS DOUBLE), 0.0) AS wholesale,
         COALESCE(TRY_CAST(trim(replace(retail, '/Kg', '')) AS DOUBLE), 0.0) AS retail,
         COALESCE(TRY_CAST(trim(supply_volume) AS DOUBLE), 0.0) AS supply_volume,
         COALESCE(county, '0.0') AS county,
         CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date
  FROM s)
"""

CLEAN_MARKET_PRICES_SQL = _MARKET_CLEAN_CTE + "SELECT DISTINCT * FROM t"

# Column types of the relational table the cleaned prices are loaded into.
MARKET_PRICE_COLUMN_TYPES = (
    "commodity VARCHAR(200), market VARCHAR(200), wholesale DOUBLE PRECISION, retail DOUBLE PRECISION, "
    "supply_volume DOUBLE PRECISION, county VARCHAR(200), date DATE"
)


def load_market_prices(spark: SparkSession, raw_path: str, csv_out: str, jdbc_url: str | None = None,
                       table: str = "market_prices", properties: dict | None = None) -> dict:
    """The cleaning job end to end.

    Cleans the export, writes the cleaned rows as CSV with a header, appends
    them to a typed database table (created when absent, NaN written as NULL)
    when ``jdbc_url`` is given, and reports how many duplicate rows were
    removed. The cleaned rows are checkpointed once so the counts, the CSV and
    the load all read the same materialised data.
    """
    prepare(spark)
    raw = spark.read.parquet(raw_path)
    cleaned = ops.clean_market_prices(raw).checkpoint(eager=True)
    input_rows = raw.count()
    kept = cleaned.count()
    write_csv(cleaned, csv_out)
    if jdbc_url:
        jdbc_append(cleaned, jdbc_url, table, column_types=MARKET_PRICE_COLUMN_TYPES, properties=properties)
    return {"input_rows": input_rows, "output_rows": kept, "duplicates_removed": input_rows - kept}


def market_price_duplicates(spark: SparkSession, root: str, keep: str = "all") -> DataFrame:
    """Every copy of a repeated market price reading (all columns but row_index equal)."""
    prepare(spark)
    raw = read_table(spark, root, "market_prices")
    compare = [c for c in raw.columns if c != "row_index"]
    return ops.duplicate_rows(raw, compare, order="row_index", keep=keep)


MARKET_PRICE_DUPLICATES_SQL = """
SELECT m.*, g.copies FROM market_prices m JOIN (
  SELECT id, commodity, classification, grade, sex, market, wholesale, retail, supply_volume, county, date,
         COUNT(*) AS copies
  FROM market_prices GROUP BY ALL HAVING COUNT(*) >= 2) g
ON m.id IS NOT DISTINCT FROM g.id AND m.commodity IS NOT DISTINCT FROM g.commodity
 AND m.classification IS NOT DISTINCT FROM g.classification AND m.grade IS NOT DISTINCT FROM g.grade
 AND m.sex IS NOT DISTINCT FROM g.sex AND m.market IS NOT DISTINCT FROM g.market
 AND m.wholesale IS NOT DISTINCT FROM g.wholesale AND m.retail IS NOT DISTINCT FROM g.retail
 AND m.supply_volume IS NOT DISTINCT FROM g.supply_volume AND m.county IS NOT DISTINCT FROM g.county
 AND m.date IS NOT DISTINCT FROM g.date
"""


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Source ids that occur more than once in the market price export."""
    prepare(spark)
    return unique_check(read_table(spark, root, "market_prices"), ["id"])


CHECK_UNIQUE_SQL = """
SELECT id, COUNT(*) AS occurrences FROM market_prices WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
"""


# --- weekly visits and orders -----------------------------------------------

def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Row count and surplus duplicate rows of the weekly visits and orders tables."""
    prepare(spark)
    parts = [
        ops.duplicate_summary(read_table(spark, root, name)).select(F.lit(name).alias("table_name"), "rows", "surplus")
        for name in ("site_visits", "platform_orders")
    ]
    return parts[0].unionByName(parts[1])


DUPLICATE_COUNT_SQL = """
SELECT 'site_visits' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM site_visits)) AS BIGINT) AS surplus
FROM site_visits
UNION ALL
SELECT 'platform_orders', COUNT(*), COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM platform_orders))
FROM platform_orders
"""


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every column of the weekly visits and orders tables."""
    prepare(spark)
    return ops.null_profile(read_table(spark, root, "site_visits"), "site_visits").unionByName(
        ops.null_profile(read_table(spark, root, "platform_orders"), "platform_orders"))


NULL_PROFILE_SQL = """
SELECT 'site_visits' AS table_name, column_name, nulls FROM (
  SELECT COUNT(*) FILTER (WHERE rpt_week IS NULL) AS rpt_week,
         COUNT(*) FILTER (WHERE super_region IS NULL) AS super_region,
         COUNT(*) FILTER (WHERE country_name IS NULL) AS country_name,
         COUNT(*) FILTER (WHERE mobile_indicator_name IS NULL) AS mobile_indicator_name,
         COUNT(*) FILTER (WHERE platform_type_name IS NULL) AS platform_type_name,
         COUNT(*) FILTER (WHERE visits IS NULL) AS visits
  FROM site_visits) UNPIVOT (nulls FOR column_name IN (rpt_week, super_region, country_name,
      mobile_indicator_name, platform_type_name, visits))
UNION ALL
SELECT 'platform_orders', column_name, nulls FROM (
  SELECT COUNT(*) FILTER (WHERE week IS NULL) AS week,
         COUNT(*) FILTER (WHERE super_region IS NULL) AS super_region,
         COUNT(*) FILTER (WHERE country_name IS NULL) AS country_name,
         COUNT(*) FILTER (WHERE mobile_indicator_name IS NULL) AS mobile_indicator_name,
         COUNT(*) FILTER (WHERE platform_type_name IS NULL) AS platform_type_name,
         COUNT(*) FILTER (WHERE transfer_type IS NULL) AS transfer_type,
         COUNT(*) FILTER (WHERE receive_country IS NULL) AS receive_country,
         COUNT(*) FILTER (WHERE net_sent_amount_gbp IS NULL OR isnan(net_sent_amount_gbp)) AS net_sent_amount_gbp,
         COUNT(*) FILTER (WHERE net_orders IS NULL) AS net_orders
  FROM platform_orders) UNPIVOT (nulls FOR column_name IN (week, super_region, country_name,
      mobile_indicator_name, platform_type_name, transfer_type, receive_country, net_sent_amount_gbp, net_orders))
"""


def merge_visits_orders(spark: SparkSession, root: str) -> DataFrame:
    """Repaired weekly visits joined to orders on week, region, country, device and platform; also written as CSV."""
    prepare(spark)
    merged = merged_visits_orders(spark, root)
    write_csv(merged, f"{run_dir(spark, 'visits-orders')}/csv")
    return merged


def merged_visits_orders(spark: SparkSession, root: str) -> DataFrame:
    return ops.merge_visits_orders(read_table(spark, root, "site_visits"), read_table(spark, root, "platform_orders"))


def write_visits_orders(spark: SparkSession, root: str, csv_out: str) -> str:
    """Write the merged table as CSV with a header."""
    return write_csv(merged_visits_orders(spark, root), csv_out)


MERGE_VISITS_ORDERS_SQL = """
WITH v AS (
  SELECT replace(rpt_week, '~', '-') AS rpt_week,
         CASE WHEN super_region IS NULL AND country_name = 'US' THEN 'NA' ELSE super_region END AS super_region,
         country_name,
         array_to_string(list_transform(
           regexp_extract_all(CASE WHEN mobile_indicator_name = 'MBL' THEN 'Mobile' ELSE mobile_indicator_name END,
                              '([[:alpha:]]+|[^[:alpha:]]+)'),
           lambda x: upper(x[1]) || lower(x[2:])), '') AS mobile_indicator_name,
         platform_type_name, visits
  FROM site_visits),
o AS (
  SELECT week AS rpt_week,
         CASE WHEN super_region IS NULL AND country_name = 'US' THEN 'NA' ELSE super_region END AS super_region,
         country_name, mobile_indicator_name, platform_type_name, transfer_type, receive_country,
         net_sent_amount_gbp, net_orders
  FROM platform_orders)
SELECT v.rpt_week, v.super_region, v.country_name, v.mobile_indicator_name, v.platform_type_name, v.visits,
       o.transfer_type, o.receive_country, o.net_sent_amount_gbp, o.net_orders
FROM v JOIN o ON v.rpt_week IS NOT DISTINCT FROM o.rpt_week AND v.super_region IS NOT DISTINCT FROM o.super_region
  AND v.country_name IS NOT DISTINCT FROM o.country_name
  AND v.mobile_indicator_name IS NOT DISTINCT FROM o.mobile_indicator_name
  AND v.platform_type_name IS NOT DISTINCT FROM o.platform_type_name
"""


# --- device and platform performance ---------------------------------------------


def mobile_performance(spark: SparkSession, root: str) -> DataFrame:
    """Visits and orders per week, device and platform.

    Each table is summed by itself before the two meet, so no visit or order
    counts twice however many rows share its keys.
    """
    prepare(spark)
    keys = ["rpt_week", "mobile_indicator_name", "platform_type_name"]
    visits = ops.align_visits(read_table(spark, root, "site_visits")).groupBy(*keys).agg(F.sum("visits").alias("visits"))
    orders = read_table(spark, root, "platform_orders").withColumnRenamed("week", "rpt_week").groupBy(*keys).agg(
        F.sum("net_orders").alias("orders"), F.sum("net_sent_amount_gbp").alias("net_sent_gbp"))
    # Stacked and grouped again, so that null keys meet as well.
    both = visits.unionByName(orders, allowMissingColumns=True).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("visits", "orders", "net_sent_gbp")])
    return both.withColumn("orders_per_visit", F.try_divide("orders", "visits"))


MOBILE_PERFORMANCE_SQL = """
WITH r AS (
  SELECT replace(rpt_week, '~', '-') AS rpt_week,
         array_to_string(list_transform(
           regexp_extract_all(CASE WHEN mobile_indicator_name = 'MBL' THEN 'Mobile' ELSE mobile_indicator_name END,
                              '([[:alpha:]]+|[^[:alpha:]]+)'),
           lambda x: upper(x[1]) || lower(x[2:])), '') AS mobile_indicator_name,
         platform_type_name, visits, NULL AS orders, NULL AS sent
  FROM site_visits
  UNION ALL
  SELECT week, mobile_indicator_name, platform_type_name, NULL, net_orders, net_sent_amount_gbp FROM platform_orders)
SELECT rpt_week, mobile_indicator_name, platform_type_name, CAST(SUM(visits) AS BIGINT) AS visits,
       CAST(SUM(orders) AS BIGINT) AS orders, SUM(CAST(sent AS DOUBLE)) AS net_sent_gbp,
       CASE WHEN SUM(visits) <> 0 THEN SUM(orders) / SUM(visits) END AS orders_per_visit
FROM r GROUP BY 1, 2, 3
"""
