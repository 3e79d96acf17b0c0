"""Warehouse models of customers and their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeworks.operators.relational import materialize
from lakeworks.session import prepare, run_dir, run_tag
from lakeworks.sources.files import read_table


def customer_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue of every customer, from a staged customer view and an order fact table."""
    prepare(spark)
    work, tag = run_dir(spark, "customer-revenue"), run_tag()
    customers = materialize(read_table(spark, root, "customer").select(
        F.col("c_custkey").cast("bigint").alias("customer_id"), F.col("c_name").alias("customer_name")), f"stg_customers_{tag}", "view")
    facts = materialize(read_table(spark, root, "orders").where("o_custkey IS NOT NULL").select(
        F.col("o_custkey").cast("bigint").alias("customer_id"), F.col("o_totalprice").cast("double").alias("price")),
        f"fct_orders_{tag}", "table", f"{work}/orders")
    totals = facts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("revenue"))
    joined = customers.join(totals, "customer_id", "left").select(
        "customer_id", "customer_name", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "revenue")
    return materialize(joined, f"customer_revenue_{tag}", "table", f"{work}/customer_revenue")


CUSTOMER_REVENUE_SQL = """
SELECT CAST(c_custkey AS BIGINT) AS customer_id, c_name AS customer_name, COALESCE(o.n, 0) AS orders, o.revenue
FROM customer LEFT JOIN (
  SELECT o_custkey, COUNT(*) AS n, SUM(CAST(o_totalprice AS DOUBLE)) AS revenue FROM orders GROUP BY 1) o ON o_custkey = c_custkey
"""
