"""Ordinary inputs that the small tables don't hold: tables of several files, repeated loads, values of the wrong kind."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.text import parse_literal, path_segment
from lakeworks.operators import relational, retail
from lakeworks.plans import loading
from lakeworks.session import run_dir
from lakeworks.sources import files
from lakeworks.sources.sinks import write_csv
from lakeworks.streaming.messages import is_json_object


@pytest.fixture(scope="module")
def several_files(spark, sf_small):
    """The broker table as a folder of three files."""
    root = run_dir(spark, "several-files")
    spark.read.parquet(f"{sf_small}/broker_messages.parquet").repartition(3).write.parquet(f"{root}/broker_messages.parquet")
    return root


def test_monthly_loads_hold_each_trip_once(spark, sf_small):
    trips = spark.read.parquet(f"{sf_small}/yellow_trips.parquet").where("passenger_count > 0")
    picked = lambda month: trips.where(F.date_format("tpep_pickup_datetime", "yyyy-MM") == month)
    green = spark.read.parquet(f"{sf_small}/green_trips.parquet").limit(0)
    january = picked("2021-01")
    late = january.orderBy(*trips.columns).limit(1)
    february = picked("2021-02").union(late)
    work, table = run_dir(spark, "monthly"), loading.fresh_table_name("monthly_trips")
    for month, rows in (("2021-01", january), ("2021-02", february), ("2021-02", february)):
        loading.run_trip_load(spark, green, rows, f"{work}/lake", table, month=month)
    expected = january.count() + february.count()
    assert files.read_partitioned(spark, f"{work}/lake").count() == expected
    assert spark.table(table).count() == expected


@pytest.mark.parametrize("attribute", ['id="__NEXT_DATA__"', "id='__NEXT_DATA__'", "id=__NEXT_DATA__"])
def test_one_bad_price_costs_only_itself(spark, attribute):
    """Made-up products with prices as text."""
    products = [{"name": "a", "originalPrice": "n/a", "applicablePrice": "10.50"}, {"name": "b", "originalPrice": 3, "applicablePrice": 2.5}]
    data = json.dumps({"props": {"initialState": {"search": {"products": products}}}})
    html = f'<script data-id="__NEXT_DATA__">no</script><script type="x" {attribute}>{data}</script>'
    pages = spark.createDataFrame([(1, "c", 0, html)], "crawl_id long, category string, page_no int, html string")
    found = {r.ProductName: (r.OriginalPrice, r.ApplicablePrice) for r in retail.extract_products(pages).collect()}
    assert found["a"][0] is None and float(found["a"][1]) == 10.5
    assert tuple(map(float, found["b"])) == (3.0, 2.5)


def test_csv_keeps_text_exact(spark):
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("t", T.StringType())])
    rows = [(1, ""), (2, " "), (3, " N"), (4, None), (None, "N "), (5, "a,\"b\"")]
    out = write_csv(spark.createDataFrame(rows, schema), f"{run_dir(spark, 'exact')}/csv")
    assert sorted(map(tuple, files.read_csv_typed(spark, out, schema).collect()), key=str) == sorted(rows, key=str)


def test_only_whole_json_objects_count(spark):
    values = ['{"a":1}', '{"a":1} xyz', "{'a':1}", "[1]", "", '{"a":1},{"b":2}', ' {"a": {"b": []}} ']
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", is_json_object(F.col("v").cast("binary")).alias("ok"))
    assert [r.v for r in rows.collect() if r.ok] == [values[0], values[-1]]


def test_numbering_leaves_values_as_they_are(spark):
    rows = [(2, 9007199254740993, float("nan")), (1, None, None), (3, 1, 1.5)]
    found = relational.sequential_id(spark.createDataFrame(rows, "k int, big long, x double"), ["k"]).orderBy("id").collect()
    assert [(r.id, r.k, r.big) for r in found] == [(0, 1, None), (1, 2, 9007199254740993), (2, 3, 1)]
    assert found[0].x is None and found[1].x != found[1].x and found[2].x == 1.5


def test_casts_paths_and_literals(spark):
    row = spark.createDataFrame([("9007199254740993", "1.0", "a/b/c", """{'x': None, 'name': "Beth's", 'n': 'None'}""")], "a string, b string, p string, l string")
    cast = relational.cast_columns(row, {"a": "bigint", "b": "int"}).first()
    assert (cast.a, cast.b) == (9007199254740993, 1)
    parsed = row.select(path_segment("p", index=-2).alias("p"), path_segment("p", index=-4).alias("none"),
                        parse_literal("l", "x string, name string, n string").alias("l")).first()
    assert (parsed.p, parsed.none) == ("b", None)
    assert (parsed.l.x, parsed.l.name, parsed.l.n) == (None, "Beth's", "None")
