"""Operators on small hand-built frames: nulls, ties, repeats and skewed groups."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lakeworks.operators import cleaning, quality, relational, trips


def test_sequential_id_is_gap_free_across_partitions(spark):
    rows = [(i % 7, i) for i in range(500)] + [(3, 10)] * 5  # repeated rows get distinct ids
    df = spark.createDataFrame(rows, "g int, v int").repartition(9)
    got = relational.sequential_id(df, ["g", "v"], "id", start=1).collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(1, len(rows) + 1))
    ordered = sorted(got, key=lambda r: r.id)
    assert [(r.g, r.v) for r in ordered] == sorted(rows)


def test_group_minimum_with_null_key_and_hot_group(spark):
    rows = [(1, 5.0)] * 300 + [(1, None), (2, 3.0), (None, 9.0), (None, 4.0), (3, None)]
    df = spark.createDataFrame(rows, "z int, fare double")
    got = relational.group_minimum(df, ["z"], "fare", "m").groupBy("z", "m").count().collect()
    assert {(r.z, r.m, r[2]) for r in got} == {(1, 5.0, 301), (2, 3.0, 1), (None, 4.0, 2), (3, None, 1)}


def test_merge_null_safe_matches_null_keys_and_multiplies(spark):
    a = spark.createDataFrame([(None, 1), (None, 2), ("x", 3)], "k string, a int")
    b = spark.createDataFrame([(None, 10), ("x", 30), ("x", 31)], "k string, b int")
    got = sorted((tuple(r) for r in relational.merge_null_safe(a, b, ["k"]).collect()), key=str)
    assert got == sorted([(None, 1, 10), (None, 2, 10), ("x", 3, 30), ("x", 3, 31)], key=str)


def test_union_common_keeps_first_order_and_tags(spark):
    a = spark.createDataFrame([(1, "a", 0.5)], "x int, y string, only_a double")
    b = spark.createDataFrame([("b", 2)], "y string, x int")
    got = relational.union_common([(a, "A"), (b, "B")], "src")
    assert got.columns == ["x", "y", "src"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a", "A"), (2, "b", "B")]


def test_drop_zero_passengers_keeps_nulls(spark):
    df = spark.createDataFrame([(0,), (None,), (1,), (0,)], "passenger_count int")
    assert sorted(r[0] or -1 for r in trips.drop_zero_passengers(df).collect()) == [-1, 1]


def test_sentinels_fill_and_dedupe(spark):
    raw = spark.createDataFrame([
        (1, 9, "Dry Maize", " - ", " - ", "x", "Mkt", "45.50/Kg", " - ", "NULL", "County", "2021-01-05"),
        (2, 9, "Dry Maize", " - ", " - ", "x", "Mkt", "45.50/Kg", "NULL", " - ", "County", "2021-01-05"),
        (3, 8, "Beans", "NULL", " - ", "x", "NULL", "bad", "10", "3", "County", None),
    ], "row_index bigint, id bigint, commodity string, classification string, grade string, sex string, "
       "market string, wholesale string, retail string, supply_volume string, county string, date string")
    got = cleaning.clean_market_prices(raw).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted([
        ("Dry Maize", "Mkt", 45.5, 0.0, 0.0, "County", dt.date(2021, 1, 5)),
        ("Beans", "0.0", 0.0, 10.0, 3.0, "County", None),
    ], key=str)


def test_duplicate_summary_example(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "v string")
    row = cleaning.duplicate_summary(df).first()
    assert (row.rows, row.surplus) == (6, 3)


def test_duplicate_rows_all_and_surplus(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "b", 1), (4, "a", None)], "ri int, x string, y int")
    all_rows = cleaning.duplicate_rows(df, ["x", "y"], order="ri")
    assert sorted((r.ri, r.copies) for r in all_rows.collect()) == [(1, 3), (2, 3), (4, 3)]
    surplus = cleaning.duplicate_rows(df, ["x", "y"], order="ri", keep="surplus")
    assert sorted(r.ri for r in surplus.collect()) == [2, 4]


def test_null_profile_counts_nan(spark):
    df = spark.createDataFrame([(None, float("nan")), ("NA", 1.0), ("x", None)], "s string, d double")
    got = {(r.column_name, r.nulls) for r in cleaning.null_profile(df, "t").collect()}
    assert got == {("s", 1), ("d", 2)}


def test_visits_alignment_examples(spark):
    v = spark.createDataFrame([
        ("2021~W05", None, "US", "MBL", "App", 1), ("2021-W05", None, "GB", "mbl", "Web", 2),
        ("2021-W05", "EMEA", "DE", "DESKTOP", "Web", 3), ("2021-W05", "NA", "CA", "mobile-web", "Web", 4),
    ], "rpt_week string, super_region string, country_name string, mobile_indicator_name string, "
       "platform_type_name string, visits bigint")
    got = sorted((tuple(r) for r in cleaning.align_visits(v).select(
        "rpt_week", "super_region", "mobile_indicator_name").collect()), key=str)
    assert got == sorted([("2021-W05", "NA", "Mobile"), ("2021-W05", None, "Mbl"),
                          ("2021-W05", "EMEA", "Desktop"), ("2021-W05", "NA", "Mobile-Web")], key=str)


def test_check_rows_not_empty_example(spark):
    df = spark.createDataFrame([("",), ("  ",), (None,), ("x",)], "store_and_fwd_flag string")
    got = quality.check_rows(df, [quality.Rule("not_empty", "store_and_fwd_flag")]).first()
    assert (got.violations, got.passed) == (2, False)
    failing = quality.failing_rows(df, [quality.Rule("not_empty", "store_and_fwd_flag")])
    assert failing.count() == 2


def test_check_rules_null_handling(spark):
    df = spark.createDataFrame([(None, -1.0), (7, None), (1, 5.0)], "payment_type int, total_amount double")
    rules = [quality.Rule("not_null", "payment_type"), quality.Rule("accepted_values", "payment_type", (1, 2)),
             quality.Rule("predicate", "total_amount", predicate="total_amount >= 0")]
    got = {(r.rule, r.violations) for r in quality.check_rows(df, rules).collect()}
    assert got == {("not_null", 1), ("accepted_values", 1), ("predicate", 1)}


def _events(spark, rows):
    schema = ("lsn bigint, transaction_id string, op string, before struct<amount:decimal(18,2)>, "
              "after struct<amount:decimal(18,2)>, changed_at timestamp")
    return spark.createDataFrame(rows, schema)


def _snap(spark, rows):
    return spark.createDataFrame(rows, "snapshot_date date, transaction_id string, amount decimal(18,2)")


def test_zone_imbalance_sums_to_zero(spark):
    df = spark.createDataFrame([(1, 2), (2, 1), (3, 3), (1, 3)], "PULocationID int, DOLocationID int")
    got = {r.zone_id: (r.pickups, r.dropoffs, r.net) for r in trips.zone_imbalance(df).collect()}
    assert got == {1: (2, 1, -1), 2: (1, 1, 0), 3: (1, 2, 1)}
    assert sum(v[2] for v in got.values()) == 0


def test_popular_routes_ties(spark):
    df = spark.createDataFrame([(5, 1), (4, 1), (5, 2), (4, 2), (None, 3)], "PULocationID int, DOLocationID int")
    got = [(r.kind, r.rank, r.pu_zone, r.do_zone, r.trips) for r in trips.popular_routes(df, k=2).collect()]
    assert ("pickup", 1, 4, None, 2) in got and ("pickup", 2, 5, None, 2) in got
    assert ("pair", 1, 4, 1, 1) in got and ("pair", 2, 4, 2, 1) in got
    assert ("dropoff", 1, None, 1, 2) in got
    assert sum(1 for g in got if g[0] == "dropoff") == 2


def test_trip_dimensions_null_code_is_zero(spark):
    df = spark.createDataFrame([(None, 1, 2), (9, None, 1)], "payment_type int, RatecodeID int, VendorID int")
    got = {(r.dimension, r.code, r.label) for r in trips.dimension_rows(df).collect()}
    assert ("payment", 0, None) in got and ("payment", 9, None) in got
    assert ("ratecode", 1, "Standard rate") in got and ("vendor", 2, "VeriFone Inc") in got


def test_column_names_with_spaces_survive(spark):
    df = spark.createDataFrame([(1.0, 2)], "`Adj Close` double, v int")
    out = relational.rename_columns(df, {"v": "w"})
    assert out.columns == ["Adj Close", "w"]
    assert cleaning.normalize_headers(spark.createDataFrame([(1, 2, 3)], "` a` int, `a\t` int, b int")).columns == ["a", "b"]


def test_top_k_counts_only_k(spark):
    df = spark.range(100).select(F.col("id").alias("v"))
    got = relational.top_k(df, [F.desc("v")], 3).collect()
    assert [(r.v, r["rank"]) for r in got] == [(99, 1), (98, 2), (97, 3)]


def test_filter_cast_and_materialize(spark):
    df = spark.createDataFrame([("1.0", "2021-01-01 00:00:00"), ("x", "2021-02-01 00:00:00")], "c string, t string")
    cast = relational.cast_columns(df, {"c": "int", "t": "timestamp_ntz"})
    assert [r.c for r in cast.collect()] == [1, None]
    window = relational.filter_time_range(cast, "t", "2021-01-15 00:00:00", None)
    assert window.count() == 1
    view = relational.materialize(window, "window_view", kind="view")
    assert relational.sql_over_views(spark, "SELECT count(*) AS n FROM w", w=view).first().n == 1
    both = relational.concat_batches([cast, cast])
    assert both.count() == 4


def test_reduce_by_key_matches_grouped_sums(spark):
    df = spark.createDataFrame([(1, 2.0, 1.0), (1, 3.0, None), (2, 1.0, 1.0)], "k int, a double, b double")
    got = {r.k: (r.a, r.b, r["count"]) for r in relational.reduce_by_key(df, ["k"], ["a", "b"]).collect()}
    assert got == {1: (5.0, 1.0, 2), 2: (1.0, 1.0, 1)}


def test_sequential_id_splits_a_hot_key(spark):
    rows = [(1, "same")] * 3000 + [(2, "other")] * 10  # a key holding almost every row
    df = spark.createDataFrame(rows, "k int, v string").repartition(6)
    got = relational.sequential_id(df, ["k"], "id").collect()
    assert sorted(r.id for r in got) == list(range(len(rows)))
    assert [r.k for r in sorted(got, key=lambda r: r.id)][-10:] == [2] * 10


def test_zone_activity_ties_go_to_the_earlier_hour(spark):
    at = [dt.datetime(2021, 6, 1, h, 5) for h in (9, 9, 17, 17, 3)]
    hire = spark.createDataFrame([(1, at[0]), (1, at[1]), (1, at[2]), (1, at[3]), (999, at[4]), (None, at[4])],
                                 "PULocationID bigint, pickup_datetime timestamp_ntz")
    zones = spark.createDataFrame([("1", "Bronx", "Zone A ", "Boro Zone")],
                                  "LocationID string, Borough string, Zone string, service_zone string")
    got = {r.zone_id: (r.zone_name, r.trips, r.busiest_hour) for r in trips.zone_activity(hire, zones).collect()}
    assert got == {1: ("Zone A ", 4, 9), 999: (None, 1, 3)}
