"""End-to-end jobs whose result SQL cannot state exactly: bounds, laws and restarts."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from lakeworks.operators import bars as bar_ops, duration, publishing, quality
from lakeworks.plans import bars, loading, publish, trips
from lakeworks.schemas import BROKER_MESSAGES, YELLOW_TRIPS
from lakeworks.sources import files


def test_distinct_routes_estimate_within_five_percent(spark, sf_medium):
    got = {r.month: (r.trips, r.distinct_routes_estimate)
           for r in trips.approx_distinct_routes_by_month(spark, sf_medium).collect()}
    exact = trips.combined_trips(spark, sf_medium).groupBy(F.date_trunc("month", "pickup_datetime").alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("PULocationID", "DOLocationID").alias("d")).collect()
    assert len(exact) == len(got)
    for r in exact:
        n, est = got[r.m]
        assert n == r.n
        assert abs(est - r.d) <= 0.05 * r.d


def test_distance_quantiles_rank_within_one_percent(spark, sf_small):
    got = {r.zone_id: r for r in trips.approx_trip_distance_quantiles(spark, sf_small).collect()}
    rows = spark.read.parquet(f"{sf_small}/yellow_trips.parquet").select("PULocationID", "trip_distance").collect()
    by_zone = {}
    for z, d in rows:
        by_zone.setdefault(z, []).append(d)
    for z, values in by_zone.items():
        values.sort()
        n = len(values)
        assert got[z].trips == n
        for q, v in ((0.5, got[z].p50), (0.95, got[z].p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_resample_laws(spark, sf_small):
    a = bars.resample_bars(spark, sf_small, n=300, seed=3).orderBy("draw").collect()
    b = bars.resample_bars(spark, sf_small, n=300, seed=3).orderBy("draw").collect()
    c = bars.resample_bars(spark, sf_small, n=300, seed=4).orderBy("draw").collect()
    assert [r.draw for r in a] == list(range(300))
    assert a == b and a != c
    every = {tuple(r) for r in bars.bars(spark, sf_small).select(*bar_ops.BAR_COLUMNS).collect()}
    assert all(tuple(r)[1:] in every for r in a)


def test_resample_is_uniform(spark, sf_small):
    n_bars = bars.bars(spark, sf_small).count()
    draws = 200 * n_bars
    got = bars.resample_bars(spark, sf_small, n=draws, seed=1).groupBy("symbol", "Date").count().collect()
    assert len(got) == n_bars
    assert all(abs(r["count"] - 200) < 6 * math.sqrt(200) for r in got)


def test_duration_model_beats_median_by_the_law(spark, sf_medium):
    out = trips.predict_trip_duration(spark, sf_medium)
    scored = out.count()
    later = spark.read.parquet(f"{sf_medium}/yellow_trips.parquet").where(
        F.col("tpep_pickup_datetime") >= F.lit("2021-07-01 00:00:00").cast("timestamp_ntz")).count()
    assert scored == later
    assert out.where(F.col("predicted_minutes").isNull()).count() == 0
    y = spark.read.parquet(f"{sf_medium}/yellow_trips.parquet")
    minutes = (F.unix_micros(F.col("tpep_dropoff_datetime").cast("timestamp"))
               - F.unix_micros(F.col("tpep_pickup_datetime").cast("timestamp"))) / 6e7
    median = y.where((F.col("tpep_pickup_datetime") < F.lit("2021-07-01 00:00:00").cast("timestamp_ntz"))
                     & minutes.between(1, 180)).select(F.percentile(minutes, 0.5)).first()[0]
    ok = out.where(F.col("actual_minutes").between(1, 180))
    mae = ok.select(F.avg(F.abs(F.col("actual_minutes") - F.col("predicted_minutes")))).first()[0]
    base = ok.select(F.avg(F.abs(F.col("actual_minutes") - F.lit(median)))).first()[0]
    assert mae <= 0.8 * base


def test_training_tasks_stay_small_as_trips_grow(spark):
    rows = spark.range(0, 1000, 1, 2)
    dealt = duration.in_small_tasks(rows, most=100)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 110
    assert sorted(r.id for r in dealt.collect()) == list(range(1000))
    assert duration.in_small_tasks(rows, most=500) is rows


def test_saved_duration_model_is_reused(spark, sf_small, scratch_dir):
    path = f"{scratch_dir}/model"
    first = trips.predict_trip_duration(spark, sf_small, model_path=path).collect()
    assert os.path.isdir(path)
    again = trips.predict_trip_duration(spark, sf_small, model_path=path).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)


def test_audit_failure_keeps_previous_version(spark, scratch_dir):
    good = spark.createDataFrame([(1, 10.0)], "PULocationID int, total_amount double")
    bad = spark.createDataFrame([(999, -1.0)], "PULocationID int, total_amount double")
    audits = [quality.Audit("zone", "count_if(PULocationID > 265) = 0"), quality.Audit("rows", "count(1) >= 1")]
    table = "audit_case_table"
    assert publishing.write_audit_publish(spark, good, table, f"{scratch_dir}/v", audits, f"{scratch_dir}/log")
    assert not publishing.write_audit_publish(spark, bad, table, f"{scratch_dir}/v", audits, f"{scratch_dir}/log")
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, 10.0)]
    log = spark.read.parquet(f"{scratch_dir}/log")
    assert log.count() == 4 and log.where(~F.col("passed")).count() == 1


def test_signal_only_when_audit_passes(spark, scratch_dir):
    bad = spark.createDataFrame([(None, 1)], "tpep_pickup_datetime timestamp_ntz, PULocationID int")
    ok = publishing.publish_with_signal(spark, bad, "signal_case_table", f"{scratch_dir}/pub",
                                        [quality.Audit("pickup", "count_if(tpep_pickup_datetime IS NULL) = 0")],
                                        f"{scratch_dir}/signals")
    assert not ok
    assert spark.table("signal_case_table").count() == 1
    assert not os.path.exists(f"{scratch_dir}/signals")


def test_incremental_load_laws(spark, sf_small, scratch_dir):
    yellow = spark.read.schema(YELLOW_TRIPS).parquet(f"{sf_small}/yellow_trips.parquet")
    batches = publish.month_batches(yellow, "tpep_pickup_datetime")
    table, loc = "incremental_case_table", f"{scratch_dir}/target"
    assert publishing.incremental_load(spark, batches[0][1], table, loc, "tpep_pickup_datetime")
    for _, b in batches[1:4]:
        assert not publishing.incremental_load(spark, b, table, loc, "tpep_pickup_datetime")
    before = spark.table(table).count()
    publishing.incremental_load(spark, batches[3][1], table, loc, "tpep_pickup_datetime")
    assert spark.table(table).count() == before
    expected = sum(b.count() for _, b in batches[:4])
    assert before == expected
    publishing.incremental_load(spark, batches[0][1], table, f"{scratch_dir}/full", "tpep_pickup_datetime",
                                full_refresh=True)
    assert spark.table(table).count() == batches[0][1].count()


def test_csv_round_trip_odd_inputs(spark, scratch_dir):
    schema = "a int, t timestamp_ntz, s string, d double"
    os.makedirs(f"{scratch_dir}/empty")
    open(f"{scratch_dir}/empty/part.csv", "w").close()
    empty = files.read_csv_typed(spark, f"{scratch_dir}/empty", spark.createDataFrame([], schema).schema)
    assert empty.count() == 0 and empty.columns == ["a", "t", "s", "d"]
    with open(f"{scratch_dir}/bad.csv", "w") as fh:
        fh.write("a,t,s,d\nx,2020-01-01 00:00:00,ok,1.5\n2,not a time,,oops\n3,2020-01-01 00:00:00.25,\"\",2\n")
    rows = files.read_csv_typed(spark, f"{scratch_dir}/bad.csv", spark.createDataFrame([], schema).schema).collect()
    assert rows[0].a is None and rows[0].s == "ok"
    assert rows[1].t is None and rows[1].d is None and rows[1].s is None
    assert rows[2].t == dt.datetime(2020, 1, 1, 0, 0, 0, 250000)
    df = spark.createDataFrame([(1, dt.datetime(2020, 1, 1, 1, 2, 3), None, 0.1)], schema)
    loading.write_trip_csv(df, f"{scratch_dir}/gz", codec="gzip")
    assert any(f.endswith(".gz") for f in os.listdir(f"{scratch_dir}/gz"))
    assert [tuple(r) for r in files.read_csv_typed(spark, f"{scratch_dir}/gz", df.schema).collect()] == \
        [tuple(r) for r in df.collect()]
    text = spark.read.option("header", True).csv(f"{scratch_dir}/gz")
    assert text.count() == 1 and len(text.columns) == 4


def test_csv_cells_keep_line_breaks_quotes_and_white_space(spark, scratch_dir):
    texts = ["a\nb", "a\r\nb", "a\rb", "\r", 'say "x"', '"', "\\", 'end\\"', ", ,", " lead and trail ", "", None, "#", "\t", "é\u2028"]
    rows = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "n int, first string, last string")
    loading.write_trip_csv(rows, f"{scratch_dir}/csv")
    loading.check_text(spark, f"{scratch_dir}/csv", rows)
    assert sorted(map(tuple, files.read_csv_typed(spark, f"{scratch_dir}/csv", rows.schema).collect())) == sorted(map(tuple, rows.collect()))
    with pytest.raises(ValueError):
        loading.check_text(spark, f"{scratch_dir}/csv", rows.limit(3))


def test_schema_inference_report(spark, sf_small, scratch_dir):
    green = spark.read.parquet(f"{sf_small}/green_trips.parquet")
    path = loading.write_trip_csv(green, f"{scratch_dir}/green")
    report, ddl = loading.infer_csv_schema(spark, path)
    types = {r.column_name: r.inferred_type for r in report.collect()}
    assert types["VendorID"] == "int" and types["trip_distance"] == "double"
    assert types["store_and_fwd_flag"] == "string" and types["ehail_fee"] == "string"
    assert types["lpep_pickup_datetime"].startswith("timestamp")
    assert [r.position for r in report.orderBy("position").collect()] == list(range(1, len(green.columns) + 1))
    assert "VendorID INT" in ddl


def _write_messages(spark, folder, rows):
    data = [("rides_csv", 0, o, None, bytearray(v), dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)) for o, v in rows]
    spark.createDataFrame(data, BROKER_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def _json_ride(spark, folder, offset, at):
    # A made-up JSON ride message stamped with broker time ``at``.
    data = [("rides_json", 0, offset, bytearray(b"1"), bytearray(b'{"vendorId":1,"total_amount":5.0}'), at)]
    spark.createDataFrame(data, BROKER_MESSAGES).coalesce(1).write.mode("append").parquet(folder)
