"""Exports of bounded files."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeworks.plans import loading
from lakeworks.schemas import HIRE_TRIPS


def test_hire_export_fills_its_files_and_reads_back(spark, sf_small, scratch_dir):
    trips = spark.read.schema(HIRE_TRIPS).parquet(f"{sf_small}/hire_trips.parquet")
    odd = trips.limit(2).withColumns({"SR_Flag": F.lit(""), "Affiliated_base_number": F.lit(' "a"\n, ')})
    trips = trips.union(odd).union(odd)
    report = loading.write_hire_export(trips, f"{scratch_dir}/export", rows=40).collect()
    sizes = {r.month: r.trips for r in trips.groupBy(F.trunc("pickup_datetime", "month").alias("month")).agg(F.count(F.lit(1)).alias("trips")).collect()}
    assert {r.month: (r.trips, r.files) for r in report} == {m: (n, -(-n // 40)) for m, n in sizes.items()}
    back = loading.read_hire_export(spark, f"{scratch_dir}/export")
    per_file = back.groupBy("month", "_metadata.file_path").count().collect()
    assert all(sum(r["count"] < 40 for r in per_file if r.month == m) <= 1 for m in sizes)
    assert max(r["count"] for r in per_file) <= 40
    assert sorted(map(str, back.drop("month").collect())) == sorted(map(str, trips.collect()))
