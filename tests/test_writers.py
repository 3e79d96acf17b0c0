"""Jobs that write: reports, lakes, table versions, published topics and history, checked on what they store."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from pyspark.sql import functions as F

from lakeworks.plans import cleaning, entities, loading, quality, retail, trips
from lakeworks.sources import files
from tests.conftest import same_rows


def test_revenue_report_job_replaces_output_and_appends_warehouse(spark, sf_small, scratch_dir):
    args = (f"{sf_small}/green_trips.parquet", f"{sf_small}/yellow_trips.parquet", f"{scratch_dir}/report")
    trips.write_revenue_report(spark, *args)
    report = trips.write_revenue_report(spark, *args, warehouse_table="revenue_case_wh")
    expected = trips.monthly_revenue_report(spark, sf_small)
    assert same_rows(report.collect(), expected.collect())[0]
    assert spark.table("revenue_case_wh").count() == expected.count()


def test_cli_entry_point(spark, sf_small, scratch_dir):
    trips.main(["--green", f"{sf_small}/green_trips.parquet", "--yellow", f"{sf_small}/yellow_trips.parquet",
                "--output", f"{scratch_dir}/cli"])
    assert spark.read.parquet(f"{scratch_dir}/cli").count() == trips.monthly_revenue_report(spark, sf_small).count()


def test_trip_load_counts_lake_and_rerun(spark, sf_small, scratch_dir):
    green = spark.read.parquet(f"{sf_small}/green_trips.parquet")
    yellow = spark.read.parquet(f"{sf_small}/yellow_trips.parquet")
    lake = f"{scratch_dir}/lake"
    counts = {r.service_type: (r.rows_before, r.rows_after) for r in
              loading.run_trip_load(spark, green, yellow, lake, "trip_load_case").collect()}
    assert counts["green"][0] == green.count() and counts["yellow"][0] == yellow.count()
    stored = files.read_partitioned(spark, lake)
    stored_rows = stored.count()
    assert stored_rows == counts["green"][1] + counts["yellow"][1]
    assert stored.where(F.col("passenger_count") == 0).count() == 0
    some = [f for f in os.listdir(lake) if f.startswith("service=")]
    assert sorted(some) == ["service=green", "service=yellow"]
    assert any(name.endswith(".gz.parquet") for _, _, names in os.walk(lake) for name in names)
    loading.run_trip_load(spark, green, yellow, lake, "trip_load_case")
    assert files.read_partitioned(spark, lake).count() == stored_rows


def test_star_schema_tables(spark, sf_small, scratch_dir):
    paths = trips.write_star_schema(spark, f"{sf_small}/yellow_trips.parquet", scratch_dir)
    assert spark.read.parquet(paths["fact"]).count() == spark.read.parquet(f"{sf_small}/yellow_trips.parquet").count()
    pay = {r.code: r.label for r in spark.read.parquet(paths["payment"]).collect()}
    assert pay.get(1) == "credit card"
    assert set(paths) == {"fact", "payment", "ratecode", "vendor"}


def test_retail_publish_writes_every_report(spark, sf_small, scratch_dir):
    paths = retail.publish_retail_reports(spark, f"{sf_small}/product_pages.parquet", scratch_dir)
    assert len(paths) == 9
    top = spark.read.option("header", True).csv(paths["highest_discounts"])
    assert top.count() == retail.highest_discounts(spark, sf_small).count()
    assert spark.read.parquet(paths["products"]).count() == retail.retail_reports(spark, sf_small).count()


def test_market_price_load_reports_duplicates(spark, sf_small, scratch_dir):
    report = cleaning.load_market_prices(spark, f"{sf_small}/market_prices.parquet", f"{scratch_dir}/csv")
    cleaned = cleaning.clean_market_prices(spark, sf_small).count()
    assert report["output_rows"] == cleaned
    assert report["duplicates_removed"] == report["input_rows"] - cleaned
    assert spark.read.option("header", True).csv(f"{scratch_dir}/csv").count() == cleaned


def test_visits_csv_and_failing_rows(spark, sf_small, scratch_dir):
    cleaning.write_visits_orders(spark, sf_small, f"{scratch_dir}/merged")
    assert spark.read.option("header", True).csv(f"{scratch_dir}/merged").count() == \
        cleaning.merge_visits_orders(spark, sf_small).count()
    quality.store_failing_rows(spark, sf_small, f"{scratch_dir}/failing")
    stored = spark.read.parquet(f"{scratch_dir}/failing")
    violations = quality.check_rows(spark, sf_small).agg(F.max("violations")).first()[0]
    assert stored.count() >= violations


def test_entity_tables(spark, sf_small, scratch_dir):
    paths = entities.write_entities(spark, f"{sf_small}/api_pages.parquet", scratch_dir)
    assert set(paths) == {"characters", "episodes", "locations", "appearances"}
    eps = spark.read.parquet(paths["episodes"])
    assert "characters" not in eps.columns and eps.count() > 0
    assert "residents" not in spark.read.parquet(paths["locations"]).columns


def test_lake_months_hold_few_files(spark, sf_medium, scratch_dir):
    """Rows are rebalanced on the folder keys before writing, so a month is not scattered over many files."""
    trips_ = loading.lake_rows(trips.combined_trips(spark, sf_medium))
    lake = loading.write_trip_lake(trips_, f"{scratch_dir}/lake")
    per_month = [len([f for f in names if f.endswith(".parquet")]) for _, _, names in os.walk(lake)
                 if any(f.endswith(".parquet") for f in names)]
    assert per_month and max(per_month) <= 2
    assert files.read_partitioned(spark, lake).count() == trips_.count()


def test_category_files_keep_text_and_survive_bad_numbers(spark, scratch_dir):
    """The products are made up for the test."""
    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/Tea %26 C+.csv", "w", newline="", encoding="utf-8") as f:
        f.write("ProductName,OriginalPrice,ApplicablePrice,Type,PercentageDiscount\n"
                '" Two\r\nlines, ""quoted"" \\",n/a,2.50,"",5.0\n,3.00,3.00,Ünit,\n,3.00,3.00,Ünit,\n')
    with open(f"{scratch_dir}/in/notes.txt", "w") as f:
        f.write("not a product file\n")
    got = [tuple(r) for r in retail.combine_category_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").collect()]
    price = decimal.Decimal
    plain = (None, price("3.00"), price("3.00"), "Ünit", None, "Tea & C+")
    assert sorted(got, key=str) == sorted([(' Two\r\nlines, "quoted" \\', None, price("2.50"), "", 5.0, "Tea & C+"), plain, plain], key=str)


def test_delivered_month_replaces_only_its_own_earlier_file(spark, sf_small, scratch_dir):
    some = files.read_table(spark, sf_small, "yellow_trips").where("passenger_count > 0").limit(3).checkpoint()

    def deliver(name, months):
        for month, rows in months.items():
            rows.write.parquet(f"{scratch_dir}/{name}/yellow/file_month={month}")
        counts = loading.replace_trip_files(spark, f"{scratch_dir}/{name}", f"{scratch_dir}/lake", "delivery_case", f"{scratch_dir}/table")
        stored = [{str(r[0]): r[1] for r in t.groupBy("file_month").count().collect()}
                  for t in (spark.table("delivery_case"), spark.read.parquet(f"{scratch_dir}/lake"))]
        assert stored[0] == stored[1]
        return stored[0], counts

    # All trips were picked up in the same few months, whatever file they come in.
    first, counts = deliver("a", {"2021-01-01": some, "2021-02-01": some, "2021-03-01": some})
    assert first == {"2021-01-01": 3, "2021-02-01": 3, "2021-03-01": 3} and counts.count() == 3
    again = {"2021-02-01": some.limit(1), "2021-03-01": some.limit(0)}
    assert deliver("b", again)[0] == deliver("c", again)[0] == {"2021-01-01": 3, "2021-02-01": 1}
