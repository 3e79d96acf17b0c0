"""Trip reports over the green, yellow and for-hire trip tables.

Each public job takes a session and the folder holding the input tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame. SQL constants
beside a job state the same result in plain SQL over the raw tables; the
test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeworks.functions.codes import PAYMENT_LABELS
from lakeworks.functions.time import truncate
from lakeworks.operators import trips as ops
from lakeworks.operators.relational import group_minimum as attach_group_minimum
from lakeworks.session import prepare
from lakeworks.sources.files import path_exists, read_table


def _green(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "green_trips")


def _yellow(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "yellow_trips")


def _hire(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hire_trips")


def combined_trips(spark: SparkSession, root: str) -> DataFrame:
    """Green and yellow trips on their shared columns, tagged ``service_type``."""
    prepare(spark)
    return ops.combine_services(_green(spark, root), _yellow(spark, root))


_TRIPS_CTE = """
WITH trips AS (
  SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
         store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         payment_type, congestion_surcharge, 'green' AS service_type
  FROM green_trips
  UNION ALL
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         payment_type, congestion_surcharge, 'yellow'
  FROM yellow_trips
)
"""


# --- monthly revenue ---------------------------------------------------------

def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per pickup zone, month and service over green and yellow trips (not stored)."""
    return ops.monthly_revenue(combined_trips(spark, root))


def monthly_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """The monthly revenue report, written as Parquet to a fresh report folder and read back from it."""
    from lakeworks.session import run_dir

    return write_revenue_report(spark, f"{root}/green_trips.parquet", f"{root}/yellow_trips.parquet",
                                f"{run_dir(spark, 'monthly-revenue')}/report")


MONTHLY_REVENUE_SQL = _TRIPS_CTE + """
SELECT PULocationID AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
       SUM(fare_amount) AS revenue_monthly_fare, SUM(extra) AS revenue_monthly_extra,
       SUM(mta_tax) AS revenue_monthly_mta_tax, SUM(tip_amount) AS revenue_monthly_tip_amount,
       SUM(tolls_amount) AS revenue_monthly_tolls_amount,
       SUM(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       SUM(total_amount) AS revenue_monthly_total_amount,
       SUM(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
       AVG(passenger_count) AS avg_monthly_passenger_count, AVG(trip_distance) AS avg_monthly_trip_distance
FROM trips GROUP BY 1, 2, 3
"""


def write_revenue_report(spark: SparkSession, green: str, yellow: str, output: str,
                         warehouse_table: str | None = None, warehouse_format: str | None = None,
                         warehouse_options: dict | None = None) -> DataFrame:
    """The batch report job: read both services, write the report as Parquet at ``output``.

    Earlier output at ``output`` is replaced. The report is written once and
    read back, so an optional warehouse append does not recompute it.
    """
    from lakeworks.sources.sinks import warehouse_append, write_parquet

    prepare(spark)
    trips = ops.combine_services(spark.read.parquet(green), spark.read.parquet(yellow))
    write_parquet(ops.monthly_revenue(trips), output, mode="overwrite")
    spark.catalog.refreshByPath(output)
    report = spark.read.parquet(output)
    if warehouse_table:
        warehouse_append(report, warehouse_table, warehouse_format, warehouse_options)
    return report


def main(argv: list[str] | None = None) -> None:
    """``python -m lakeworks.plans.trips --green G --yellow Y --output O [--table T]``"""
    import argparse

    from lakeworks.session import build_session

    p = argparse.ArgumentParser(description="Monthly revenue report over green and yellow trips")
    p.add_argument("--green", required=True)
    p.add_argument("--yellow", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--table", default=None, help="also append the report to this warehouse table")
    p.add_argument("--format", default=None, help="connector format of the warehouse table")
    args = p.parse_args(argv)
    spark = build_session("monthly-revenue-report")
    write_revenue_report(spark, args.green, args.yellow, args.output, args.table, args.format)


# --- hourly zone revenue -----------------------------------------------------

def hourly_service_revenue(spark: SparkSession, root: str, since: str = "2020-01-01 00:00:00") -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    green = ops.hourly_zone_revenue(ops.align_service(_green(spark, root)), since=since)
    yellow = ops.hourly_zone_revenue(ops.align_service(_yellow(spark, root)), since=since)
    return green, yellow


def zone_revenue_comparison(spark: SparkSession, root: str, intermediate_dir: str | None = None,
                            keep_intermediates: bool = True) -> DataFrame:
    """Hourly revenue and trips of both services side by side per pickup zone, with zone names.

    Each service's hourly aggregate is stored as a reusable table (under
    ``intermediate_dir``, or a fresh folder of the shared storage) and the
    comparison is built from the stored copies.
    """
    green, yellow = hourly_service_revenue(spark, root)
    if keep_intermediates:
        from lakeworks.session import run_dir

        intermediate_dir = intermediate_dir or run_dir(spark, "hourly-revenue")
        green.write.mode("overwrite").parquet(f"{intermediate_dir}/green_hourly")
        yellow.write.mode("overwrite").parquet(f"{intermediate_dir}/yellow_hourly")
        green = spark.read.parquet(f"{intermediate_dir}/green_hourly")
        yellow = spark.read.parquet(f"{intermediate_dir}/yellow_hourly")
    return ops.zone_revenue_comparison(green, yellow, read_table(spark, root, "zones"))


ZONE_REVENUE_COMPARISON_SQL = """
WITH g AS (
  SELECT date_trunc('hour', lpep_pickup_datetime) AS hour, PULocationID AS zone,
         SUM(total_amount) AS amount, COUNT(*) AS trips
  FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2),
y AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, PULocationID AS zone,
         SUM(total_amount) AS amount, COUNT(*) AS trips
  FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2),
b AS (
  SELECT COALESCE(g.hour, y.hour) AS hour, COALESCE(g.zone, y.zone) AS zone,
         g.amount AS green_amount, g.trips AS green_trips, y.amount AS yellow_amount, y.trips AS yellow_trips
  FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone)
SELECT b.hour, CAST(b.zone AS INTEGER) AS zone_id, z.Zone AS zone_name, z.Borough AS borough,
       green_amount, green_trips, yellow_amount, yellow_trips
FROM b JOIN zones z ON b.zone = TRY_CAST(z.LocationID AS INTEGER)
"""


# --- trip counts and extremes ------------------------------------------------

def trips_per_service(spark: SparkSession, root: str) -> DataFrame:
    """Number of trips per service across green and yellow trips."""
    prepare(spark)
    return ops.service_counts(_green(spark, root), _yellow(spark, root))


TRIPS_PER_SERVICE_SQL = """
SELECT 'green' AS service_type, COUNT(*) AS trips FROM green_trips
UNION ALL SELECT 'yellow', COUNT(*) FROM yellow_trips
"""


def same_day_trips(spark: SparkSession, root: str, day: str = "2021-01-15") -> DataFrame:
    """Green trips that both start and end on ``day``."""
    prepare(spark)
    return ops.same_day_trips(_green(spark, root), "lpep_pickup_datetime", "lpep_dropoff_datetime", day)


SAME_DAY_TRIPS_SQL = """
SELECT DATE '2021-01-15' AS day, COUNT(*) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2021-01-15' AND lpep_pickup_datetime < TIMESTAMP '2021-01-16'
  AND lpep_dropoff_datetime >= TIMESTAMP '2021-01-15' AND lpep_dropoff_datetime < TIMESTAMP '2021-01-16'
"""


def daily_max_distance(spark: SparkSession, root: str) -> DataFrame:
    """Longest trip distance per pickup date of green trips, largest first."""
    prepare(spark)
    return ops.daily_max_distance(_green(spark, root), "lpep_pickup_datetime")


DAILY_MAX_DISTANCE_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, MAX(trip_distance) AS max_distance
FROM green_trips GROUP BY 1 ORDER BY max_distance DESC NULLS LAST, pickup_date
"""


def longest_trip_hours(spark: SparkSession, root: str) -> DataFrame:
    """Duration in hours of the longest for-hire trip."""
    prepare(spark)
    return ops.longest_trip_hours(_hire(spark, root))


LONGEST_TRIP_HOURS_SQL = """
SELECT MAX(date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1e6 / 3600) AS longest_hours
FROM hire_trips WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
"""


def busiest_pickup_zone(spark: SparkSession, root: str) -> DataFrame:
    """Name of the zone where most for-hire trips start."""
    prepare(spark)
    return ops.busiest_zone(_hire(spark, root), read_table(spark, root, "zones"))


BUSIEST_PICKUP_ZONE_SQL = """
SELECT CAST(h.PULocationID AS BIGINT) AS zone_id, z.Zone AS zone_name, COUNT(*) AS trips
FROM hire_trips h JOIN zones z ON h.PULocationID = TRY_CAST(z.LocationID AS BIGINT)
GROUP BY 1, 2 ORDER BY trips DESC, zone_id LIMIT 1
"""


def hire_trips_on_day(spark: SparkSession, root: str, day: str = "2021-06-15") -> DataFrame:
    """For-hire trips that start on ``day``."""
    prepare(spark)
    return ops.trips_on_day(_hire(spark, root), "pickup_datetime", day)


HIRE_TRIPS_ON_DAY_SQL = """
SELECT DATE '2021-06-15' AS day, COUNT(*) AS trips FROM hire_trips
WHERE pickup_datetime >= TIMESTAMP '2021-06-15' AND pickup_datetime < TIMESTAMP '2021-06-16'
"""


def base_codes(spark: SparkSession, root: str) -> DataFrame:
    """A short code for each dispatching base and its trip count."""
    prepare(spark)
    return ops.base_codes(_hire(spark, root))


BASE_CODES_SQL = """
WITH c AS (SELECT dispatching_base_num, COUNT(*) AS trips FROM hire_trips GROUP BY 1),
n AS (SELECT *, CASE WHEN regexp_full_match(substr(dispatching_base_num, 2), '[0-9]+')
                     THEN TRY_CAST(substr(dispatching_base_num, 2) AS BIGINT) END AS n FROM c)
SELECT dispatching_base_num,
       CASE WHEN n IS NOT NULL THEN
         (CASE WHEN n % 7 = 0 THEN 's' WHEN n % 3 = 0 THEN 'a' ELSE 'e' END) || '/' ||
         lpad(lower(printf('%x', n)), CAST(greatest(3, length(printf('%x', n))) AS INTEGER), '0') END AS base_code,
       trips
FROM n
"""


# --- demand and routes -------------------------------------------------------

def demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Trip counts by pickup hour, weekday and month across green and yellow trips."""
    return ops.demand_profile(combined_trips(spark, root))


DEMAND_PROFILE_SQL = _TRIPS_CTE + """
SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday,
       CAST(month(pickup_datetime) AS INTEGER) AS month, COUNT(*) AS trips
FROM trips GROUP BY 1, 2, 3
"""


def popular_routes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The most common pickup zones, drop-off zones and pickup to drop-off pairs."""
    return ops.popular_routes(combined_trips(spark, root), k)


POPULAR_ROUTES_SQL = _TRIPS_CTE + """
, p AS (SELECT PULocationID AS z, COUNT(*) AS trips FROM trips WHERE PULocationID IS NOT NULL GROUP BY 1),
d AS (SELECT DOLocationID AS z, COUNT(*) AS trips FROM trips WHERE DOLocationID IS NOT NULL GROUP BY 1),
r AS (SELECT PULocationID AS pu, DOLocationID AS dz, COUNT(*) AS trips FROM trips
      WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT 'pickup' AS kind, CAST(row_number() OVER (ORDER BY trips DESC, z) AS INTEGER) AS rank,
         CAST(z AS INTEGER) AS pu_zone, CAST(NULL AS INTEGER) AS do_zone, trips FROM p
  UNION ALL
  SELECT 'dropoff', CAST(row_number() OVER (ORDER BY trips DESC, z) AS INTEGER), NULL, CAST(z AS INTEGER), trips FROM d
  UNION ALL
  SELECT 'pair', CAST(row_number() OVER (ORDER BY trips DESC, pu, dz) AS INTEGER), CAST(pu AS INTEGER),
         CAST(dz AS INTEGER), trips FROM r)
SELECT * FROM ranked WHERE rank <= 10
"""


def zone_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Drop-offs minus pickups per zone."""
    return ops.zone_imbalance(combined_trips(spark, root))


ZONE_IMBALANCE_SQL = _TRIPS_CTE + """
, e AS (SELECT PULocationID AS zone_id, 1 AS pickups, 0 AS dropoffs FROM trips
        UNION ALL SELECT DOLocationID, 0, 1 FROM trips)
SELECT CAST(zone_id AS INTEGER) AS zone_id, CAST(SUM(pickups) AS BIGINT) AS pickups,
       CAST(SUM(dropoffs) AS BIGINT) AS dropoffs, CAST(SUM(dropoffs) - SUM(pickups) AS BIGINT) AS net
FROM e WHERE zone_id IS NOT NULL GROUP BY 1
"""


def approx_distinct_routes_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct pickup to drop-off pairs per month."""
    return ops.approx_distinct_routes_by_month(combined_trips(spark, root))


def approx_trip_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of distance per pickup zone of yellow trips."""
    prepare(spark)
    return ops.distance_quantiles(_yellow(spark, root))


# --- per-row enrichment and grouped counts over yellow trips ----------------

YELLOW_COLUMNS_SQL = """VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
  RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
  tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge"""


def group_minimum(spark: SparkSession, root: str) -> DataFrame:
    """Every yellow trip with the lowest fare of its pickup zone."""
    prepare(spark)
    return attach_group_minimum(_yellow(spark, root), ["PULocationID"], "fare_amount", "zone_min_fare")


GROUP_MINIMUM_SQL = f"""
SELECT {YELLOW_COLUMNS_SQL}, MIN(fare_amount) OVER (PARTITION BY PULocationID) AS zone_min_fare
FROM yellow_trips
"""


def conditional_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup zone under several conditions in one pass."""
    prepare(spark)
    return ops.conditional_counts(_yellow(spark, root))


CONDITIONAL_COUNTS_SQL = """
SELECT PULocationID AS zone_id, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE payment_type = 1) AS card_trips,
       COUNT(*) FILTER (WHERE payment_type = 2) AS cash_trips,
       COUNT(*) FILTER (WHERE trip_distance > 10) AS long_trips,
       COUNT(*) FILTER (WHERE total_amount < 0) AS refund_trips
FROM yellow_trips GROUP BY 1
"""


def payment_lookup(spark: SparkSession) -> DataFrame:
    """The payment-type lookup table: six fixed rows."""
    return spark.createDataFrame(sorted(PAYMENT_LABELS.items()), "payment_type int, payment_label string")


def label_from_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every yellow trip with its payment label from a lookup table."""
    prepare(spark)
    yellow = _yellow(spark, root)
    lookup = payment_lookup(spark)
    # The lookup is a six-row literal table, so broadcasting it is bounded.
    return yellow.join(F.broadcast(lookup), "payment_type", "left").select(*yellow.columns, "payment_label")


LABEL_FROM_LOOKUP_SQL = f"""
WITH lookup(payment_type, payment_label) AS (VALUES (1, 'credit card'), (2, 'cash'), (3, 'no charge'),
  (4, 'dispute'), (5, 'unknown'), (6, 'voided trip'))
SELECT {YELLOW_COLUMNS_SQL.replace('payment_type', 'y.payment_type')}, l.payment_label
FROM yellow_trips y LEFT JOIN lookup l ON y.payment_type = l.payment_type
"""


def rounded_mean_of_sum(spark: SparkSession, root: str) -> DataFrame:
    """Mean of fare plus tip per payment type, rounded to cents."""
    prepare(spark)
    return ops.rounded_mean_of_sum(_yellow(spark, root), ["payment_type"], "fare_amount", "tip_amount",
                                   "mean_fare_tip")


ROUNDED_MEAN_OF_SUM_SQL = """
SELECT payment_type, ROUND(AVG(fare_amount + tip_amount), 2) AS mean_fare_tip FROM yellow_trips GROUP BY 1
"""


def trip_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Payment, rate-code and vendor dimension rows derived from yellow trips (not stored)."""
    prepare(spark)
    return ops.dimension_rows(_yellow(spark, root))


def trip_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """The star schema job: the fact table and one table per dimension written, the dimension rows read back."""
    from functools import reduce

    from lakeworks.session import run_dir

    prepare(spark)
    paths = write_star_schema(spark, f"{root}/yellow_trips.parquet", run_dir(spark, "star-schema"))
    dims = [spark.read.parquet(paths[name]).select(F.lit(name).alias("dimension"), "code", "label")
            for name, _, _ in ops.DIMENSIONS]
    return reduce(lambda a, b: a.unionByName(b), dims)


TRIP_STAR_SCHEMA_SQL = """
WITH codes AS (
  SELECT DISTINCT 'payment' AS dimension, CAST(COALESCE(payment_type, 0) AS INTEGER) AS code FROM yellow_trips
  UNION SELECT DISTINCT 'ratecode', CAST(COALESCE(RatecodeID, 0) AS INTEGER) FROM yellow_trips
  UNION SELECT DISTINCT 'vendor', CAST(COALESCE(VendorID, 0) AS INTEGER) FROM yellow_trips),
labels(dimension, code, label) AS (VALUES
  ('payment', 1, 'credit card'), ('payment', 2, 'cash'), ('payment', 3, 'no charge'),
  ('payment', 4, 'dispute'), ('payment', 5, 'unknown'), ('payment', 6, 'voided trip'),
  ('ratecode', 1, 'Standard rate'), ('ratecode', 2, 'JFK'), ('ratecode', 3, 'Newark'),
  ('ratecode', 4, 'Nassau or Westchester'), ('ratecode', 5, 'Negotiated fare'), ('ratecode', 6, 'Group ride'),
  ('vendor', 1, 'Creative Mobile Technologies'), ('vendor', 2, 'VeriFone Inc'))
SELECT c.dimension, c.code, l.label FROM codes c LEFT JOIN labels l USING (dimension, code)
"""


def predict_trip_duration(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Trip duration learnt from yellow trips before July 2021 and predicted for every later trip.

    Without ``model_path`` the model is fitted and saved under a fresh folder
    of the shared storage; with one, a saved model there is reused.
    """
    from lakeworks.operators.duration import predict_durations
    from lakeworks.session import run_dir

    prepare(spark)
    path = model_path or f"{run_dir(spark, 'duration-model')}/model"
    return predict_durations(_yellow(spark, root), model_path=path)


def unusual_fares(spark: SparkSession, root: str, since: str = "2021-07-01 00:00:00", model: str | None = None) -> DataFrame:
    """Yellow trips from ``since`` on, with those flagged that were charged far above or below what such a trip usually costs.

    The usual charges are learned from earlier trips and saved. With the
    folder of a saved ``model``, trips are judged without learning again.
    """
    from lakeworks.operators.fares import fit_fares, judge_fares
    from lakeworks.session import run_dir

    prepare(spark)
    start = F.lit(since).cast("timestamp_ntz")
    folder = model or f"{run_dir(spark, 'fare-model')}/model"
    if not path_exists(spark, f"{folder}/limit/_SUCCESS"):
        fit_fares(_yellow(spark, root).where((F.col("tpep_pickup_datetime") < start) & (F.col("total_amount") > 0)), folder)
    return judge_fares(_yellow(spark, root).where(F.col("tpep_pickup_datetime") >= start), folder)


def write_star_schema(spark: SparkSession, yellow_path: str, out_dir: str) -> dict[str, str]:
    """Write the fact table (every yellow trip, unchanged) and one table per dimension."""
    prepare(spark)
    yellow = spark.read.parquet(yellow_path)
    paths = {"fact": f"{out_dir}/trip_fact"}
    yellow.write.mode("overwrite").parquet(paths["fact"])
    dims = ops.dimension_rows(spark.read.parquet(paths["fact"])).checkpoint(eager=True)
    for name, _, _ in ops.DIMENSIONS:
        paths[name] = f"{out_dir}/{name}_dim"
        dims.where(F.col("dimension") == name).select("code", "label").write.mode("overwrite").parquet(paths[name])
    return paths


if __name__ == "__main__":
    main()


def hourly_zone_revenue(spark: SparkSession, root: str, since: str = "2020-01-01 00:00:00") -> DataFrame:
    """Revenue and trips per pickup hour, zone and service from ``since`` on."""
    trips_ = combined_trips(spark, root).where(F.col("pickup_datetime") >= F.lit(since).cast("timestamp_ntz"))
    return trips_.groupBy(truncate("hour", "pickup_datetime").alias("hour"), F.col("PULocationID").alias("zone"),
                          "service_type").agg(F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("trips"))


HOURLY_ZONE_REVENUE_SQL = _TRIPS_CTE + """
SELECT date_trunc('hour', pickup_datetime) AS hour, PULocationID AS zone, service_type,
       SUM(total_amount) AS amount, COUNT(*) AS trips
FROM trips WHERE pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2, 3
"""


def hire_zone_activity(spark: SparkSession, root: str) -> DataFrame:
    """For-hire dispatches per pickup zone with the zone's busiest hour of day and its names."""
    prepare(spark)
    return ops.zone_activity(_hire(spark, root), read_table(spark, root, "zones"))


HIRE_ZONE_ACTIVITY_SQL = """
WITH h AS (
  SELECT PULocationID AS zone_id, hour(pickup_datetime) AS hour, COUNT(*) AS n
  FROM hire_trips WHERE PULocationID IS NOT NULL GROUP BY 1, 2),
z AS (
  SELECT zone_id, SUM(n) AS trips,
         arg_max_null(hour, (n, -COALESCE(hour, 99))) AS busiest_hour
  FROM h GROUP BY 1)
SELECT CAST(z.zone_id AS BIGINT) AS zone_id, l.Zone AS zone_name, l.Borough AS borough, CAST(trips AS BIGINT) AS trips,
       CAST(busiest_hour AS INTEGER) AS busiest_hour
FROM z LEFT JOIN zones l ON z.zone_id = TRY_CAST(l.LocationID AS BIGINT)
"""


# --- year on year --------------------------------------------------------------

def yearly_trip_change(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips of each service against the same month a year before."""
    prepare(spark)
    pickups = {"green": ("green_trips", "lpep_pickup_datetime"), "yellow": ("yellow_trips", "tpep_pickup_datetime"),
               "hire": ("hire_trips", "pickup_datetime")}
    parts = [read_table(spark, root, name).where(F.col(ts).isNotNull())
             .groupBy(F.lit(service).alias("service_type"), truncate("month", ts).cast("date").alias("month"))
             .agg(F.count(F.lit(1)).alias("trips")) for service, (name, ts) in pickups.items()]
    months = parts[0].unionByName(parts[1]).unionByName(parts[2])
    before = months.select("service_type", F.add_months("month", 12).alias("month"), F.col("trips").alias("trips_year_before"))
    return months.join(before, ["service_type", "month"], "left").withColumn("change", F.col("trips") / F.col("trips_year_before") - 1)


YEARLY_TRIP_CHANGE_SQL = """
WITH t AS (
  SELECT 'green' AS service_type, lpep_pickup_datetime AS ts FROM green_trips
  UNION ALL SELECT 'yellow', tpep_pickup_datetime FROM yellow_trips
  UNION ALL SELECT 'hire', pickup_datetime FROM hire_trips),
m AS (SELECT service_type, CAST(date_trunc('month', ts) AS DATE) AS month, COUNT(*) AS trips FROM t WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT m.service_type, m.month, m.trips, b.trips AS trips_year_before, m.trips / b.trips - 1 AS change
FROM m LEFT JOIN m b ON b.service_type = m.service_type AND b.month = m.month - INTERVAL 1 YEAR
"""
