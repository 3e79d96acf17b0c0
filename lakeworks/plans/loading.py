"""Loading jobs: CSV round trips, schema inference, the trip lake, file ingestion and trip loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from lakeworks.operators import trips as trip_ops
from lakeworks.operators.cleaning import normalize_headers
from lakeworks.operators.relational import rebalance_for_write
from lakeworks.schemas import GREEN_TRIPS, HIRE_TRIPS, YELLOW_TRIPS, ZONES
from lakeworks.session import prepare, run_dir, run_tag
from lakeworks.sources import files
from lakeworks.sources.sinks import warehouse_append, write_full_files
from lakeworks.streaming.jobs import ingest_files


def times_as_text(df: DataFrame) -> DataFrame:
    """Times as ``yyyy-MM-dd HH:mm:ss`` text, with the fraction of a second only where there is one."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        out.append(c.cast("string").alias(f.name) if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)) else c)
    return df.select(*out)


def write_trip_csv(df: DataFrame, out: str, codec: str | None = None) -> str:
    """CSV with a header, columns in declared order, null as an empty field."""
    times_as_text(df).write.mode("overwrite").options(**files.EXACT_WRITE).option("compression", codec or "none").csv(out)
    return out


def csv_typed_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips written as CSV with a header, then read back against the declared schema.

    The files are first read as text: a line that was split or lost would
    show in the number of rows, and stops the job.
    """
    prepare(spark)
    trips = files.read_table(spark, root, "yellow_trips", YELLOW_TRIPS)
    out = write_trip_csv(trips, f"{run_dir(spark, 'trip-csv')}/yellow")
    check_text(spark, out, trips)
    return files.read_csv_typed(spark, out, YELLOW_TRIPS)


def check_text(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Stop unless the CSV files, read as text, have the columns and the number of rows that were written."""
    written = rows.count()
    text = files.read_csv_raw(spark, path)
    found = (text.count(), len(text.columns)) if written else (0, len(rows.columns))
    if found != (written, len(rows.columns)):
        raise ValueError(f"{path} holds {found[0]} rows of {found[1]} columns, not {written} of {len(rows.columns)}")


def schema_report(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per column of an inferred schema: position from 1, name and Spark type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, inferred_type string")


def infer_csv_schema(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """Infer a CSV file's column types from all its rows; returns the per-column report and the DDL."""
    schema = files.infer_schema(spark, path, sampling_ratio=1.0)
    return schema_report(spark, schema), schema.toDDL()


# --- the trip lake ---------------------------------------------------------------

LAKE_KEYS = ["service", "year", "month"]


def write_trip_lake(trips: DataFrame, lake: str, codec: str = "snappy", max_rows_per_file: int | None = None) -> str:
    """Trips laid out as ``service=/year=/month=`` folders, files sized by each month's volume.

    Rows are rebalanced on the folder keys before the write, so a busy month
    is written by several tasks and quiet months do not turn into many tiny
    files. Rewriting a month replaces only that month (dynamic partition
    overwrite).
    """
    laid = rebalance_for_write(trips, LAKE_KEYS)
    w = laid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", codec)
    if max_rows_per_file:
        w = w.option("maxRecordsPerFile", max_rows_per_file)
    w.partitionBy(*LAKE_KEYS).parquet(lake)
    # Months were replaced in place: drop any file listing this session cached for the lake.
    trips.sparkSession.catalog.refreshByPath(lake)
    return lake


def lake_rows(trips: DataFrame, service_col: str = "service_type", month: str | None = None) -> DataFrame:
    """Trips with the lake's partition columns: the month (``yyyy-MM``) they were delivered for, else that of the pickup."""
    year, number = (F.lit(int(x)) for x in month.split("-")) if month else (F.year("pickup_datetime"), F.month("pickup_datetime"))
    return trips.withColumnRenamed(service_col, "service").withColumns({"year": year, "month": number})


def trip_lake_by_month(spark: SparkSession, root: str, first: str = "2020-03", last: str = "2020-05") -> DataFrame:
    """Trips of a month range read back from a lake laid out by service, year and month."""
    prepare(spark)
    lake = write_trip_lake(lake_rows(trip_ops.combine_services(files.read_table(spark, root, "green_trips"),
                                                                files.read_table(spark, root, "yellow_trips"))),
                           f"{run_dir(spark, 'trip-lake')}/lake")
    back = files.read_months(spark, lake, None, first, last)
    return back.select(*trip_ops.TRIP_COLUMNS, "service", F.col("year").cast("int"), F.col("month").cast("int"))


TRIP_LAKE_BY_MONTH_SQL = """
WITH trips AS (
  SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
         store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         payment_type, congestion_surcharge, 'green' AS service FROM green_trips
  UNION ALL
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID,
         DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, payment_type, congestion_surcharge, 'yellow' FROM yellow_trips)
SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month
FROM trips WHERE year(pickup_datetime) * 100 + month(pickup_datetime) BETWEEN 202003 AND 202005
"""


def write_hire_export(trips: DataFrame, out: str, rows: int = 25_000) -> DataFrame:
    """For-hire trips as gzip CSV files of one pickup month and at most ``rows`` trips each.

    Returns what the files hold: ``month``, ``trips`` and ``files``.
    """
    monthly = times_as_text(trips.withColumn("month", F.trunc("pickup_datetime", "month")))
    write_full_files(monthly, out, "month", rows, {"compression": "gzip"})
    written = read_hire_export(trips.sparkSession, out).select("month", "_metadata.file_path")
    return written.groupBy("month").agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("file_path").alias("files"))


def read_hire_export(spark: SparkSession, path: str) -> DataFrame:
    """The exported trips with their ``month``."""
    schema = T.StructType([*HIRE_TRIPS.fields, T.StructField("month", T.DateType()), T.StructField("file", T.LongType())])
    return files.read_csv_typed(spark, path, schema).drop("file")


def export_hire_trips(spark: SparkSession, root: str) -> DataFrame:
    """Export for-hire trips to the lake for readers that take small CSV files, and report each month's files."""
    prepare(spark)
    return write_hire_export(files.read_table(spark, root, "hire_trips", HIRE_TRIPS), f"{run_dir(spark, 'hire-export')}/hire_trips")


EXPORT_HIRE_TRIPS_SQL = """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, COUNT(*) AS trips, CAST(ceil(COUNT(*) / 25000) AS BIGINT) AS files
FROM hire_trips GROUP BY 1
"""


# --- trip loads ------------------------------------------------------------------

def loadable_trips(spark: SparkSession, root: str) -> DataFrame:
    """Green and yellow trips with typed columns and zero-passenger trips dropped (not stored)."""
    prepare(spark)
    green = normalize_headers(files.read_table(spark, root, "green_trips"))
    yellow = normalize_headers(files.read_table(spark, root, "yellow_trips"))
    return trip_ops.drop_zero_passengers(trip_ops.combine_services(green, yellow))


def load_trips(spark: SparkSession, root: str) -> DataFrame:
    """The load job: trips into the lake and a warehouse table; returns the warehouse table's rows."""
    prepare(spark)
    work = run_dir(spark, "load-trips")
    table = fresh_table_name("trips_warehouse")
    counts = run_trip_load(spark, files.read_table(spark, root, "green_trips", GREEN_TRIPS),
                           files.read_table(spark, root, "yellow_trips", YELLOW_TRIPS),
                           f"{work}/lake", table, warehouse_options={"path": f"{work}/warehouse"})
    counts.write.parquet(f"{work}/row_counts")
    return spark.table(table).select(*trip_ops.TRIP_COLUMNS, "service_type")


LOAD_TRIPS_SQL = """
SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       payment_type, congestion_surcharge, 'green' AS service_type
FROM green_trips WHERE passenger_count IS DISTINCT FROM 0
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID,
       DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, payment_type, congestion_surcharge, 'yellow'
FROM yellow_trips WHERE passenger_count IS DISTINCT FROM 0
"""


def run_trip_load(spark: SparkSession, green: DataFrame, yellow: DataFrame, lake: str, table: str,
                  warehouse_format: str | None = None, warehouse_options: dict | None = None,
                  month: str | None = None) -> DataFrame:
    """The load job: typed trips into the lake and the warehouse, zero-passenger trips dropped.

    Header names are trimmed (later duplicates dropped); the lake gets gzip
    Parquet by service, year and month with at most 50,000 rows per file.
    Loading a month again replaces that month in the lake and in a catalog
    warehouse table. A delivery for one month names it (``month="2021-02"``),
    so that trips picked up outside it stay with their delivery and replace no
    other month. A table behind a connector is appended to. Returns row counts per service before and
    after the passenger filter, computed in one aggregate pass.
    """
    trips = trip_ops.combine_services(normalize_headers(green), normalize_headers(yellow))
    counts = trips.groupBy("service_type").agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(~F.col("passenger_count").eqNullSafe(0)).alias("rows_after"))
    kept = trip_ops.drop_zero_passengers(trips)
    laid = lake_rows(kept, month=month)
    write_trip_lake(laid, lake, codec="gzip", max_rows_per_file=50_000)
    if warehouse_format:
        rows = laid.select(*trip_ops.TRIP_COLUMNS, F.col("service").alias("service_type"))
        warehouse_append(rows, table, warehouse_format, warehouse_options)
    else:
        replace_months(laid.select(*trip_ops.TRIP_COLUMNS, F.col("service").alias("service_type"), "year", "month"),
                       table, warehouse_options)
    return counts


def replace_months(trips: DataFrame, table: str, options: dict | None = None,
                   keys: tuple[str, ...] = ("service_type", "year", "month")) -> None:
    """Write trips to a catalog table partitioned by service and month, replacing the months they hold."""
    laid = rebalance_for_write(trips, keys)
    if not trips.sparkSession.catalog.tableExists(table):
        laid.write.options(**(options or {})).partitionBy(*keys).saveAsTable(table)
        return
    setting, conf = "spark.sql.sources.partitionOverwriteMode", trips.sparkSession.conf
    before = conf.get(setting)
    conf.set(setting, "dynamic")  # inserts into a table take this from the session only
    try:
        laid.write.mode("overwrite").insertInto(table)
    finally:
        conf.set(setting, before)


FILE_KEYS = ("service_type", "file_month")


def replace_trip_files(spark: SparkSession, delivery: str, lake: str, table: str, location: str) -> DataFrame:
    """Load a delivery of monthly trip files, each replacing all that the earlier file of its service and month brought.

    A delivery holds ``green`` and ``yellow`` folders with one folder
    ``file_month=yyyy-MM-01`` per month; a month without one is left as it is.
    All files load in one job. A file without trips empties its month. The
    lake and the catalog table at ``location`` hold the same trips, those with
    zero passengers dropped. Returns each file's row counts before and after
    that filter.
    """
    prepare(spark)
    given = {(service, name.split("=", 1)[1]) for service in ("green", "yellow")
             for name in files.folder_names(spark, f"{delivery}/{service}") if name.startswith("file_month=")}

    def service(name: str, schema: T.StructType) -> DataFrame:
        schema = T.StructType([*schema.fields, T.StructField("file_month", T.DateType())])
        if not any(s == name for s, _ in given):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{delivery}/{name}")

    trips = trip_ops.combine_services(service("green", GREEN_TRIPS), service("yellow", YELLOW_TRIPS))
    counts = trips.groupBy(*FILE_KEYS).agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(~F.col("passenger_count").eqNullSafe(0)).alias("rows_after")).checkpoint()
    kept = trip_ops.drop_zero_passengers(trips).select(*trip_ops.TRIP_COLUMNS, *FILE_KEYS)
    (rebalance_for_write(kept, FILE_KEYS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*FILE_KEYS).parquet(lake))
    replace_months(kept, table, {"path": location}, FILE_KEYS)
    # One row per delivered file.
    filled = {(r.service_type, str(r.file_month)) for r in counts.where("rows_after > 0").collect()}
    nothing = kept.drop(*FILE_KEYS).limit(0)
    for name, month in sorted(given - filled - {(s, "__HIVE_DEFAULT_PARTITION__") for s in ("green", "yellow")}):
        nothing.write.mode("overwrite").parquet(f"{lake}/service_type={name}/file_month={month}")
        spark.sql(f"INSERT OVERWRITE {table} PARTITION (service_type = '{name}', file_month = DATE '{month}') "
                  f"SELECT {', '.join('NULL' for _ in trip_ops.TRIP_COLUMNS)} WHERE false")
    spark.catalog.refreshByPath(lake)
    return counts


# --- file ingestion ----------------------------------------------------------------

def ingest_zone_lookup_files(spark: SparkSession, landing: str, table: str, location: str, checkpoint: str) -> str:
    """Append each zone lookup CSV arriving in ``landing`` to a catalog dataset, all columns as text."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in ZONES.fields])
    return ingest_files(spark, landing, text_schema, table, location, checkpoint, fmt="csv",
                        options={"header": "true", "ignoreLeadingWhiteSpace": "false",
                                 "ignoreTrailingWhiteSpace": "false"})


def ingest_trip_files(spark: SparkSession, landing: str, table: str, location: str, checkpoint: str,
                      fmt: str = "parquet") -> str:
    """Append each yellow trip file arriving in ``landing`` to a catalog table once."""
    options = {"header": "true"} if fmt == "csv" else {}
    return ingest_files(spark, landing, YELLOW_TRIPS, table, location, checkpoint, fmt=fmt, options=options)


def fresh_table_name(prefix: str) -> str:
    return f"{prefix}_{run_tag()}"
