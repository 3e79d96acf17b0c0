"""Data-test jobs over trips, the zone lookup and the message broker dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeworks.operators import quality as q
from lakeworks.session import prepare
from lakeworks.sources.files import read_table


def check_rows(spark: SparkSession, root: str, failing_out: str | None = None) -> DataFrame:
    """Not-null, accepted-values, predicate and not-empty tests on yellow trips.

    The rows breaking a rule are first stored for inspection (under
    ``failing_out`` or a fresh folder of the shared storage).
    """
    from lakeworks.session import run_dir

    prepare(spark)
    store_failing_rows(spark, root, failing_out or f"{run_dir(spark, 'failing-trips')}/rows")
    return q.check_rows(read_table(spark, root, "yellow_trips"), q.TRIP_RULES)


def store_failing_rows(spark: SparkSession, root: str, out: str) -> str:
    """Write every yellow trip that breaks a rule, with the rules it breaks, for inspection."""
    prepare(spark)
    q.failing_rows(read_table(spark, root, "yellow_trips"), q.TRIP_RULES).write.mode("overwrite").parquet(out)
    return out


CHECK_ROWS_SQL = """
SELECT * FROM (
  SELECT 'not_null' AS rule, 'VendorID' AS column_name, COUNT(*) FILTER (WHERE VendorID IS NULL) AS violations FROM yellow_trips
  UNION ALL SELECT 'not_null', 'passenger_count', COUNT(*) FILTER (WHERE passenger_count IS NULL) FROM yellow_trips
  UNION ALL SELECT 'not_null', 'payment_type', COUNT(*) FILTER (WHERE payment_type IS NULL) FROM yellow_trips
  UNION ALL SELECT 'accepted_values', 'payment_type',
                   COUNT(*) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)) FROM yellow_trips
  UNION ALL SELECT 'predicate', 'total_amount', COUNT(*) FILTER (WHERE total_amount < 0) FROM yellow_trips
  UNION ALL SELECT 'not_empty', 'store_and_fwd_flag', COUNT(*) FILTER (WHERE trim(store_and_fwd_flag) = '') FROM yellow_trips
), LATERAL (SELECT violations = 0 AS passed)
"""


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Pickup and drop-off zone references of yellow trips with no entry in the zone lookup."""
    prepare(spark)
    zones = read_table(spark, root, "zones").select(F.col("LocationID").try_cast("int").alias("key"))
    orphans = q.check_relationship(read_table(spark, root, "yellow_trips"), ["PULocationID", "DOLocationID"], zones)
    return orphans.select("column_name", F.col("value").cast("int").alias("zone_id"), "trips")


CHECK_RELATIONSHIP_SQL = """
WITH parents AS (SELECT TRY_CAST(LocationID AS INTEGER) AS k FROM zones)
SELECT 'PULocationID' AS column_name, PULocationID AS zone_id, COUNT(*) AS trips FROM yellow_trips
WHERE PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT k FROM parents WHERE k IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'DOLocationID', DOLocationID, COUNT(*) FROM yellow_trips
WHERE DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT k FROM parents WHERE k IS NOT NULL) GROUP BY 2
"""


def check_freshness(spark: SparkSession, root: str, as_of: str = "2022-01-01 00:00:00+00:00",
                    max_age_hours: int = 24) -> DataFrame:
    """Age of the newest message of each topic against a freshness limit."""
    prepare(spark)
    msgs = read_table(spark, root, "broker_messages").select("topic", "timestamp")
    return q.check_freshness(msgs, "timestamp", as_of, max_age_hours * 3600, by=["topic"])


CHECK_FRESHNESS_SQL = """
SELECT topic, MAX(timestamp) AS newest,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2022-01-01 00:00:00+00') - epoch_us(MAX(timestamp))) / 1e6) AS BIGINT) AS age_seconds,
       CAST(trunc((epoch_us(TIMESTAMPTZ '2022-01-01 00:00:00+00') - epoch_us(MAX(timestamp))) / 1e6) AS BIGINT) <= 86400 AS fresh
FROM broker_messages GROUP BY topic
"""


def failing_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every yellow trip that breaks a row rule, with the rules it breaks, for inspection."""
    prepare(spark)
    return q.failing_rows(read_table(spark, root, "yellow_trips"), q.TRIP_RULES)
