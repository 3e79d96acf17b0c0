"""Publishing jobs for the yellow trip table: audit-then-publish, publish-then-signal, incremental loads.

Each job run works in a fresh folder under the session's shared folder and,
where it registers catalog tables, under names unique to the run, so that a
run always starts from an empty target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeworks.functions.time import truncate
from lakeworks.operators import publishing as pub
from lakeworks.operators.quality import Audit
from lakeworks.session import prepare, run_dir, run_tag
from lakeworks.sources.files import path_exists, read_table

# Table-level audits a trip table must pass before readers see it.
TRIP_AUDITS = (
    Audit("has_rows", "count(1) >= 1"),
    Audit("pickup_not_null", "count_if(tpep_pickup_datetime IS NULL) = 0"),
    Audit("refunds_at_most_1pct", "count_if(total_amount < 0) <= 0.01 * count(1)"),
    Audit("pickup_zone_in_range", "count_if(PULocationID < 1 OR PULocationID > 265) = 0"),
)


def write_audit_publish(spark: SparkSession, root: str) -> DataFrame:
    """Stage yellow trips as a new version, audit it, and publish it only if every audit passes.

    Returns the published table after one run from an empty start: the staged
    rows when the audits pass, no rows otherwise.
    """
    prepare(spark)
    yellow = read_table(spark, root, "yellow_trips")
    work = run_dir(spark, "write-audit-publish")
    table = f"yellow_trips_audited_{run_tag()}"
    published = pub.write_audit_publish(spark, yellow, table, f"{work}/versions", TRIP_AUDITS, f"{work}/audit_log")
    if published:
        return spark.table(table)
    return spark.createDataFrame([], yellow.schema)


def publish_with_signal(spark: SparkSession, root: str) -> DataFrame:
    """Publish yellow trips as 'yellow_trips_published', then signal readiness only if the audits pass.

    Returns the signal table after one run from empty.
    """
    prepare(spark)
    yellow = read_table(spark, root, "yellow_trips")
    work = run_dir(spark, "publish-with-signal")
    signals = f"{work}/signals"
    pub.publish_with_signal(spark, yellow, "yellow_trips_published", f"{work}/published", TRIP_AUDITS, signals)
    schema = "table_name string, row_count bigint, audit_passed boolean, signalled_at timestamp"
    out = spark.read.schema(schema).parquet(signals) if path_exists(spark, signals) else spark.createDataFrame([], schema)
    return out.select("table_name", "row_count", "audit_passed")


def month_batches(trips: DataFrame, ts: str) -> list[tuple[str, DataFrame]]:
    """The trips split into batches by pickup month, in month order.

    Only the list of months (a few dozen rows) reaches the driver; each
    batch is a filter on the bare time column, pushed down to the scan.
    """
    months = [r[0] for r in trips.select(truncate("month", ts).alias("m")).distinct().orderBy("m").collect()]
    out = []
    for m in months:
        nxt = (m.replace(year=m.year + 1, month=1) if m.month == 12 else m.replace(month=m.month + 1))
        start, end = (F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz") for t in (m, nxt))
        out.append((m.strftime("%Y-%m"), trips.where((F.col(ts) >= start) & (F.col(ts) < end))))
    return out


def incremental_load(spark: SparkSession, root: str, lookback: str = "3 days") -> DataFrame:
    """Load yellow trips month by month: in full on the first run, only recent new rows afterwards.

    Returns the target table after all batches, which holds every trip once
    per occurrence.
    """
    prepare(spark)
    yellow = read_table(spark, root, "yellow_trips")
    work = run_dir(spark, "incremental-load")
    table = f"yellow_trips_incremental_{run_tag()}"
    for _, batch in month_batches(yellow, "tpep_pickup_datetime"):
        pub.incremental_load(spark, batch, table, f"{work}/target", "tpep_pickup_datetime", lookback)
    return spark.table(table).select(*yellow.columns)


YELLOW_ALL_SQL = "SELECT * FROM yellow_trips"

_TRIP_AUDITS_PASS_SQL = """(SELECT COUNT(*) >= 1 AND COUNT(*) FILTER (WHERE tpep_pickup_datetime IS NULL) = 0
  AND COUNT(*) FILTER (WHERE total_amount < 0) <= 0.01 * COUNT(*)
  AND COUNT(*) FILTER (WHERE PULocationID < 1 OR PULocationID > 265) = 0 FROM yellow_trips)"""

WRITE_AUDIT_PUBLISH_SQL = f"SELECT * FROM yellow_trips WHERE {_TRIP_AUDITS_PASS_SQL}"

PUBLISH_WITH_SIGNAL_SQL = f"""
SELECT 'yellow_trips_published' AS table_name, COUNT(*) AS row_count, TRUE AS audit_passed
FROM yellow_trips HAVING {_TRIP_AUDITS_PASS_SQL}
"""
