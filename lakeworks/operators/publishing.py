"""Table versions: stage, audit, publish, signal, upsert and incremental loads.

Parquet tables have no transactional MERGE, so every change is written as a
new version in its own folder and readers are switched to it in one catalog
operation (``ALTER TABLE ... SET LOCATION``). A plan never overwrites a path
it reads: when a write must combine old and new rows, the combination is
checkpointed first so its lineage no longer points at the files being
replaced.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from lakeworks.operators.quality import Audit, run_audits
from lakeworks.operators.relational import rebalance_for_write


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def stage_version(df: DataFrame, versions_root: str, version: str | None = None) -> str:
    """Write ``df`` as a new, unpublished version; returns its location."""
    version = version or _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    path = f"{versions_root.rstrip('/')}/{version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def publish_version(spark: SparkSession, table: str, location: str) -> None:
    """Point ``table`` at ``location`` in one catalog operation, creating the table when absent."""
    if table_exists(spark, table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")


def write_audit_publish(spark: SparkSession, df: DataFrame, table: str, versions_root: str,
                        audits: Sequence[Audit], audit_log: str) -> bool:
    """Stage ``df``, audit the staged copy, and publish it only when every audit passes.

    The audit results are appended to ``audit_log`` with the staged location.
    When an audit fails the previously published version stays in place.
    """
    staged = stage_version(df, versions_root)
    results = run_audits(spark.read.parquet(staged), audits).checkpoint(eager=True)
    results.select(F.lit(staged).alias("location"), "audit", "passed",
                   F.current_timestamp().alias("audited_at")).write.mode("append").parquet(audit_log)
    ok = results.agg(F.coalesce(F.bool_and("passed"), F.lit(False))).first()[0]
    if ok:
        publish_version(spark, table, staged)
    return bool(ok)


def publish_with_signal(spark: SparkSession, df: DataFrame, table: str, location: str,
                        audits: Sequence[Audit], signal_table_path: str) -> bool:
    """Publish ``df`` first, then append a readiness signal only when its audits pass.

    The published table stays readable whatever the audits say; consumers
    wait for the signal row before trusting it.
    """
    df.write.mode("overwrite").option("path", location).saveAsTable(table)
    published = spark.table(table)
    results = run_audits(published, audits).checkpoint(eager=True)
    ok = bool(results.agg(F.coalesce(F.bool_and("passed"), F.lit(False))).first()[0])
    if ok:
        published.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "row_count", F.lit(True).alias("audit_passed"),
            F.current_timestamp().alias("signalled_at"),
        ).write.mode("append").parquet(signal_table_path)
    return ok


NEWEST_PROPERTY = "lakeworks.newest"


def _newest_loaded(spark: SparkSession, table: str, ts: str, partition_col: str):
    """The newest ``ts`` in the table: from its table property, else from its newest date partition."""
    prop = spark.sql(f"SHOW TBLPROPERTIES {table} ('{NEWEST_PROPERTY}')").collect()
    if prop and prop[0].value and not prop[0].value.startswith("Table "):
        return F.lit(prop[0].value).cast("timestamp_ntz")
    days = [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    if not days:
        return None
    newest = spark.table(table).where(F.col(partition_col) == F.lit(max(days)).cast("date")).agg(
        F.max(ts).cast("string")).first()[0]
    return None if newest is None else F.lit(newest).cast("timestamp_ntz")


def _set_newest(spark: SparkSession, table: str, newest) -> None:
    if newest is not None:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{NEWEST_PROPERTY}' = '{newest}')")


def incremental_load(spark: SparkSession, batch: DataFrame, table: str, location: str, ts: str,
                     lookback: str = "3 days", full_refresh: bool = False,
                     partition_col: str = "pickup_date") -> bool:
    """Load a batch into catalog table ``table`` stored at ``location``, partitioned by the date of ``ts``.

    When the table does not exist yet, or on a full refresh, the whole batch
    is written. Otherwise only batch rows newer than the table's newest
    ``ts`` minus ``lookback`` that are not already in the table as an
    identical row are added, and only the dates those rows touch are
    rewritten (dynamic partition overwrite). The newest loaded time is kept
    as a table property, so a run reads only the partitions inside the
    lookback. Returns whether the run was a full load.
    """
    dated = batch.withColumn(partition_col, F.to_date(ts))
    if full_refresh or not table_exists(spark, table):
        (rebalance_for_write(dated, [partition_col]).write.mode("overwrite")
         .partitionBy(partition_col).option("path", location).saveAsTable(table))
        _set_newest(spark, table, spark.table(table).agg(F.max(ts).cast("string")).first()[0])
        return True
    target = spark.table(table)
    cols = batch.columns
    pcol = F.col(partition_col)
    candidates = dated
    newest = _newest_loaded(spark, table, ts, partition_col)
    if newest is not None:
        candidates = dated.where(F.col(ts) > newest - F.expr(f"INTERVAL {lookback}"))
    # Dates the batch can touch, with their newest time (one small job).
    touched = candidates.groupBy(partition_col).agg(F.max(ts).cast("string").alias("_newest")).collect()
    if not touched:
        return False
    dates = [r[0] for r in touched]
    held = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    known = [d for d in dates if str(d) in held]
    rows = candidates.select(*cols, partition_col)
    if known:
        # An identical row has the same date, so rows already loaded are looked
        # up only in the touched date partitions (static partition pruning).
        existing = target.where(pcol.isin(known)).select(*cols, partition_col)
        late = rows.where(pcol.isin(known))
        fresh = late.join(existing.distinct(), _null_safe([*cols, partition_col], late, existing), "left_anti")
        # Old and new rows of these dates are checkpointed once to the shared
        # folder: the final write then no longer reads the partitions it
        # replaces, and a failed write can be redone from there.
        rows = existing.unionByName(fresh).checkpoint(eager=True).unionByName(rows.where(~pcol.isin(known)))
    # Dates that are new to the table are written as they are.
    (rebalance_for_write(rows, [partition_col]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(location))
    specs = " ".join(f"PARTITION ({partition_col}='{d.isoformat()}')" for d in dates)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")
    batch_newest = max(r["_newest"] for r in touched)
    current = spark.sql(f"SHOW TBLPROPERTIES {table} ('{NEWEST_PROPERTY}')").collect()
    known_newest = current[0].value if current and not current[0].value.startswith("Table ") else None
    if known_newest is None or str(batch_newest) > known_newest:
        _set_newest(spark, table, batch_newest)
    spark.catalog.refreshTable(table)
    return False


def _null_safe(cols: Sequence[str], a: DataFrame, b: DataFrame):
    from functools import reduce

    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in cols])
