"""Relational database extract and load through Spark's JDBC source.

Loads are batched by the executors (``batchsize``), never row by row from the
driver; extracts split the table into parallel range reads on a numeric
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Extract a whole table; with ``column`` and bounds, as ``partitions`` parallel range reads.

    The bounds only decide the split points: rows outside them are still read
    by the first and last ranges.
    """
    props = dict(properties or {})
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=props)


def _nan_to_null(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("double", "float"):
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def jdbc_replace(df: DataFrame, url: str, table: str, batch_rows: int = 100_000,
                 properties: dict | None = None, column_types: str | None = None) -> None:
    """Recreate ``table`` from the frame's schema, then load every row in batches."""
    writer = _nan_to_null(df).write.mode("overwrite").option("batchsize", batch_rows)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))


def jdbc_append(df: DataFrame, url: str, table: str, column_types: str | None = None,
                batch_rows: int = 100_000, properties: dict | None = None) -> None:
    """Create a typed table when absent, then append; NaN is written as NULL."""
    writer = _nan_to_null(df).write.mode("append").option("batchsize", batch_rows)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))
