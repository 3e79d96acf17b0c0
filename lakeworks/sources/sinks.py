"""Writers: Parquet, CSV, catalog tables and warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lakeworks.operators.relational import sequential_id
from lakeworks.sources.files import EXACT_WRITE


def write_parquet(df: DataFrame, uri: str, mode: str = "errorifexists", codec: str | None = None,
                  partition_by: list[str] | None = None, max_records_per_file: int | None = None) -> str:
    """Parquet with fail-if-exists, overwrite or append; optional codec such as gzip."""
    writer = df.write.mode(mode)
    if codec:
        writer = writer.option("compression", codec)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(uri)
    return uri


def write_full_files(df: DataFrame, uri: str, group: str, rows: int, options: dict | None = None) -> str:
    """CSV files of one ``group`` value each and at most ``rows`` rows; all files of a group but one are full.

    The files of a group lie in a folder ``group=value``. Rows are numbered
    group after group and dealt to files by number, so a large group is
    written by many tasks.
    """
    numbered = sequential_id(df, [group], "_row")
    starts = numbered.groupBy(F.col(group).alias("_group")).agg(F.min("_row").alias("_start"))
    dealt = numbered.join(starts, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
    dealt = dealt.withColumn("file", F.floor((F.col("_row") - F.col("_start")) / rows))
    (dealt.drop("_row", "_start").repartition(group, "file").write.partitionBy(group, "file")
     .options(**EXACT_WRITE).options(**(options or {})).csv(uri))
    return uri


def write_csv(df: DataFrame, uri: str, columns: list[str] | None = None, single_file: bool = False,
              mode: str = "overwrite", timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
              codec: str | None = None) -> str:
    """CSV with a header and a chosen column order; null is an empty field.

    ``single_file`` merges into one file and is meant for small reports only.
    """
    out = df.select(*columns) if columns else df
    if single_file:
        out = out.coalesce(1)
    writer = (
        out.write.mode(mode)
        .options(**EXACT_WRITE)
        .option("timestampFormat", timestamp_format)
        .option("timestampNTZFormat", timestamp_format)
    )
    if codec:
        writer = writer.option("compression", codec)
    writer.csv(uri)
    return uri


def write_catalog_dataset(df: DataFrame, uri: str, table: str, mode: str = "append", fmt: str = "parquet") -> str:
    """Write files at ``uri`` and register them in the catalog as ``table``."""
    df.write.mode(mode).format(fmt).option("path", uri).saveAsTable(table)
    return table


def warehouse_append(df: DataFrame, table: str, fmt: str | None = None, options: dict | None = None,
                     mode: str = "append") -> str:
    """Append to a warehouse table through a connector format, or to a catalog table when none is given."""
    writer = df.write.mode(mode)
    if fmt:
        writer = writer.format(fmt).options(**(options or {}))
        if "table" not in (options or {}):
            writer = writer.option("table", table)
        writer.save()
    else:
        writer.options(**(options or {})).saveAsTable(table)
    return table
