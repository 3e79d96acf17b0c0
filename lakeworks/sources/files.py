"""File readers: Parquet, CSV, JSON, partitioned lakes and month ranges."""

from __future__ import annotations

import datetime as _dt

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# A null marker that no cell holds, so that quoted empty text and null stay apart.
NO_TEXT = "\u0001"

# CSV that keeps null apart from empty text, and quotes, line breaks and white space in cells as they are.
EXACT_WRITE = {"header": True, "escape": '"', "nullValue": "", "emptyValue": '""',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
EXACT_READ = {"header": True, "escape": '"', "nullValue": NO_TEXT, "multiLine": True, "enforceSchema": True, "mode": "PERMISSIVE"}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; a store that can't be reached raises its error."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, in order; none if the folder does not exist."""
    if not path_exists(spark, path):
        return []
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return sorted(e.getPath().getName() for e in place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place))


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """One table of a folder that holds ``<name>.parquet`` per table."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Parquet from one or more paths or globs; the URI scheme selects the store."""
    return spark.read.parquet(*paths)


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header and every column as text; a cell may span lines."""
    return spark.read.options(**EXACT_READ).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header read by position against ``schema``; plain or gzip.

    A cell that does not parse becomes null instead of failing the job, and
    one that spans lines stays whole. An empty file gives zero rows.
    """
    return spark.read.schema(schema).options(**EXACT_READ).csv(path)


def infer_schema(spark: SparkSession, path: str, sampling_ratio: float = 1.0,
                 timestamp_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]") -> T.StructType:
    """Column types inferred from a CSV file's content (a sample when ``sampling_ratio`` < 1)."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .option("timestampFormat", timestamp_format)
        .option("timestampNTZFormat", timestamp_format)
        .csv(path)
        .schema
    )


def read_json_documents(spark: SparkSession, documents: str | RDD[str], schema: T.StructType | None = None) -> DataFrame:
    """JSON documents, one per file of a path or per text; without ``schema``, it has the fields of all documents together."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(documents)


def read_partitioned(spark: SparkSession, root: str, fmt: str = "parquet",
                     schema: T.StructType | None = None) -> DataFrame:
    """A lake laid out as ``key=value`` folders; folder keys become columns.

    Filters on those columns prune folders before any file is opened.
    """
    reader = spark.read.format(fmt).option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(root)


def month_range(first: str, last: str) -> list[tuple[int, int]]:
    """``(year, month)`` pairs from ``first`` to ``last`` inclusive, given as ``yyyy-MM``."""
    y, m = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def read_months(spark: SparkSession, root: str, service: str | None, first: str, last: str,
                schema: T.StructType | None = None) -> DataFrame:
    """Trips of a month range from a ``service=/year=/month=`` lake.

    One scan with a partition filter: months without a folder are simply
    absent, and only the folders in range are listed and read.
    """
    from pyspark.sql import functions as F

    df = read_partitioned(spark, root, schema=schema)
    key = F.col("year") * 100 + F.col("month")
    fy, fm = (int(x) for x in first.split("-"))
    ly, lm = (int(x) for x in last.split("-"))
    cond = key.between(fy * 100 + fm, ly * 100 + lm)
    if service is not None:
        cond = cond & (F.col("service") == service)
    return df.where(cond)


def month_start(year: int, month: int) -> _dt.datetime:
    return _dt.datetime(year, month, 1)
