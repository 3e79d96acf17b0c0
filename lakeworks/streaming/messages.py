"""Message decoders, encoders and routers.

Every function here is a column-level transformation, so it works the same
on a batch DataFrame of stored messages and on a streaming DataFrame read
from a broker. Bytes are checked for UTF-8 before they are read as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from lakeworks.functions.text import url_decode, utf8_text
from lakeworks.functions.time import micros_to_wallclock, millis_to_instant
from lakeworks.schemas import CHANGE_ENVELOPE, OBJECT_EVENTS, PRICE_BAR, RIDE_DELIMITED, RIDE_JSON, TRANSACTION

DELIMITER = ", "
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def topic(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("topic") == name)


def parse_field(text: Column, dtype: T.DataType) -> Column:
    """Text to ``dtype``; an empty or unparsable field gives null instead of failing."""
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(text.rlike(_TIME_SHAPE), text.try_cast("timestamp_ntz"))
    return F.when(text != "", text.try_cast(dtype))


def split_fields(value: Column, sep: str = DELIMITER) -> Column:
    return F.split(value, sep, -1)


def decode_delimited(df: DataFrame, schema: T.StructType = RIDE_DELIMITED, sep: str = DELIMITER,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Split each value on ``sep`` and read the fields by position against ``schema``.

    A missing, empty or unparsable field is null; the key is dropped.
    """
    parts = split_fields(F.col("value").cast("string"), sep)
    return df.select(*keep, *[
        parse_field(F.get(parts, F.lit(i)), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)
    ])


def delimited_problem(value: Column, schema: T.StructType = RIDE_DELIMITED, sep: str = DELIMITER) -> Column:
    """Why a delimited message cannot be decoded: 'field_count', 'bad_field', or null when it can."""
    text = value.cast("string")
    parts = split_fields(text, sep)
    bad = F.lit(False)
    for i, f in enumerate(schema.fields):
        field = F.get(parts, F.lit(i))
        bad = bad | ((field != "") & parse_field(field, f.dataType).isNull())
    return (
        F.when(text.isNull() | (F.size(parts) != len(schema.fields)), F.lit("field_count"))
        .when(bad, F.lit("bad_field"))
    )


def is_json_object(value: Column) -> Column:
    """True when the bytes are UTF-8 text holding one JSON object."""
    text = utf8_text(value)
    # The keys tell an object; the two others refuse lenient quoting and text after its end.
    whole = F.try_parse_json(text).isNotNull() & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    return F.coalesce(F.json_object_keys(text).isNotNull() & whole, F.lit(False))


def decode_json(df: DataFrame, schema: T.StructType, keep: Sequence[str] = (), alias: str = "data") -> DataFrame:
    """JSON message values to typed columns; values that are not UTF-8 JSON objects are dropped."""
    parsed = df.where(is_json_object(F.col("value"))).select(
        *keep, F.from_json(utf8_text(F.col("value")), schema).alias(alias))
    return parsed.select(*keep, *[F.col(f"{alias}.`{f.name}`").alias(f.name) for f in schema.fields])


def json_rides(messages: DataFrame, keep: Sequence[str] = ("partition", "offset", "timestamp", "key", "value")) -> DataFrame:
    """Short JSON rides of the ``rides_json`` topic; anything else is dropped."""
    rides = topic(messages, "rides_json").where(is_json_object(F.col("value")))
    return rides.select(*keep, F.from_json(utf8_text(F.col("value")), RIDE_JSON).alias("ride"))


def branch(df: DataFrame, cond: Column, yes: str, no: str, name: str = "branch") -> DataFrame:
    """Route each row to ``yes`` or ``no``; a null condition goes to ``no``."""
    return df.withColumn(name, F.when(F.coalesce(cond, F.lit(False)), F.lit(yes)).otherwise(F.lit(no)))


def _text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, TIME_FORMAT)
    return c.cast("string")


def encode_delimited(df: DataFrame, values: Sequence[str], key: str | None = None, sep: str = DELIMITER) -> DataFrame:
    """``key`` as text (null when absent) and the values joined by ``sep``.

    A null value is written as an empty field, so later fields never shift.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = [F.coalesce(_text(F.col(c), types[c]), F.lit("")) for c in values]
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), F.concat_ws(sep, *fields).alias("value"))


def encode_json(df: DataFrame, values: Sequence[str] | dict[str, str], key: str | Sequence[str] | None = None,
                keep: Sequence[str] = ()) -> DataFrame:
    """Rows to JSON objects (nulls written as null); columns in ``keep`` stay beside them.

    ``values`` maps output names to columns, or lists columns to keep their
    names. The key is one column as text, a JSON object of several, or null.
    """
    names = values if isinstance(values, dict) else {c: c for c in values}
    types = {f.name: f.dataType for f in df.schema.fields}
    struct = F.struct(*[
        (_text(F.col(src), types[src]) if isinstance(types[src], (T.TimestampType, T.TimestampNTZType))
         else F.col(src)).alias(dst) for dst, src in names.items()
    ])
    if key is None or isinstance(key, str):
        key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    else:
        key_col = F.to_json(F.struct(*key), {"ignoreNullFields": "false"})
    return df.select(*keep, key_col.alias("key"), F.to_json(struct, {"ignoreNullFields": "false"}).alias("value"))


# --- price bars --------------------------------------------------------------

def price_bars(messages: DataFrame) -> DataFrame:
    """JSON daily bars of the ``stock_bars`` topic with their broker time and offset; duplicates kept."""
    bars = topic(messages, "stock_bars").where(is_json_object(F.col("value"))).select(
        "partition", "offset", F.col("timestamp").alias("broker_time"),
        F.from_json(utf8_text(F.col("value")), PRICE_BAR).alias("b"))
    return bars.select("partition", "offset", "broker_time", "b.*")


def latest_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, Date): the latest delivery, then the highest offset (replays removed)."""
    cols = [c for c in bars.columns if c not in ("symbol", "Date")]
    latest = bars.where(F.col("symbol").isNotNull() & F.col("Date").isNotNull()).groupBy("symbol", "Date").agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.struct("broker_time", "offset")).alias("b"))
    return latest.select("symbol", "Date", *[F.col(f"b.`{c}`").alias(c) for c in cols])


# --- storage notifications ---------------------------------------------------

def object_event_paths(messages: DataFrame) -> DataFrame:
    """Bucket, URL-decoded object key and size of every record of storage notifications."""
    events = topic(messages, "object_events").where(is_json_object(F.col("value"))).select(
        "partition", "offset", F.from_json(utf8_text(F.col("value")), OBJECT_EVENTS).alias("e"))
    recs = events.select("partition", "offset", F.posexplode("e.Records").alias("record_index", "r"))
    return recs.select(
        "partition", "offset", F.col("record_index").cast("int").alias("record_index"),
        F.col("r.s3.bucket.name").alias("bucket"), url_decode(F.col("r.s3.object.key")).alias("object_key"),
        F.col("r.s3.object.size").alias("size"),
    )


# --- change events -----------------------------------------------------------

def row_to_image(row: Column) -> Column:
    """A payments row as it travels in a change message: times as microseconds, the amount as text."""
    def sent(f: T.StructField) -> Column:
        value = row.getField(f.name)
        if isinstance(f.dataType, T.TimestampNTZType):
            return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), value)
        return value.cast("string") if isinstance(f.dataType, T.DecimalType) else value

    return F.when(row.isNotNull(), F.struct(*[sent(f).alias(f.name) for f in TRANSACTION.fields]))


def image_to_row(image: Column) -> Column:
    """A change message's row image as a payments row: microsecond times and text amounts typed."""
    fields = []
    for f in TRANSACTION.fields:
        src = image.getField(f.name)
        if isinstance(f.dataType, T.TimestampNTZType):
            fields.append(micros_to_wallclock(src).alias(f.name))
        elif isinstance(f.dataType, T.DecimalType):
            fields.append(src.try_cast(f.dataType).alias(f.name))
        else:
            fields.append(src.alias(f.name))
    return F.when(image.isNotNull(), F.struct(*fields))


def decode_changes(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Change events of the payments table: lsn, transaction_id, op, before, after, changed_at.

    Copies delivered twice share a log sequence number and count once.
    ``changed_at`` is the commit time in the message.
    """
    env = topic(messages, "cdc_transactions").where(is_json_object(F.col("value"))).select(
        F.from_json(utf8_text(F.col("value")), CHANGE_ENVELOPE).alias("e"))
    events = env.select(
        F.col("e.source.lsn").alias("lsn"),
        F.coalesce(F.col("e.after.transaction_id"), F.col("e.before.transaction_id")).alias("transaction_id"),
        F.col("e.op").alias("op"),
        image_to_row(F.col("e.before")).alias("before"),
        image_to_row(F.col("e.after")).alias("after"),
        millis_to_instant(F.col("e.ts_ms")).alias("changed_at"),
    ).where(F.col("lsn").isNotNull())
    return events.dropDuplicates(["lsn"]) if dedupe else events
