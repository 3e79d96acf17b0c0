"""Declared schemas of every dataset the jobs read or write.

Inference is opt-in (see ``sources.files.infer_schema``); jobs read against
these declarations so that a bad cell becomes null instead of changing a
column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_INT, _LONG, _DBL, _STR = T.IntegerType(), T.LongType(), T.DoubleType(), T.StringType()
_NTZ, _TS, _DATE = T.TimestampNTZType(), T.TimestampType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


YELLOW_TRIPS = _struct(
    ("VendorID", _INT), ("tpep_pickup_datetime", _NTZ), ("tpep_dropoff_datetime", _NTZ),
    ("passenger_count", _INT), ("trip_distance", _DBL), ("RatecodeID", _INT),
    ("store_and_fwd_flag", _STR), ("PULocationID", _INT), ("DOLocationID", _INT),
    ("payment_type", _INT), ("fare_amount", _DBL), ("extra", _DBL), ("mta_tax", _DBL),
    ("tip_amount", _DBL), ("tolls_amount", _DBL), ("improvement_surcharge", _DBL),
    ("total_amount", _DBL), ("congestion_surcharge", _DBL),
)

GREEN_TRIPS = _struct(
    ("VendorID", _INT), ("lpep_pickup_datetime", _NTZ), ("lpep_dropoff_datetime", _NTZ),
    ("store_and_fwd_flag", _STR), ("RatecodeID", _INT), ("PULocationID", _INT),
    ("DOLocationID", _INT), ("passenger_count", _INT), ("trip_distance", _DBL),
    ("fare_amount", _DBL), ("extra", _DBL), ("mta_tax", _DBL), ("tip_amount", _DBL),
    ("tolls_amount", _DBL), ("ehail_fee", _DBL), ("improvement_surcharge", _DBL),
    ("total_amount", _DBL), ("payment_type", _INT), ("trip_type", _INT),
    ("congestion_surcharge", _DBL),
)

HIRE_TRIPS = _struct(
    ("hvfhs_license_num", _STR), ("dispatching_base_num", _STR), ("pickup_datetime", _NTZ),
    ("dropoff_datetime", _NTZ), ("PULocationID", _LONG), ("DOLocationID", _LONG),
    ("SR_Flag", _STR), ("Affiliated_base_number", _STR),
)

ZONES = _struct(("LocationID", _STR), ("Borough", _STR), ("Zone", _STR), ("service_zone", _STR))

# One row per (topic, partition, offset) of a message broker.
BROKER_MESSAGES = _struct(
    ("topic", _STR), ("partition", _INT), ("offset", _LONG), ("key", T.BinaryType()),
    ("value", T.BinaryType()), ("timestamp", _TS),
)

# Comma-space ride messages, fields by position.
RIDE_DELIMITED = _struct(
    ("vendor_id", _INT), ("pickup_datetime", _NTZ), ("dropoff_datetime", _NTZ),
    ("passenger_count", _INT), ("trip_distance", T.FloatType()), ("payment_type", _INT),
    ("total_amount", T.FloatType()),
)

# Short JSON ride messages keyed by vendor.
RIDE_JSON = _struct(
    ("vendorId", _INT), ("passenger_count", _INT), ("trip_distance", _DBL),
    ("payment_type", _INT), ("total_amount", _DBL),
)

# Daily price bars; volume is 64-bit because it can exceed 32 bits.
PRICE_BAR = _struct(
    ("symbol", _STR), ("Date", _DATE), ("Open", _DBL), ("High", _DBL), ("Low", _DBL),
    ("Close", _DBL), ("Adj Close", _DBL), ("Volume", _LONG),
)

# A row of the payments table.
TRANSACTION = _struct(
    ("transaction_id", _STR), ("user_id", _STR), ("timestamp", _NTZ),
    ("amount", T.DecimalType(18, 2)), ("currency", _STR), ("city", _STR), ("country", _STR),
    ("merchant_name", _STR), ("payment_method", _STR), ("ip_address", _STR),
    ("voucher_code", _STR), ("affiliateId", _STR), ("modified_by", _STR),
    ("modified_at", _NTZ), ("change_info", _STR),
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION.fields]

# A payments row as it travels in a change message: times are microseconds
# since the epoch and the amount is text with two places.
TRANSACTION_IMAGE = _struct(
    ("transaction_id", _STR), ("user_id", _STR), ("timestamp", _LONG), ("amount", _STR),
    ("currency", _STR), ("city", _STR), ("country", _STR), ("merchant_name", _STR),
    ("payment_method", _STR), ("ip_address", _STR), ("voucher_code", _STR),
    ("affiliateId", _STR), ("modified_by", _STR), ("modified_at", _LONG), ("change_info", _STR),
)

CHANGE_ENVELOPE = _struct(
    ("before", TRANSACTION_IMAGE), ("after", TRANSACTION_IMAGE), ("op", _STR), ("ts_ms", _LONG),
    ("source", _struct(("db", _STR), ("table", _STR), ("lsn", _LONG), ("txId", _LONG))),
)

# Storage notifications: one to three records per message.
OBJECT_EVENTS = _struct(
    ("Records", T.ArrayType(_struct(
        ("eventName", _STR),
        ("s3", _struct(
            ("bucket", _struct(("name", _STR))),
            ("object", _struct(("key", _STR), ("size", _LONG))),
        )),
    ))),
)

# The JSON a shop listing page embeds in its __NEXT_DATA__ script element.
# Numbers are read as text, so that one that is none costs only its own value.
_PRODUCT = _struct(
    ("name", _STR), ("originalPrice", _STR), ("applicablePrice", _STR),
    ("type", _STR), ("discount", _struct(("value", _STR))),
)
PRODUCT_PAGE_DATA = _struct(
    ("props", _struct(("initialState", _struct(("search", _struct(("products", T.ArrayType(_PRODUCT)))))))),
)

API_INFO = _struct(("count", _LONG), ("pages", _LONG), ("next", _STR), ("prev", _STR))

_NAMED_URL = _struct(("name", _STR), ("url", _STR))

API_CHARACTER = _struct(
    ("id", _LONG), ("name", _STR), ("status", _STR), ("species", _STR), ("type", _STR),
    ("gender", _STR), ("origin", _NAMED_URL), ("location", _NAMED_URL), ("image", _STR),
    ("episode", T.ArrayType(_STR)), ("url", _STR), ("created", _STR),
)

API_EPISODE = _struct(
    ("id", _LONG), ("name", _STR), ("air_date", _STR), ("episode", _STR),
    ("characters", T.ArrayType(_STR)), ("url", _STR), ("created", _STR),
)

API_LOCATION = _struct(
    ("id", _LONG), ("name", _STR), ("type", _STR), ("dimension", _STR),
    ("residents", T.ArrayType(_STR)), ("url", _STR), ("created", _STR),
)

API_VIDEO_CATEGORIES = _struct(
    ("kind", _STR), ("region", _STR),
    ("items", T.ArrayType(_struct(
        ("kind", _STR), ("etag", _STR), ("id", _STR),
        ("snippet", _struct(("title", _STR), ("assignable", T.BooleanType()), ("channelId", _STR))),
    ))),
)


def paged_body(result: T.StructType) -> T.StructType:
    """Schema of a paged API body whose ``results`` hold ``result`` records."""
    return _struct(("info", API_INFO), ("results", T.ArrayType(result)))
