"""Message decoding, encoding, routing and the Avro codec, on hand-built messages."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from lakeworks.schemas import BROKER_MESSAGES
from lakeworks.streaming import avro, messages as msg

T0 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


def broker(spark, rows):
    """Messages as (topic, offset, value bytes); made-up payloads for the test."""
    data = [(t, 0, o, None, None if v is None else bytearray(v), T0 + dt.timedelta(seconds=o)) for t, o, v in rows]
    return spark.createDataFrame(data, BROKER_MESSAGES)


def test_delimited_decode_and_problems(spark):
    df = broker(spark, [
        ("rides_csv", 0, b"1, 2020-01-03 06:17:59, 2020-01-03 06:48:16, 1, 3.7, 2, 17.55"),
        ("rides_csv", 1, b"1, bad"),
        ("rides_csv", 2, b"2, 2020-01-03 06:17:59, , 1, 3.7, bad, 17.55"),
        ("rides_csv", 3, b""),
        ("rides_csv", 4, b"x, 2020-01-03 06:17:59, 2020-01-03 06:48:16, 1, 3.7, 2, 1e400"),
        ("rides_csv", 5, b"1, 2020-01-03 06:17:59, 2020-01-03 06:48:16, 1, 3.7, 2, , extra"),
    ])
    decoded = msg.decode_delimited(df, keep=["offset"]).orderBy("offset").collect()
    assert decoded[0].vendor_id == 1 and decoded[0].total_amount == np.float32(17.55)
    assert decoded[0].pickup_datetime == dt.datetime(2020, 1, 3, 6, 17, 59)
    assert decoded[1].vendor_id == 1 and decoded[1].pickup_datetime is None
    assert decoded[2].dropoff_datetime is None and decoded[2].payment_type is None
    assert decoded[3].vendor_id is None
    problems = {r.offset: r.p for r in df.select("offset", msg.delimited_problem(F.col("value")).alias("p")).collect()}
    assert problems == {0: None, 1: "field_count", 2: "bad_field", 3: "field_count", 4: "bad_field", 5: "field_count"}


def test_json_object_check(spark):
    df = broker(spark, [("rides_json", 0, b'{"vendorId":1,"total_amount":40.0}'), ("rides_json", 1, b'\xff\xfe{"a":1}'),
                        ("rides_json", 2, b'{"vendorId":2,'), ("rides_json", 3, b"[1]"), ("rides_json", 4, None)])
    got = {r.offset: r.ok for r in df.select("offset", msg.is_json_object(F.col("value")).alias("ok")).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: False}


def test_branch_examples(spark):
    df = broker(spark, [("rides_json", i, json.dumps({"vendorId": 1, "total_amount": a}).encode())
                        for i, a in enumerate([39.99, 40.0, None])])
    rides = msg.json_rides(df)
    got = {r.offset: r.branch for r in msg.branch(rides, F.col("ride.total_amount") >= 40.0, "high", "low").collect()}
    assert got == {0: "low", 1: "high", 2: "low"}


def test_latest_bars_drop_replays_and_cut_offs(spark):
    bar = {"symbol": "Q", "Date": "2020-01-02", "Open": 1.0, "High": 2.0, "Low": 0.5, "Close": 1.5,
           "Adj Close": 1.4, "Volume": 5_000_000_000}
    df = broker(spark, [("stock_bars", 0, json.dumps(bar).encode()),
                        ("stock_bars", 5, json.dumps({**bar, "Close": 9.0}).encode()),
                        ("stock_bars", 6, json.dumps(bar).encode()[:40])])
    got = msg.latest_bars(msg.price_bars(df)).collect()
    assert len(got) == 1 and got[0].Close == 9.0 and got[0].Volume == 5_000_000_000


def test_object_event_paths_all_records(spark):
    payload = {"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": "a%3Db/x+y.csv", "size": 3}}},
                           {"s3": {"bucket": {"name": "b2"}, "object": {"key": "plain"}}}]}
    df = broker(spark, [("object_events", 0, json.dumps(payload).encode()), ("object_events", 1, b"{bad")])
    got = [tuple(r) for r in msg.object_event_paths(df).orderBy("record_index").collect()]
    assert got == [(0, 0, 0, "b", "a=b/x y.csv", 3), (0, 0, 1, "b2", "plain", None)]


def test_avro_codec_round_trip_odd_values():
    ints = np.array([0, -1, 1, 63, 64, -65, 2**31 - 1, -(2**31)], dtype=np.int32)
    floats = np.array([0.0, -1.5, 3.25, 1e30, -0.0, np.inf, 7.0, 1e-30], dtype=np.float32)
    longs = np.array([0, -1, 2**62, -(2**63), 5, 6, 7, 8], dtype=np.int64)
    binary = avro.encode_columns([ints, floats, longs], ["int", "float", "long"])
    assert bytes(binary[0].as_py()) == b"\x00" + np.float32(0).tobytes() + b"\x00"
    assert bytes(binary[1].as_py())[:1] == b"\x01"  # zig-zag of -1
    (i2, f2, l2), valid = avro.decode_column(binary, ["int", "float", "long"])
    assert valid.all()
    np.testing.assert_array_equal(i2, ints)
    np.testing.assert_array_equal(f2, floats)
    np.testing.assert_array_equal(l2, longs)
    empty = avro.encode_columns([np.array([], np.int32)], ["int"])
    assert len(empty) == 0 and isinstance(empty, pa.Array)
