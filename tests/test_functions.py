"""Scalar functions on small hand-built rows, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeworks.functions import codes, text, time


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_base_code_examples(spark):
    df = one_col(spark, ["B02510", "B00021", "B00009", "B05000", "B0x12", "", None, "b00014"])
    got = [r[0] for r in df.select(codes.base_code("c")).collect()]
    assert got == ["e/9ce", "s/015", "a/009", "e/1388", None, None, None, "s/00e"]


def test_labels_unknown_and_null(spark):
    df = one_col(spark, [1, 6, 7, None], "int")
    got = [r[0] for r in df.select(codes.label_of("c", codes.PAYMENT_LABELS)).collect()]
    assert got == ["credit card", "voided trip", None, None]


def test_title_case_after_any_non_letter(spark):
    df = one_col(spark, ["Mobile", "mbl", "DESKTOP", "mobile-web", "Mobile-Web", "a1b", None, ""])
    got = [r[0] for r in df.select(text.title_case("c")).collect()]
    assert got == ["Mobile", "Mbl", "Desktop", "Mobile-Web", "Mobile-Web", "A1B", None, ""]


def test_unit_numbers(spark):
    df = one_col(spark, ["45.50/Kg", "12", " 7.5/Kg ", "abc/Kg", None, "1/Kg/Kg"])
    got = [r[0] for r in df.select(text.parse_unit_number("c")).collect()]
    assert got == [45.5, 12.0, 7.5, None, None, 1.0]


def test_url_id_and_segments(spark):
    df = one_col(spark, ["https://x.test/v1/character/42", "", None, "https://x.test/v1/location/"])
    got = [r[0] for r in df.select(text.url_id("c")).collect()]
    assert got == [42, None, None, None]


def test_discount_label(spark):
    df = one_col(spark, [50.0, 12.5, 0.0, None], "double")
    got = [r[0] for r in df.select(text.discount_label("c")).collect()]
    assert got == ["50%", "12.5%", "0%", "No discount"]


def test_url_decode_plus_and_escapes(spark):
    df = one_col(spark, ["raw/region%3DGB/GB+1.csv", "%E2%82%AC", "a%ZZ"])
    got = [r[0] for r in df.select(text.url_decode("c")).collect()]
    assert got == ["raw/region=GB/GB 1.csv", "€", None]


def test_utf8_text_rejects_invalid_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"\xff\xfe{}"),), (bytearray(b"{}"),), (None,)], "c binary")
    assert [r[0] for r in df.select(text.utf8_text("c")).collect()] == [None, "{}", None]


def test_durations_and_epochs(spark):
    df = spark.createDataFrame([("2021-06-01 10:00:00", "2021-06-01 11:30:00")], "a string, b string").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    row = df.select(time.duration_hours("a", "b"), time.duration_hours("b", "a"),
                    time.micros_to_wallclock(F.lit(1622592549801117)).cast("string"),
                    time.format_epoch(F.lit(0))).first()
    assert row[0] == 1.5 and row[1] == -1.5
    assert row[2] == "2021-06-02 00:09:09.801117"
    assert row[3] == "1970-01-01 00:00:00"


def test_in_day_is_half_open(spark):
    df = one_col(spark, ["2021-06-15 00:00:00", "2021-06-15 23:59:59", "2021-06-16 00:00:00", None]).select(
        F.col("c").cast("timestamp_ntz").alias("c"))
    got = [r[0] for r in df.select(time.in_day("c", "2021-06-15")).collect()]
    assert got == [True, True, False, None]


def test_parse_literal_python_text(spark):
    df = one_col(spark, ["{'id': 1, 'name': 'None of it', 'ok': True, 'x': None}", "not a dict", None])
    got = df.select(text.parse_literal("c", "id int, name string, ok boolean, x string").alias("r")).collect()
    assert tuple(got[0].r) == (1, "None of it", True, None)
    assert got[2].r is None


def test_parse_literal_long_and_odd_cells(spark):
    long = "None " * 100_000 + "\\\\'" * 200_000  # a string of words and escaped quotes
    cells = ["{'a': '%s', 'b': None}" % long.replace("\\\\", "\\"), """{"a": "it's None", 'b': [True, None]}""", "{'a': 'open, 'b': None", ""]
    rows = spark.createDataFrame(list(enumerate(cells)), "i int, c string").select("i", text.parse_literal("c", "a string, b string").alias("r"))
    got = {r.i: r.r for r in rows.collect()}
    assert got[0].a == "None " * 100_000 + "'" * 200_000 and got[0].b is None
    assert tuple(got[1]) == ("it's None", "[true,null]")


def test_parse_timestamp_lenient_and_strict(spark):
    df = one_col(spark, ["2021-06-01 10:00:00", "June 1"])
    got = [r[0] for r in df.select(time.parse_timestamp("c")).collect()]
    assert got[0].hour == 10 and got[1] is None


def test_date_parts(spark):
    df = one_col(spark, ["2021-06-15 13:45:10"]).select(F.col("c").cast("timestamp_ntz").alias("c"))
    parts = time.date_parts("c")
    row = df.select(*[v.alias(k) for k, v in parts.items()]).first()
    assert str(row.date) == "2021-06-15" and row.day_of_month == 15
    assert row.hour_start.hour == 13 and row.hour_start.minute == 0 and row.month_start.day == 1
