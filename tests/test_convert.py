"""Value conversions: edge cases, errors, and UTF-8 repair against Python's decoder."""

import datetime
import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapkeep.functions import convert as cv


def one(spark, fn, value, dtype):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("v", dtype)]))
    return df.select(fn(F.col("v"), dtype).alias("out")).first()["out"]


TS = T.TimestampType()
STR = T.StringType()


@pytest.mark.parametrize(
    "value,dtype,expected",
    [
        ("2024-01-01 00:00:07.9", STR, 1704067207000),
        ("1969-12-31 23:59:59.5", STR, -1000),
        ("", STR, 0),
        (None, STR, 0),
        (datetime.datetime(1970, 1, 1, 12, 34, 56), TS, 45296000),
        (datetime.datetime(1970, 1, 1, 12, 34, 56), T.TimestampNTZType(), 45296000),
        (None, TS, 0),
    ],
)
def test_epoch_millis(spark, value, dtype, expected):
    assert one(spark, cv.datetime_to_epoch_millis, value, dtype) == expected


def test_decimal_to_double(spark):
    assert one(spark, cv.decimal_to_double, decimal.Decimal("12.50"), T.DecimalType(12, 2)) == 12.5
    assert one(spark, cv.decimal_to_double, None, T.DecimalType(12, 2)) == 0.0


def test_timestamp_to_text(spark):
    assert one(spark, cv.timestamp_to_text, "2024-01-01 00:00:07", STR) == "Mon Jan 01 00:00:07 UTC 2024"
    assert one(spark, cv.timestamp_to_text, "", STR) == ""
    assert one(spark, cv.timestamp_to_text, None, TS) == ""


def test_timestamp_to_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = datetime.datetime(2024, 1, 1, 0, 0, 7, tzinfo=datetime.timezone.utc)
        assert one(spark, cv.timestamp_to_text, ts, TS) == "Mon Jan 01 00:00:07 UTC 2024"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "value,dtype,expected",
    [
        ("2024-01-01", STR, 19723),
        ("1970-01-01", STR, 0),
        ("1969-12-31", STR, -1),
        ("", STR, 0),
        (None, STR, 0),
        (datetime.date(1000, 1, 1), T.DateType(), -354285),
    ],
)
def test_epoch_days(spark, value, dtype, expected):
    assert one(spark, cv.date_to_epoch_days, value, dtype) == expected


def test_epoch_days_rejects_impossible_date(spark):
    with pytest.raises(Exception):
        one(spark, cv.date_to_epoch_days, "2024-02-30", STR)


@pytest.mark.parametrize(
    "value,dtype,expected",
    [
        ("2024-01-01", STR, 2024),
        ("99", STR, 1970),
        (None, STR, 1970),
        (datetime.date(1901, 1, 1), T.DateType(), 1901),
        (2024, T.ShortType(), 2024),
    ],
)
def test_year(spark, value, dtype, expected):
    assert one(spark, cv.year_to_int, value, dtype) == expected


@pytest.mark.parametrize(
    "value,dtype,expected",
    [
        (decimal.Decimal("12.50"), T.DecimalType(12, 2), "12.50"),
        (decimal.Decimal("0"), T.DecimalType(12, 2), "0.00"),
        (decimal.Decimal("-0.05"), T.DecimalType(12, 2), "-0.05"),
        (decimal.Decimal("0.0500"), T.DecimalType(5, 4), "0.0500"),
        (decimal.Decimal("0.0000000100"), T.DecimalType(20, 10), "0.0000000100"),
        (decimal.Decimal("-9999999999.99"), T.DecimalType(12, 2), "-9999999999.99"),
        (None, T.DecimalType(12, 2), ""),
    ],
)
def test_decimal_to_text(spark, value, dtype, expected):
    assert one(spark, cv.decimal_to_text, value, dtype) == expected


@pytest.mark.parametrize(
    "value,dtype,expected",
    [
        ("true", STR, 1),
        ("false", STR, 0),
        ("", STR, 0),
        (None, STR, 0),
        ("-128", STR, -128),
        (True, T.BooleanType(), 1),
        (None, T.BooleanType(), 0),
        (127, T.ByteType(), 127),
        (-1, T.ByteType(), -1),
    ],
)
def test_boolean_to_int(spark, value, dtype, expected):
    assert one(spark, cv.boolean_to_int, value, dtype) == expected


def test_boolean_to_int_is_case_sensitive(spark):
    with pytest.raises(Exception):
        one(spark, cv.boolean_to_int, "TRUE", STR)


def test_value_to_text(spark):
    assert one(spark, cv.value_to_text, bytearray(b"\xffA"), T.BinaryType()) == "�A"
    assert one(spark, cv.value_to_text, None, T.BinaryType()) == ""
    assert one(spark, cv.value_to_text, bytearray(b""), T.BinaryType()) == ""
    decomposed = "été".encode()
    assert one(spark, cv.value_to_text, bytearray(decomposed), T.BinaryType()) == "été"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=20))
def test_value_to_text_matches_python_decoder(spark, blobs):
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(blobs)], "i int, b binary")
    got = {r["i"]: r["t"] for r in df.select("i", cv.value_to_text(F.col("b"), T.BinaryType()).alias("t")).collect()}
    for i, b in enumerate(blobs):
        assert got[i] == b.decode("utf-8", "replace")


@pytest.mark.parametrize(
    "value,dtype,expected",
    [
        (bytearray(b"\x00"), T.BinaryType(), False),
        (bytearray(b"\x01"), T.BinaryType(), True),
        (bytearray(b"\x02"), T.BinaryType(), None),
        (bytearray(b"\x00\x01"), T.BinaryType(), None),
        (None, T.BinaryType(), None),
        (True, T.BooleanType(), True),
        (1, T.LongType(), True),
        (5, T.LongType(), None),
    ],
)
def test_bit_to_boolean(spark, value, dtype, expected):
    assert one(spark, cv.bit_to_boolean, value, dtype) == expected


@pytest.mark.parametrize(
    "value,expected",
    [("[0000000000000000000000ff]", "0000000000000000000000ff"), ("[a[b]]", "ab"), (None, None)],
)
def test_object_id_to_text(spark, value, expected):
    assert one(spark, cv.object_id_to_text, value, STR) == expected


def test_object_id_struct(spark):
    dtype = T.StructType([T.StructField("oid", T.StringType())])
    assert one(spark, cv.object_id_to_text, ("65a1",), dtype) == "65a1"
