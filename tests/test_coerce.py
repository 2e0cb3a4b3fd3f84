"""Typed conversion: each declared type's accepted forms and defaults, in UTC."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadwright.functions import coerce

UTC = dt.timezone.utc


def convert(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    return [r.v for r in df.orderBy("i").select(fn(F.col("raw")).alias("v")).collect()]


def test_integer(spark):
    good = ["7", "+7", "007", " 7 ", "-12", "9223372036854775807"]
    bad = ["", "1.5", "1e3", "0x1F", "abc", "9223372036854775808", "1 2", "+"]
    assert convert(spark, good, coerce.to_integer) == [7, 7, 7, 7, -12, 9223372036854775807]
    assert convert(spark, bad, coerce.to_integer) == [0] * len(bad)


def test_float(spark):
    got = convert(spark, ["1.5", ".5", "1e3", "inf", "-Infinity", "nan", "-0.0", "1.", " 2 "], coerce.to_float)
    assert got[:3] == [1.5, 0.5, 1000.0]
    assert got[3] == math.inf and got[4] == -math.inf and math.isnan(got[5])
    assert got[6] == 0.0 and math.copysign(1, got[6]) == -1
    assert got[7:] == [1.0, 2.0]
    assert convert(spark, ["", "1d", "0x1p3", "abc", "1,5"], coerce.to_float) == [0.0] * 5


def test_string_drops_decode_marks(spark):
    assert convert(spark, ["a\ufffdb", "", " x "], coerce.clean_text) == ["ab", "", " x "]


@pytest.mark.parametrize("fn,tz", [(coerce.to_timestamp_multi, UTC), (coerce.to_datetime, None)])
def test_timestamps(spark, fn, tz):
    values = ["2020-01-02 03:04:05 UTC", "2020-01-02 03:04:05", "2020-1-2 3:4:5", "2020-01-02 03:04:05 GMT",
              "2020-01-02", "", "2020-02-30", "2020-01-02T03:04:05", "2020-01-02 03:04:05.5",
              "2020-01-02 03:04:05 PST", "2020-01-02 03:04:60", "yesterday"]
    got = convert(spark, values, fn)
    if tz is not None:
        got = [g.astimezone(UTC).replace(tzinfo=None) if g.tzinfo else g for g in got]
    t = dt.datetime(2020, 1, 2, 3, 4, 5)
    epoch = dt.datetime(1970, 1, 1)
    assert got == [t, t, t, t, dt.datetime(2020, 1, 2)] + [epoch] * 7


def test_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2020-01-02 03:04:05",)], "raw string")
        r = df.select(F.unix_timestamp(coerce.to_timestamp_multi(F.col("raw"))).alias("s"),
                      coerce.to_datetime(F.col("raw")).cast("string").alias("ntz")).first()
        assert r.s == int(dt.datetime(2020, 1, 2, 3, 4, 5, tzinfo=UTC).timestamp())
        assert r.ntz == "2020-01-02 03:04:05"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_numeric_and_date(spark):
    assert convert(spark, ["863", " -1.25 ", "1.5000000000000", "", "1.0000000001", "abc", "1e3"], coerce.to_numeric) == [
        Decimal("863"), Decimal("-1.25"), Decimal("1.5"), 0, 0, 0, 0]
    got = convert(spark, ["2020-02-29", "2021-02-29", "2020-1-2", "02/01/2020", ""], coerce.to_date)
    assert got == [dt.date(2020, 2, 29)] + [dt.date(1970, 1, 1)] * 4


def test_year_to_date(spark):
    assert convert(spark, ["1984", "197x", "", " 1984", "19845"], coerce.year_to_date) == [
        dt.date(1984, 1, 1), None, None, None, None]


def test_unknown_type(spark):
    assert convert(spark, ["yes"], lambda c: coerce.convert(c, "BOOLEAN")) == [""]
    with pytest.raises(ValueError):
        coerce.convert(F.col("x"), "BOOLEAN", on_unknown="error")


def test_fill_default_text(spark):
    df = spark.createDataFrame([("",), (" ",), ("7",)], "raw string")
    got = [r.v for r in df.select(coerce.fill_default_text(F.col("raw"), "TIMESTAMP").alias("v")).collect()]
    assert got == ["1970-01-01 00:00:00", " ", "7"]


def test_cell_issue(spark):
    df = spark.createDataFrame(
        [("", "INTEGER"), ("x", "INTEGER"), ("7", "INTEGER"), ("", "STRING"), ("yes", "BOOLEAN"), ("nan", "FLOAT")],
        "raw string, t string",
    )
    got = [r.v for r in df.select(coerce.cell_issue(F.col("raw"), F.col("t")).alias("v")).collect()]
    assert got == ["empty", "invalid", None, None, "unknown_type", None]


def test_decode_text_drops_undecodable_bytes(spark):
    # Made-up byte strings: an invalid UTF-8 byte between two letters, and Latin-1 text.
    df = spark.createDataFrame([(bytearray(b"a\xffb"),), (bytearray("café".encode("latin-1")),)], "b binary")
    utf8 = [r.v for r in df.select(coerce.decode_text(F.col("b")).alias("v")).collect()]
    latin = [r.v for r in df.select(coerce.decode_text(F.col("b"), "ISO-8859-1").alias("v")).collect()]
    assert utf8 == ["ab", "caf"]
    assert latin == ["aÿb", "café"]
