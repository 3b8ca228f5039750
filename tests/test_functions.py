"""Column functions on hand-written values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gasflow.functions import (
    decimal_digits,
    month_key,
    parse_number,
    parse_timestamp,
    plain_decimal,
    round_digits,
    round_fixed,
    shift_hours,
)
from gasflow.sources.raw import path_filter


def _values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_null_sentinels(spark):
    tokens = ["NAN", "null", "NULL", "-99999", "-9999.0", "-999", "-9.999E+03", "2.0000000000E+00",
              "1.5d", "Infinity", "1e999", "abc", None]
    got = _values(spark, [(t,) for t in tokens], "t string", parse_number(F.col("t")))
    assert got == [None, None, None, None, None, -999.0, None, 2.0, None, None, None, None, None]


def test_parse_timestamp_shapes_and_invalid_dates(spark):
    rows = [
        ("2019-08-01", "10:00:00"), ("8/23/2019", "13:47:35.600"), ("12/31/2019", "1:02:03.5"),
        ("2019-13-01", "00:00:00"), ("0000-00-00", "00:00:00"), ("2019-08-32", "00:00:00"),
        ("2019-02-29", "01:00:00"), ("2019-08-01", None), (None, "10:00:00"), ("2019-08-01", "24:00:00"),
        ("2019-08-01", "23:59:60"), ("2019-08-01", "9:05:07.1234567"), ("2019-8-01", "10:00:00"),
    ]
    got = _values(spark, rows, "d string, t string", parse_timestamp(F.col("d"), F.col("t")))
    assert got[:3] == [
        dt.datetime(2019, 8, 1, 10), dt.datetime(2019, 8, 23, 13, 47, 35, 600000),
        dt.datetime(2019, 12, 31, 1, 2, 3, 500000),
    ]
    assert got[3:] == [None] * 10


def test_round_fixed_is_half_even_on_the_scaled_double(spark):
    got = _values(spark, [(1.00005,), (0.00025,), (None,)], "x double", round_fixed(F.col("x")))
    assert got == [1.0001, 0.0002, None]


def test_round_digits_with_missing_profile(spark):
    df = spark.createDataFrame([(1.23456, 2), (1.23456, None)], "x double, d int")
    got = [r[0] for r in df.select(round_digits(F.col("x"), F.col("d"))).collect()]
    assert got == [1.23, 1.23456]


def test_decimal_digits_counts_plain_form(spark):
    values = [400.0, 1.25, 0.0005, 2.5, 1.2345e-4, 1e7, 415.1473]
    got = _values(spark, [(v,) for v in values], "x double", decimal_digits(F.col("x")))
    assert got == [1, 2, 4, 1, 8, 1, 4]


def test_plain_decimal_text(spark):
    values = [400.0, 0.0005, 401.45, -0.01, 12345678.1234]
    got = _values(spark, [(v,) for v in values], "x double", plain_decimal(F.col("x")))
    assert got == ["400.0", "0.0005", "401.45", "-0.01", "12345678.1234"]


def test_shift_hours_fractional_and_across_month(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 9, 1, 3, 0, 10), -6.0), (dt.datetime(2019, 9, 1, 3, 0, 10), -5.5)],
                               "ts timestamp_ntz, h double")
    got = [r[0] for r in df.select(shift_hours(F.col("ts"), F.col("h"))).collect()]
    assert got == [dt.datetime(2019, 8, 31, 21, 0, 10), dt.datetime(2019, 8, 31, 21, 30, 10)]
    months = [r[0] for r in df.select(month_key(shift_hours(F.col("ts"), F.col("h")))).collect()]
    assert months == ["2019-08", "2019-08"]


def test_path_keywords(spark):
    paths = ["a/201908.dat", "a/201909.dat", "Sync/201908.dat", "b/201907.dat"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    kept = [r[0] for r in df.where(path_filter(F.col("p"), ["201908"], "sync")).collect()]
    assert kept == ["a/201908.dat"]
    one = [r[0] for r in df.where(path_filter(F.col("p"), "201908", None)).collect()]
    assert one == ["a/201908.dat", "Sync/201908.dat"]
    assert df.where(path_filter(F.col("p"))).count() == 4
    assert df.where(path_filter(F.col("p"), ["nothing"])).count() == 0
