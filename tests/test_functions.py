"""Column expressions on small hand-made rows, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType

from quarry.functions import (
    format_duration,
    lenient_cast,
    parse_score,
    percentage,
    complement_percentage,
    seconds_between,
    truncated_int_from_text,
    utc_timestamp_from_text,
    utc_year_from_epoch,
    year_from_text,
)


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_year_from_text(spark):
    texts = ["Jan 5, 1971", "unknown", "Jan 5-6, 1999", "Jan 5 1999", "Jan 5, 1999, x", None, "Feb 2,  2001 ", "Mar 1, 99999999999", "Apr 1, +1990"]
    got = _one(spark, [(t,) for t in texts], "d string", year_from_text("d"))
    assert got == [1971, None, 1999, None, 1999, None, 2001, None, 1990]


def test_lenient_age(spark):
    texts = ["34.7", "-34.7", "abc", " 33 ", "17", "", "n/a", ".5", "1e3", "99999999999", "-0.9"]
    got = _one(spark, [(t,) for t in texts], "a string", truncated_int_from_text("a"))
    assert got == [34, -34, None, 33, 17, None, None, 0, None, None, 0]


def test_format_duration(spark):
    got = _one(spark, [(90061,), (-3700,), (0,), (None,)], "s long", format_duration("s"))
    assert got == [
        "1 days, 1 hours, 1 minutes, 1 seconds",
        "0 days, -1 hours, -1 minutes, -40 seconds",
        "0 days, 0 hours, 0 minutes, 0 seconds",
        None,
    ]


def test_percentage_rounds_half_up_exactly(spark):
    rows = [(2, 3), (1, 2), (1, 8), (0, 0), (1, 3), (5, 5)]
    df = spark.createDataFrame(rows, "w long, p long")
    got = [tuple(r) for r in df.select(percentage("w", "p"), complement_percentage("w", "p")).collect()]
    assert got == [(66.67, 33.33), (50.0, 50.0), (12.5, 87.5), (None, None), (33.33, 66.67), (100.0, 0.0)]


def test_parse_score(spark):
    got = _one(spark, [("8.5/10",), ("78/100",), ("",), ("7.0/10 ",), (None,), ("6/10/10",)], "s string", parse_score("s", "/10"))
    assert got == [8.5, None, None, None, None, None]
    got = _one(spark, [("87.9/100",), ("87/100",), ("",)], "s string", parse_score("s", "/100"))
    assert got == [87.9, 87.0, None]


def test_lenient_casts(spark):
    df = spark.createDataFrame([(87.9, 2, 5_000_000_000, "12")], "d double, f int, b long, s string")
    row = df.select(
        lenient_cast("d", DoubleType(), IntegerType()),
        lenient_cast("f", IntegerType(), BooleanType()),
        lenient_cast("b", LongType(), IntegerType()),
        lenient_cast("s", StringType(), IntegerType()),
    ).first()
    assert tuple(row) == (87, True, None, 12)


def test_timestamps_are_utc_whatever_the_session_zone(spark):
    texts = ["2017-08-07 13:20:00", "2017-08-07T13:20:00Z", "2017-08-07T13:20:00", "2017-08-07", "bad", "2017-02-30 10:00:00"]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, [(t,) for t in texts], "s string", F.unix_seconds(utc_timestamp_from_text("s")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [1502112000, 1502112000, 1502112000, 1502064000, None, None]


def test_seconds_between(spark):
    df = spark.createDataFrame([("2017-08-07 13:20:00", "2017-08-07 13:56:30"), ("2017-08-07 13:20:00", None)], "a string, b string")
    got = [r[0] for r in df.select(seconds_between(utc_timestamp_from_text("a"), utc_timestamp_from_text("b"))).collect()]
    assert got == [2190, None]


def test_utc_year_from_epoch(spark):
    got = _one(spark, [(0,), (1672531199,), (1672531200,), (-1,)], "s long", utc_year_from_epoch("s"))
    assert got == [1970, 2022, 2023, 1969]
