"""Column functions on awkward inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightlens.functions import fields
from flightlens.sources.csv_members import classify_lines
from flightlens.sources.result_text import DECIMAL_PATTERN


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).collect()[0].r


@pytest.mark.parametrize(
    "text, expected",
    [("-5.00", -5.0), (" 12.50", 12.5), ("7\t", 7.0), ("0", 0.0), ("NaN", None), ("NA", None), ("", None),
     (None, None), ("1e3", None), ("5.", None), ("--1", None), ("+3", None)],
)
def test_parse_number(spark, text, expected):
    assert _one(spark, text, fields.parse_number) == expected


@pytest.mark.parametrize(
    "text, padded, half, clock, minutes",
    [("700", "0700", "AM", "07:00", 420), ("0000", "0000", "AM", "00:00", 0), ("1159", "1159", "AM", "11:59", 719),
     ("1200", "1200", "PM", "12:00", 720), ("2400", "2400", "PM", "24:00", 1440), ("5", "0005", "AM", "00:05", 5),
     ("2360", None, None, None, None), ("2401", None, None, None, None), ("", None, None, None, None),
     (" 700", None, None, None, None), ("12345", None, None, None, None)],
)
def test_clock_times(spark, text, padded, half, clock, minutes):
    assert _one(spark, text, fields.pad_clock) == padded
    assert _one(spark, text, lambda c: fields.half_day(fields.pad_clock(c))) == half
    assert _one(spark, text, lambda c: fields.format_clock(fields.pad_clock(c))) == clock
    assert _one(spark, text, lambda c: fields.minute_of_day(fields.pad_clock(c))) == minutes


@pytest.mark.parametrize(
    "text, expected",
    [("28/02/2008", dt.date(2008, 2, 28)), ("29/02/2008", dt.date(2008, 2, 29)), ("31/02/2008", None),
     ("2008-03-04", None), ("1/2/2008", None), ("01/13/2008", None), (None, None)],
)
def test_day_first_dates(spark, text, expected):
    assert _one(spark, text, fields.day_first_date) == expected


def test_codes_and_sentences(spark):
    assert _one(spark, "  bbb ", fields.normalize_code) == "BBB"
    assert _one(spark, "AB", fields.is_airport_code) is False
    row = spark.createDataFrame([("AAA", "BBB", "QQ (1)", "10", "07:00", -5.0)], "o string, d string, c string, "
                                "n string, t string, a double")
    got = row.select(fields.describe_leg("o", "d", "c", "n", "t", "a").alias("s")).collect()[0].s
    assert got == "AAA - BBB : QQ (1) 10 at 07:00, delay: -5.00"


def test_text_ends_where_the_pattern_ends(spark):
    # Made-up values that end in a line break or carriage return.
    rows = spark.createDataFrame([("12\n", "1.5\r"), ("12", "1.5")], "clock string, value string")
    found = rows.select(fields.pad_clock("clock"), F.col("value").rlike(DECIMAL_PATTERN)).collect()
    assert [tuple(r) for r in found] == [(None, False), ("0012", True)]
    lines = [("z", "m.csv", 1, "a,b\r"), ("z", "m.csv", 2, "1,2\r\r")]
    texts = classify_lines(spark.createDataFrame(lines, "archive string, member string, line_no int, line string"))
    assert {r.text for r in texts.collect()} == {"a,b", "1,2\r"}
