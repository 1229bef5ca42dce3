import datetime as dt

import pytest
from pyspark.sql import functions as F

from airshed.functions import calendar
from airshed.functions.formatting import shortest_decimal, shortest_decimal_py
from airshed.functions.text import csv_fields, parse_int, strip_one_cr
from tests.helpers import ms


@pytest.mark.parametrize("day,us_week,us_year,iso_week,iso_year", [
    ("2016-12-31", 53, 2016, 52, 2016),
    ("2019-12-28", 52, 2019, 52, 2019),
    ("2019-12-29", 1, 2020, 52, 2019),
    ("2019-12-30", 1, 2020, 1, 2020),
    ("2021-01-01", 1, 2021, 53, 2020),
])
def test_week_rules(spark, day, us_week, us_year, iso_week, iso_year):
    d = F.to_date(F.lit(day))
    row = spark.range(1).select(calendar.us_week(d), calendar.us_week_year(d),
                                calendar.iso_week(d), calendar.iso_week_year(d)).first()
    assert tuple(row) == (us_week, us_year, iso_week, iso_year)


def test_us_weeks_match_python_for_every_day(spark):
    days = spark.range(0, 366 * 30).select(F.date_add(F.lit(dt.date(1995, 1, 1)), F.col("id").cast("int")).alias("d"))
    got = days.select("d", calendar.us_week("d").alias("w"), calendar.us_week_year("d").alias("y")).collect()
    for r in got:
        d = r["d"]
        sat = d + dt.timedelta(days=(5 - d.weekday()) % 7)
        assert (r["w"], r["y"]) == ((sat.timetuple().tm_yday - 1) // 7 + 1, sat.year)


def test_utc_date_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.range(1).select(calendar.utc_date(F.lit(1577836799999)).alias("a"),
                                    calendar.utc_date(F.lit(1577836800000)).alias("b"),
                                    calendar.utc_date(F.lit(-1)).alias("c")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["a"] == dt.date(2019, 12, 31) and row["b"] == dt.date(2020, 1, 1)
    assert row["c"] == dt.date(1969, 12, 31)


def test_names(spark):
    d = calendar.utc_date(F.lit(ms(2020, 1, 1)))
    row = spark.range(1).select(calendar.weekday_name(d), calendar.month_name(d)).first()
    assert tuple(row) == ("WEDNESDAY", "JANUARY")


@pytest.mark.parametrize("text,value", [
    ("42", 42), ("+7", 7), ("-1", -1), ("007", 7), ("2147483647", 2147483647),
    ("2147483648", None), (" 42", None), ("42 ", None), ("42.5", None), ("", None),
    ("None", None), ("N/A", None), (None, None), ("4٢", None),
])
def test_parse_int(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(parse_int(F.col("t"), "int")).first()
    assert row[0] == value


@pytest.mark.parametrize("line,fields", [
    ("a,1,2", ["a", "1", "2"]),
    ('"a",1,2', ["a", "1", "2"]),
    ('"a,b",1,2', ["a,b", "1", "2"]),
    ('"a""b",1', ['a"b', "1"]),
    ("a,,2", ["a", "", "2"]),
    ("a,1,2,", ["a", "1", "2", ""]),
    ("a", ["a"]),
])
def test_csv_fields(spark, line, fields):
    row = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line"))).first()
    assert row[0] == fields


def test_strip_one_cr(spark):
    rows = spark.createDataFrame([("a\r",), ("a\r\r",), ("a",)], "line string").select(
        strip_one_cr(F.col("line"))).collect()
    assert [r[0] for r in rows] == ["a", "a\r", "a"]


@pytest.mark.parametrize("x,text", [
    (42.0, "42.0"), (41.25, "41.25"), (0.1, "0.1"), (1 / 3, "0.3333333333333333"),
    (-1.0, "-1.0"), (0.0, "0.0"), (1e-5, "0.00001"), (1.5e16, "15000000000000000.0"),
    (200 / 3, "66.66666666666667"),
])
def test_shortest_decimal(spark, x, text):
    assert shortest_decimal_py(x) == text
    assert float(text) == x
    row = spark.createDataFrame([(x,)], "x double").select(shortest_decimal("x")).first()
    assert row[0] == text
