"""Trend jobs: weekly and yearly series, deltas, largest rises and drops, slopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.operators import joins, trends
from airshed.plans.inputs import dimension, readings
from airshed.plans.sql import VALID, US_WEEK, US_WEEK_YEAR


def weekly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.weekly_means(readings(spark, tables_dir), "us", "week")


def weekly_means_calendar_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.weekly_means(readings(spark, tables_dir), "us", "calendar")


def yearly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.yearly_means(readings(spark, tables_dir))


def weekly_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.weekly_deltas(weekly_means(spark, tables_dir))


def decade_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.yearly_deltas(yearly_means(spark, tables_dir), 10)


def weekly_max_rise(spark: SparkSession, tables_dir: str, week_rule: str = "us",
                    year_basis: str = "week", order: str = "time") -> DataFrame:
    """Largest rise between consecutive observed weeks per county."""
    weekly = trends.weekly_means(readings(spark, tables_dir), week_rule, year_basis)
    return trends.weekly_max_change(weekly, order, "rise")


def weekly_max_rise_text_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly rise with calendar-year buckets and text order of 'year,week'."""
    return weekly_max_rise(spark, tables_dir, "us", "calendar", "text")


def weekly_max_rise_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_max_rise(spark, tables_dir, "iso", "week", "time")


def weekly_max_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.weekly_max_change(weekly_means(spark, tables_dir), "time", "drop")


def decade_max_rise(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.decade_max_rise(yearly_means(spark, tables_dir), 10)


def decade_rise_by_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.calendar_decade_max_rise(yearly_means(spark, tables_dir), 10)


def year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.previous_year_change(yearly_means(spark, tables_dir))


def county_trend_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.trend_slope(yearly_means(spark, tables_dir))


def county_rolling_mean_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.rolling_mean(readings(spark, tables_dir), 7)


def top_weekly_rise_counties(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k counties with the largest weekly rise, named by a left join to the dimension."""
    top = (weekly_max_rise(spark, tables_dir)
           .orderBy(F.col("rise").desc(), F.col("gisjoin").asc()).limit(k))
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("rise").desc(), F.col("gisjoin").asc())))
    named = joins.join_dimension(ranked, dimension(spark, tables_dir).select("gisjoin", "state", "county"),
                                 "gisjoin", "left")
    return named.select("rank", "gisjoin", "rise", "from_year", "from_week", "to_year", "to_week",
                        "state", "county")


_WEEKLY = f"""
weekly AS (
  SELECT gisjoin, {US_WEEK_YEAR} AS year, {US_WEEK} AS week, avg(aqi) AS avg_aqi FROM r GROUP BY 1, 2, 3
)"""

_YEARLY = """
yearly AS (SELECT gisjoin, CAST(year(d) AS INTEGER) AS year, avg(aqi) AS avg_aqi FROM r GROUP BY 1, 2)"""

WEEKLY_MEANS_SQL = VALID + ", " + _WEEKLY + """
SELECT * FROM weekly
"""

WEEKLY_MEANS_CALENDAR_YEAR_SQL = VALID + f"""
SELECT gisjoin, CAST(year(d) AS INTEGER) AS year, {US_WEEK} AS week, avg(aqi) AS avg_aqi FROM r GROUP BY 1, 2, 3
"""

YEARLY_MEANS_SQL = VALID + ", " + _YEARLY + """
SELECT * FROM yearly
"""

WEEKLY_DELTAS_SQL = VALID + ", " + _WEEKLY + """
SELECT gisjoin, year, week, avg_aqi,
       lead(year) OVER w AS next_year, lead(week) OVER w AS next_week,
       lead(avg_aqi) OVER w - avg_aqi AS delta
FROM weekly WINDOW w AS (PARTITION BY gisjoin ORDER BY year, week)
"""

DECADE_DELTAS_SQL = VALID + ", " + _YEARLY + """
SELECT gisjoin, year, avg_aqi, lead(year, 10) OVER w AS to_year, lead(avg_aqi, 10) OVER w - avg_aqi AS delta
FROM yearly WINDOW w AS (PARTITION BY gisjoin ORDER BY year)
"""


def _max_change_sql(series: str, order: str, value: str, name: str) -> str:
    return f"""
, pairs AS (
  SELECT gisjoin, year AS from_year, week AS from_week,
         lead(year) OVER w AS to_year, lead(week) OVER w AS to_week,
         {value} AS v, row_number() OVER w AS pos
  FROM {series} WINDOW w AS (PARTITION BY gisjoin ORDER BY {order})
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY gisjoin ORDER BY v DESC, pos) AS rn FROM pairs WHERE v > 0
)
SELECT c.gisjoin, b.from_year, b.from_week, b.to_year, b.to_week, coalesce(b.v, 0.0) AS {name}
FROM (SELECT DISTINCT gisjoin FROM {series}) c LEFT JOIN best b ON b.gisjoin = c.gisjoin AND b.rn = 1
"""


WEEKLY_MAX_RISE_SQL = VALID + ", " + _WEEKLY + _max_change_sql(
    "weekly", "year, week", "lead(avg_aqi) OVER w - avg_aqi", "rise")

WEEKLY_MAX_DROP_SQL = VALID + ", " + _WEEKLY + _max_change_sql(
    "weekly", "year, week", "avg_aqi - lead(avg_aqi) OVER w", "drop")

WEEKLY_MAX_RISE_TEXT_ORDER_SQL = VALID + f""",
weekly_cal AS (
  SELECT gisjoin, CAST(year(d) AS INTEGER) AS year, {US_WEEK} AS week, avg(aqi) AS avg_aqi FROM r GROUP BY 1, 2, 3
)""" + _max_change_sql("weekly_cal", "CAST(year AS VARCHAR) || ',' || CAST(week AS VARCHAR)",
                       "lead(avg_aqi) OVER w - avg_aqi", "rise")

WEEKLY_MAX_RISE_ISO_SQL = VALID + """,
weekly_iso AS (
  SELECT gisjoin, CAST(isoyear(d) AS INTEGER) AS year, CAST(weekofyear(d) AS INTEGER) AS week,
         avg(aqi) AS avg_aqi FROM r GROUP BY 1, 2, 3
)""" + _max_change_sql("weekly_iso", "year, week", "lead(avg_aqi) OVER w - avg_aqi", "rise")

DECADE_MAX_RISE_SQL = VALID + ", " + _YEARLY + """,
pairs AS (
  SELECT gisjoin, year AS from_year, lead(year, 10) OVER w AS to_year, lead(avg_aqi, 10) OVER w - avg_aqi AS v
  FROM yearly WINDOW w AS (PARTITION BY gisjoin ORDER BY year)
),
best AS (SELECT *, row_number() OVER (PARTITION BY gisjoin ORDER BY v DESC, from_year) AS rn FROM pairs WHERE v > 0)
SELECT c.gisjoin, b.from_year, b.to_year, coalesce(b.v, 0.0) AS rise
FROM (SELECT DISTINCT gisjoin FROM yearly) c LEFT JOIN best b ON b.gisjoin = c.gisjoin AND b.rn = 1
"""

DECADE_RISE_BY_CALENDAR_SQL = VALID + ", " + _YEARLY + """,
pairs AS (
  SELECT a.gisjoin, a.year AS from_year, b.year AS to_year, b.avg_aqi - a.avg_aqi AS v
  FROM yearly a JOIN yearly b ON a.gisjoin = b.gisjoin AND b.year = a.year + 10
),
best AS (SELECT *, row_number() OVER (PARTITION BY gisjoin ORDER BY v DESC, from_year) AS rn FROM pairs WHERE v > 0)
SELECT c.gisjoin, b.from_year, b.to_year, coalesce(b.v, 0.0) AS rise
FROM (SELECT DISTINCT gisjoin FROM yearly) c LEFT JOIN best b ON b.gisjoin = c.gisjoin AND b.rn = 1
"""

TOP_WEEKLY_RISE_COUNTIES_SQL = """
WITH rise AS (""" + WEEKLY_MAX_RISE_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY rise DESC, gisjoin) AS INTEGER) AS rank, gisjoin, rise,
       from_year, from_week, to_year, to_week, state, county
FROM (SELECT * FROM rise ORDER BY rise DESC, gisjoin LIMIT 10) t
LEFT JOIN (SELECT DISTINCT GISJOIN AS gisjoin,
                  regexp_extract(source_file, '^linkedGeometry_(.*)\\.json$', 1) AS state,
                  properties.NAME10 AS county FROM county_features) f USING (gisjoin)
"""

YEAR_OVER_YEAR_CHANGE_SQL = VALID + ", " + _YEARLY + """
SELECT gisjoin, year, avg_aqi, lag(year) OVER w AS prev_year, avg_aqi - lag(avg_aqi) OVER w AS change
FROM yearly WINDOW w AS (PARTITION BY gisjoin ORDER BY year)
"""

COUNTY_TREND_SLOPE_SQL = VALID + ", " + _YEARLY + """
SELECT gisjoin, CAST(count(*) AS INTEGER) AS years, min(year) AS first_year, max(year) AS last_year,
       CASE WHEN count(*) >= 2 THEN regr_slope(avg_aqi, year) END AS slope
FROM yearly GROUP BY gisjoin
"""

COUNTY_ROLLING_MEAN_7D_SQL = VALID + """,
daily AS (SELECT gisjoin, d, sum(aqi) AS s, count(*) AS n FROM r GROUP BY 1, 2)
SELECT gisjoin, d AS date,
       sum(s) OVER w / sum(n) OVER w AS avg_aqi_7d, CAST(sum(n) OVER w AS BIGINT) AS readings_7d
FROM daily WINDOW w AS (PARTITION BY gisjoin ORDER BY d RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""
