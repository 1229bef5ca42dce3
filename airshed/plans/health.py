"""Public-health views over a data folder: episodes, design values, monthly departures, report cards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas
from airshed.operators import alignment, cleaning, comparison, health, joins, profiles, series, summaries, trends
from airshed.plans.inputs import dimension, readings
from airshed.plans.sql import VALID
from airshed.session import work_dir
from airshed.sources.tables import table_path


def pollution_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of days above 100 per county, with length and peak."""
    return health.pollution_episodes(profiles.county_daily_means(readings(spark, tables_dir)))


def county_design_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three-year high-end daily level that air-quality limits are judged by."""
    return health.design_values(profiles.county_daily_means(readings(spark, tables_dir)))


def month_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month was from the county's normal for that time of year."""
    return health.month_departures(readings(spark, tables_dir))


def county_report_card(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    """One line per county for a yearly public report."""
    return health.report_card(readings(spark, tables_dir), dimension(spark, tables_dir), year)


def county_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each county's air lastingly changed its level."""
    return series.level_shifts(month_departures(spark, tables_dir))


def county_trend_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-term trend, yearly season and remainder of each county's monthly means."""
    return series.trend_season(profiles.county_monthly_means(readings(spark, tables_dir)))


def similar_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five peers of each county: those whose monthly means run most alike, even if shifted in time."""
    monthly = profiles.county_monthly_means(readings(spark, tables_dir))
    return alignment.similar_series(alignment.county_series(monthly, dimension(spark, tables_dir)))


def measure_effect_job(yearly: DataFrame, county: str, out_path: str, measure_year: int = 2020, first: int = 2010, last: int = 2022) -> DataFrame:
    """Stores the comparison counties of ``county`` with their weights, and returns the effect of the measure by year."""
    studied = yearly.where(F.col("year").between(first, last))
    comparison.comparison_weights(studied, county, measure_year).write.mode("overwrite").parquet(out_path)
    weights = yearly.sparkSession.read.schema("gisjoin string, weight double").parquet(out_path)
    return comparison.measure_effect(studied, county, weights)


def measure_effect(spark: SparkSession, tables_dir: str, county: str | None = None) -> DataFrame:
    """What changed from 2020 on in one county, by default the one with the most readings."""
    known = joins.join_dimension(readings(spark, tables_dir), dimension(spark, tables_dir).select("gisjoin"), "gisjoin", "left_semi")
    out = work_dir(spark, "measure_effect")
    trends.yearly_means_counted(known).write.parquet(f"{out}/yearly")
    yearly = spark.read.schema("gisjoin string, year int, avg_aqi double, readings long").parquet(f"{out}/yearly")
    if county is None:
        most = yearly.groupBy("gisjoin").agg(F.sum("readings").alias("n")).orderBy(F.desc("n"), "gisjoin").first()
        county = most.gisjoin if most else ""
    return measure_effect_job(yearly.drop("readings"), county, f"{out}/weights")


def daily_summaries_job(spark: SparkSession, raw_path: str, out_path: str) -> DataFrame:
    """Stores one summary per county and date, in a folder for each year."""
    found = summaries.daily_summaries(cleaning.valid_readings(spark.read.schema(schemas.RAW_READING_WITH_FILE).parquet(raw_path)))
    found.withColumn("year", F.year("date")).hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(out_path)
    return spark.read.parquet(out_path)


def answer_period(stored: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Median, 90th and 99th percentile of each county, from stored summaries of the period alone."""
    return summaries.period_quantiles(stored.where(F.col("year").between(first.year, last.year)), first, last)


def period_quantiles(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2020, 1, 1), last: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Stores the daily summaries, then answers a period from them."""
    stored = daily_summaries_job(spark, table_path(tables_dir, "aqi_raw"), f"{work_dir(spark, 'daily_summaries')}/days")
    return answer_period(stored, first, last)


_DAILY = VALID + """,
daily AS (SELECT gisjoin, d AS date, avg(aqi) AS avg_aqi FROM r GROUP BY 1, 2)"""

POLLUTION_EPISODES_SQL = _DAILY + """,
runs AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY gisjoin ORDER BY date) AS INTEGER) AS run
  FROM daily WHERE avg_aqi > 100
),
peaks AS (
  SELECT *, row_number() OVER (PARTITION BY gisjoin, run ORDER BY avg_aqi DESC, date) AS place FROM runs
)
SELECT gisjoin, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days,
       max(CASE WHEN place = 1 THEN date END) AS peak_date, max(avg_aqi) AS peak_aqi
FROM peaks GROUP BY gisjoin, run
"""

COUNTY_DESIGN_VALUES_SQL = _DAILY + """,
placed AS (
  SELECT gisjoin, CAST(year(date) AS INTEGER) AS year, avg_aqi,
         row_number() OVER (PARTITION BY gisjoin, year(date) ORDER BY avg_aqi) AS place,
         count(*) OVER (PARTITION BY gisjoin, year(date)) AS n
  FROM daily
),
y AS (SELECT gisjoin, year, CAST(n AS INTEGER) AS days, avg_aqi AS p98 FROM placed WHERE place = n - (n - 1) // 50)
SELECT y.gisjoin, y.year, y.days, y.p98, (y.p98 + a.p98 + b.p98) / 3 AS design_value
FROM y LEFT JOIN y a ON a.gisjoin = y.gisjoin AND a.year = y.year - 1
       LEFT JOIN y b ON b.gisjoin = y.gisjoin AND b.year = y.year - 2
"""

MONTH_DEPARTURES_SQL = VALID + """,
m AS (
  SELECT gisjoin, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, sum(aqi) AS s, count(*) AS n
  FROM r GROUP BY 1, 2, 3
)
SELECT m.gisjoin, m.year, m.month, any_value(m.s / m.n) AS avg_aqi, sum(o.s) / sum(o.n) AS normal_aqi,
       CAST(count(o.year) AS INTEGER) AS other_years, any_value(m.s / m.n) - sum(o.s) / sum(o.n) AS departure
FROM m LEFT JOIN m o ON o.gisjoin = m.gisjoin AND o.month = m.month AND o.year <> m.year
GROUP BY 1, 2, 3
"""

COUNTY_REPORT_CARD_SQL = _DAILY + """,
c AS (
  SELECT dim.gisjoin, dim.state, dim.county, count(r.aqi) FILTER (year(d) = 2020) AS readings,
         avg(r.aqi) FILTER (year(d) = 2020) AS avg_aqi, avg(r.aqi) FILTER (year(d) = 2019) AS last
  FROM dim LEFT JOIN r USING (gisjoin) GROUP BY 1, 2, 3
),
s AS (SELECT dim.state, avg(aqi) AS state_avg_aqi FROM dim JOIN r USING (gisjoin) WHERE year(d) = 2020 GROUP BY 1),
days AS (
  SELECT gisjoin, count(*) FILTER (avg_aqi > 100) AS bad, arg_max(date, (avg_aqi, -epoch(date))) AS worst
  FROM daily WHERE year(date) = 2020 GROUP BY 1
)
SELECT c.gisjoin, c.state, c.county, c.readings, c.avg_aqi, c.avg_aqi - c.last AS change, s.state_avg_aqi,
       CASE WHEN c.avg_aqi IS NOT NULL THEN
         1 + (SELECT count(*) FROM c o WHERE o.state = c.state AND o.avg_aqi > c.avg_aqi) END AS state_rank,
       coalesce(days.bad, 0) AS days_over_100, days.worst AS worst_date
FROM c LEFT JOIN s USING (state) LEFT JOIN days USING (gisjoin)
"""
