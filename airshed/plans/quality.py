"""Data-quality jobs over the raw export and the county features."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions import calendar
from airshed.operators import cleaning, csv_lines, quality
from airshed.plans.inputs import dimension, locations, readings
from airshed.session import work_dir
from airshed.sources import tables
from airshed.sources.withdrawals import ExportStore
from airshed.plans.sql import VALID, US_WEEK, US_WEEK_YEAR


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_readings(readings(spark, tables_dir, ("source_file",)))


def readings_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct reading once, so that repeated deliveries don't weigh on the means."""
    return quality.first_deliveries(readings(spark, tables_dir, ("source_file", "file_time")))


def published_mean_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far late deliveries moved each yearly mean after it was published."""
    return quality.published_mean_revisions(readings(spark, tables_dir, ("file_time",)))


def store_exports_job(spark: SparkSession, raw_path: str, store_path: str) -> ExportStore:
    """Stores the valid readings of a raw export with their files and means, so that files can be withdrawn."""
    store = ExportStore(spark, store_path)
    store.store(cleaning.valid_readings(spark.read.schema(schemas.RAW_READING_WITH_FILE).parquet(raw_path), ("source_file",)))
    return store


def withdraw_export(spark: SparkSession, tables_dir: str, source_files: list[str] | None = None) -> DataFrame:
    """Stores all exports, then withdraws faulty files: by default the one with the most readings."""
    store = store_exports_job(spark, tables.table_path(tables_dir, "aqi_raw"), f"{work_dir(spark, 'withdraw_export')}/store")
    if source_files is None:
        fullest = store.readings().groupBy("source_file").count().orderBy(F.desc("count"), "source_file").first()
        source_files = [fullest.source_file] if fullest else []
    return store.withdraw(source_files)


def reconcile_feeds_job(spark: SparkSession, raw_path: str, lines_path: str, out_dir: str) -> DataFrame:
    """Compares a raw export with flattened CSV lines; writes the ``unmatched`` readings of both."""
    raw = cleaning.valid_readings(spark.read.schema(schemas.RAW_READING_WITH_FILE).parquet(raw_path))
    lines = csv_lines.csv_readings(spark.read.schema(schemas.CSV_LINES).parquet(lines_path))
    compared = quality.compare_feeds(raw, lines).persist(StorageLevel.DISK_ONLY)
    quality.unmatched(compared).write.mode("overwrite").parquet(f"{out_dir}/unmatched")
    quality.reconciliation(compared).write.mode("overwrite").parquet(f"{out_dir}/counties")
    compared.unpersist()
    return spark.read.parquet(f"{out_dir}/counties")


def exports_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched and unmatched readings of the raw and the CSV feed, per county and year."""
    return reconcile_feeds_job(spark, tables.table_path(tables_dir, "aqi_raw"), tables.table_path(tables_dir, "aqi_csv_lines"),
                               work_dir(spark, "exports_reconciliation"))


def county_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.name_collisions(locations(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrivals(readings(spark, tables_dir, ("source_file", "file_time")))


def file_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.file_ingest_summary(cleaning.classify(tables.raw_readings(spark, tables_dir)))


def county_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.county_coverage(readings(spark, tables_dir), locations(spark, tables_dir))


def unknown_county_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_codes(readings(spark, tables_dir), locations(spark, tables_dir))


def counties_without_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.counties_without_readings(dimension(spark, tables_dir), readings(spark, tables_dir))


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct UTC date of the valid readings, with its calendar parts."""
    dates = readings(spark, tables_dir).select(calendar.utc_date("epoch_ms").alias("date")).distinct()
    d = F.col("date")
    return dates.select(
        "date", calendar.weekday_name(d).alias("weekday"), calendar.month_name(d).alias("month"),
        F.year(d).alias("year"), calendar.us_week(d).alias("us_week"),
        calendar.us_week_year(d).alias("us_week_year"), calendar.iso_week(d).alias("iso_week"),
        calendar.iso_week_year(d).alias("iso_week_year"))


DUPLICATE_READINGS_SQL = VALID + """
SELECT gisjoin, epoch_ms, aqi, count(*) AS copies, count(DISTINCT source_file) AS files
FROM r GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

COUNTY_NAME_COLLISIONS_SQL = """
WITH loc AS (
  SELECT GISJOIN AS gisjoin, regexp_extract(source_file, '^linkedGeometry_(.*)\\.json$', 1) AS state,
         properties.NAME10 AS county FROM county_features
)
SELECT county, count(DISTINCT gisjoin) AS counties, count(DISTINCT state) AS states
FROM loc WHERE county IS NOT NULL GROUP BY county HAVING count(DISTINCT gisjoin) >= 2
"""

LATE_ARRIVALS_SQL = VALID + """,
late AS (
  SELECT *, CAST(regexp_extract(source_file, '\\.([0-9]{4}-[0-9]{2})\\.raw_data\\.json$', 1) || '-01' AS DATE) AS fm
  FROM r
)
SELECT source_file, max(file_time) AS file_time, count(*) AS late_rows, min(epoch_ms) AS oldest_epoch_ms,
       CAST(floor((epoch_ms(max(file_time)) - min(epoch_ms)) / 86400000) AS BIGINT) AS max_lag_days
FROM late WHERE epoch_ms < epoch_ms(CAST(fm AS TIMESTAMP)) GROUP BY source_file
"""

FILE_INGEST_SUMMARY_SQL = VALID + """
SELECT a.source_file, max(a.file_time) AS file_time, count(*) AS rows,
       count(v.ok) AS valid_rows, count(*) - count(v.ok) AS rejected_rows,
       min(v.e) AS min_epoch_ms, max(v.e) AS max_epoch_ms
FROM (SELECT *, row_number() OVER () AS rid FROM aqi_raw) a
LEFT JOIN LATERAL (
  SELECT 1 AS ok, CAST(a.epoch_time."$numberLong" AS BIGINT) AS e
  WHERE a.GISJOIN IS NOT NULL
    AND regexp_full_match(a.aqi, '[+-]?[0-9]+') AND TRY_CAST(a.aqi AS INTEGER) IS NOT NULL
    AND regexp_full_match(a.epoch_time."$numberLong", '[+-]?[0-9]+')
    AND TRY_CAST(a.epoch_time."$numberLong" AS BIGINT) IS NOT NULL
) v ON TRUE
GROUP BY a.source_file
"""

COUNTY_COVERAGE_SQL = VALID + """,
per AS (
  SELECT gisjoin, count(*) AS readings, min(d) AS first_date, max(d) AS last_date,
         CAST(count(DISTINCT year(d)) AS INTEGER) AS years
  FROM r GROUP BY 1
),
codes AS (SELECT DISTINCT gisjoin FROM dim)
SELECT coalesce(per.gisjoin, codes.gisjoin) AS gisjoin, coalesce(readings, 0) AS readings,
       first_date, last_date, coalesce(years, 0) AS years,
       CAST(year(last_date) - year(first_date) + 1 - years AS INTEGER) AS missing_years,
       codes.gisjoin IS NOT NULL AS in_features
FROM per FULL OUTER JOIN codes ON per.gisjoin = codes.gisjoin
"""

UNKNOWN_COUNTY_READINGS_SQL = VALID + """
SELECT gisjoin, count(*) AS readings, min(epoch_ms) AS first_epoch_ms, max(epoch_ms) AS last_epoch_ms
FROM r WHERE gisjoin NOT IN (SELECT gisjoin FROM dim) GROUP BY 1
"""

COUNTIES_WITHOUT_READINGS_SQL = VALID + """
SELECT gisjoin, state, county FROM dim WHERE gisjoin NOT IN (SELECT gisjoin FROM r)
"""

CALENDAR_PARTS_SQL = VALID + f"""
SELECT d AS date, upper(dayname(d)) AS weekday, upper(monthname(d)) AS month, CAST(year(d) AS INTEGER) AS year,
       {US_WEEK} AS us_week, {US_WEEK_YEAR} AS us_week_year,
       CAST(weekofyear(d) AS INTEGER) AS iso_week, CAST(isoyear(d) AS INTEGER) AS iso_week_year
FROM (SELECT DISTINCT d FROM r)
"""

READINGS_DEDUPLICATED_SQL = VALID + """
SELECT gisjoin, epoch_ms, aqi, source_file, file_time FROM r
QUALIFY row_number() OVER (PARTITION BY gisjoin, epoch_ms, aqi ORDER BY file_time, source_file) = 1
"""

PUBLISHED_MEAN_REVISIONS_SQL = VALID + """,
y AS (
  SELECT gisjoin, CAST(year(d) AS INTEGER) AS year, aqi,
         file_time < CAST(make_date(year(d) + 1, 2, 1) AS TIMESTAMP) AS timely
  FROM r
)
SELECT gisjoin, year, avg(aqi) FILTER (timely) AS published_aqi, count(*) FILTER (timely) AS published_readings,
       avg(aqi) AS avg_aqi, count(*) AS readings, avg(aqi) - avg(aqi) FILTER (timely) AS revision
FROM y GROUP BY 1, 2
"""

EXPORTS_RECONCILIATION_SQL = VALID + """,
lines AS (
  SELECT string_split(regexp_replace(line, E'\\r$', ''), ',') AS f FROM aqi_csv_lines
),
l AS (
  SELECT trim(f[1], '"') AS gisjoin, TRY_CAST(f[2] AS INTEGER) AS aqi, TRY_CAST(f[3] AS BIGINT) AS epoch_ms
  FROM lines WHERE len(f) = 3 AND f[1] <> '' AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
),
b AS (
  SELECT gisjoin, aqi, epoch_ms, sum(a) AS a, sum(c) AS c
  FROM (SELECT gisjoin, aqi, epoch_ms, 1 AS a, 0 AS c FROM r UNION ALL SELECT *, 0, 1 FROM l) GROUP BY 1, 2, 3
)
SELECT gisjoin, CAST(year(CAST(epoch_ms(epoch_ms) AS DATE)) AS INTEGER) AS year, sum(least(a, c)) AS matched,
       sum(a - least(a, c)) AS only_raw, sum(c - least(a, c)) AS only_csv
FROM b GROUP BY 1, 2
"""

WITHDRAW_EXPORT_SQL = VALID + """,
fullest AS (SELECT source_file AS f FROM r GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT gisjoin, CAST(year(d) AS INTEGER) AS year, count(*) FILTER (WHERE source_file = f) AS removed,
       count(*) FILTER (WHERE source_file <> f) AS readings, avg(aqi) AS avg_aqi_before,
       avg(aqi) FILTER (WHERE source_file <> f) AS avg_aqi
FROM r, fullest GROUP BY 1, 2 HAVING removed > 0
"""
