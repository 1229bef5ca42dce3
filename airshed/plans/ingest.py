"""Ingestion jobs: raw exports and CSV lines into typed tables, with quarantine.

Jobs that write take their input and output paths as arguments.  Each write
replaces the earlier output at that path, so a rerun is safe.  The functions
further down take ``(spark, tables_dir)`` and return a result; those that
need files write them under a fresh folder of the session's checkpoint root.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed import schemas
from airshed.functions.calendar import utc_date
from airshed.operators import cleaning, csv_lines
from airshed.operators.joins import join_dimension
from airshed.operators.repair import repair
from airshed.session import work_dir
from airshed.sources import files, tables
from airshed.sources.keyed import KeyedTable
from airshed.plans.sql import VALID


class InvalidReadingsError(ValueError):
    """Raised by the strict ingestion when a raw row fails validation."""


# ---- jobs over paths -------------------------------------------------------

def clean_readings_job(spark: SparkSession, raw_path: str, out_path: str,
                       quarantine_path: str | None = None) -> DataFrame:
    """Validates a raw Parquet export and writes the readings table and its quarantine.

    The two outputs are written by two scans of the raw table.  Validation is
    a narrow projection, so a second scan costs less than staging every
    classified row and reading it back, and the quarantine scan writes only
    the few rejected rows.  Returns the written readings table.
    """
    raw = spark.read.schema(schemas.RAW_READING_WITH_FILE).parquet(raw_path)
    quarantine_path = quarantine_path or f"{out_path.rstrip('/')}_quarantine"
    cleaning.valid_readings(raw).write.mode("overwrite").parquet(out_path)
    cleaning.rejected_readings(raw).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(out_path)


def repair_readings_job(spark: SparkSession, raw_path: str, out_path: str, quarantine_path: str) -> DataFrame:
    """Raw readings with those repaired whose meaning is certain; what stays invalid goes to the quarantine."""
    rows = repair(spark.read.schema(schemas.RAW_READING_WITH_FILE).parquet(raw_path))
    (rows.where("reason is null").select("gisjoin", "aqi", "epoch_ms", "source_file", "repaired")
     .write.mode("overwrite").parquet(out_path))
    (rows.where("reason is not null").select(F.col("key_text").alias("gisjoin"), "aqi_text", "epoch_text", "source_file", "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    return spark.read.parquet(out_path)


def clean_csv_lines_job(spark: SparkSession, lines_path: str, out_path: str, quarantine_path: str) -> DataFrame:
    """Headerless CSV lines, held in a table, into stored readings; rejected lines go to the quarantine."""
    lines = spark.read.schema(schemas.CSV_LINES).parquet(lines_path)
    csv_lines.csv_readings(lines).write.mode("overwrite").parquet(out_path)
    csv_lines.csv_rejects(lines).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(out_path)


def clean_readings_strict_job(spark: SparkSession, raw_path: str, out_path: str) -> DataFrame:
    """Writes the readings table only when every raw row is valid.

    The check runs before anything is written, so a failure leaves no
    output or partial files behind.  The error names an offending row.
    """
    raw = spark.read.schema(schemas.RAW_READING_WITH_FILE).parquet(raw_path)
    bad = cleaning.classify(raw).where(F.col("reason").isNotNull()).limit(1).collect()
    if bad:
        r = bad[0]
        raise InvalidReadingsError(
            f"invalid raw reading ({r['reason']}) in {r['source_file']}: "
            f"GISJOIN={r['gisjoin']!r} aqi={r['aqi_text']!r} epoch={r['epoch_text']!r}")
    cleaning.valid_readings(raw).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def clean_locations_job(spark: SparkSession, features_path: str, out_path: str) -> DataFrame:
    """Flattens raw county features and writes the dimension as headerless CSV."""
    loc = cleaning.flatten_features(spark.read.schema(schemas.RAW_FEATURE_WITH_FILE).parquet(features_path))
    files.write_locations_csv(loc, out_path)
    return files.read_locations_csv(spark, out_path)


def clean_json_exports_job(spark: SparkSession, reading_paths, out_path: str,
                           quarantine_path: str) -> DataFrame:
    """Raw reading JSON arrays (one or many files, or a glob) into the typed table."""
    # both outputs come from one parse of the files
    classified = cleaning.classify(files.read_raw_readings(spark, reading_paths)).persist(StorageLevel.DISK_ONLY)
    classified.where(F.col("reason").isNull()).select("gisjoin", "aqi", "epoch_ms") \
        .write.mode("overwrite").parquet(out_path)
    classified.where(F.col("reason").isNotNull()) \
        .select("gisjoin", "aqi_text", "epoch_text", "source_file", "reason") \
        .write.mode("overwrite").parquet(quarantine_path)
    classified.unpersist()
    return spark.read.parquet(out_path)


def clean_location_exports_job(spark: SparkSession, feature_paths, out_path: str,
                               quarantine_path: str | None = None) -> DataFrame:
    """Raw county feature JSON arrays (one file per state, or a glob) into the CSV dimension.

    Files that aren't whole are listed in the quarantine.
    """
    features = files.read_raw_features(spark, feature_paths)
    files.write_locations_csv(cleaning.flatten_features(features.where(~F.col("broken"))), out_path)
    (features.where("broken").select("GISJOIN", "source_file", F.lit(cleaning.REASON_BROKEN).alias("reason"))
     .write.mode("overwrite").parquet(quarantine_path or f"{out_path.rstrip('/')}_quarantine"))
    return files.read_locations_csv(spark, out_path)


def named_exports_job(spark: SparkSession, reading_paths, feature_paths, out_dir: str) -> DataFrame:
    """JSON exports of readings and of county features into one typed table with county names.

    Writes ``readings``, ``locations`` and a quarantine of each. Every valid reading stays; its names
    are null if no feature has its code.
    """
    readings = clean_json_exports_job(spark, reading_paths, f"{out_dir}/readings", f"{out_dir}/quarantine")
    locations = clean_location_exports_job(spark, feature_paths, f"{out_dir}/locations")
    return join_dimension(readings, locations.dropDuplicates(["gisjoin"]), "gisjoin", "left").select(
        "gisjoin", "aqi", "epoch_ms", "state", "county", "county_full")


def readings_by_year_job(spark: SparkSession, raw_path: str, out_path: str) -> DataFrame:
    """Writes valid readings partitioned by UTC year; year filters then prune partitions.

    Rows are brought together by year, and adaptive execution splits a large
    year over several tasks, even if all its readings share one time.
    """
    r = cleaning.valid_readings(spark.read.schema(schemas.RAW_READING_WITH_FILE).parquet(raw_path)).withColumn("year", F.year(utc_date("epoch_ms")))
    r.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(out_path)
    return read_readings_by_year(spark, out_path)


def read_readings_by_year(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("gisjoin", "aqi", "epoch_ms", F.col("year").cast("int"))


def upsert_locations(spark: SparkSession, features: DataFrame, table_path: str) -> DataFrame:
    """Merges flattened features into a dimension table keyed by gisjoin.

    Incoming rows replace existing rows with the same key and new keys are
    added; merging the same input again changes nothing.
    """
    table = KeyedTable(spark, table_path, ["gisjoin"])
    table.upsert(cleaning.county_dimension(features))
    return table.read()


# ---- results over a data folder -------------------------------------------

def raw_readings_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.flatten_raw(tables.raw_readings(spark, tables_dir)).select(
        "gisjoin", "aqi_text", "epoch_text", "source_file")


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the cleaning job into a fresh folder and returns the written table."""
    out = work_dir(spark, "clean_readings")
    return clean_readings_job(spark, tables.table_path(tables_dir, "aqi_raw"), f"{out}/readings",
                              f"{out}/quarantine")


def repaired_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings whose meaning is certain, marked if they were repaired."""
    out = work_dir(spark, "repaired_readings")
    return repair_readings_job(spark, tables.table_path(tables_dir, "aqi_raw"), f"{out}/readings", f"{out}/quarantine")


def clean_readings_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "clean_readings_strict")
    return clean_readings_strict_job(spark, tables.table_path(tables_dir, "aqi_raw"), f"{out}/readings")


def reading_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.rejected_readings(tables.raw_readings(spark, tables_dir))


def clean_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "clean_locations")
    return clean_locations_job(spark, tables.table_path(tables_dir, "county_features"), f"{out}/locations")


def locations_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the features twice into a new keyed table; the second merge is a no-op."""
    table = work_dir(spark, "locations_upsert")
    feats = tables.raw_features(spark, tables_dir)
    upsert_locations(spark, feats, table)
    return upsert_locations(spark, feats, table)


def readings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the job for CSV lines into a fresh folder and returns the written table."""
    out = work_dir(spark, "readings_csv")
    return clean_csv_lines_job(spark, tables.table_path(tables_dir, "aqi_csv_lines"), f"{out}/readings", f"{out}/quarantine")


def readings_csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_lines.csv_rejects(tables.csv_lines(spark, tables_dir))


def readings_by_year_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "readings_by_year")
    return readings_by_year_job(spark, tables.table_path(tables_dir, "aqi_raw"), f"{out}/readings")


def readings_in_year_stored(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    """One year's readings from the year-partitioned table, reading only that partition."""
    out = work_dir(spark, "readings_in_year_stored")
    readings_by_year_job(spark, tables.table_path(tables_dir, "aqi_raw"), f"{out}/readings")
    return (read_readings_by_year(spark, f"{out}/readings").where(F.col("year") == year)
            .select("gisjoin", "aqi", "epoch_ms"))


def readings_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "readings_csv")
    readings = cleaning.valid_readings(tables.raw_readings(spark, tables_dir))
    files.write_readings_csv(readings, f"{out}/readings")
    return files.read_readings_csv(spark, f"{out}/readings")


def locations_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "locations_csv")
    files.write_locations_csv(cleaning.flatten_features(tables.raw_features(spark, tables_dir)), f"{out}/locations")
    return files.read_locations_csv(spark, f"{out}/locations")


RAW_READINGS_FLAT_SQL = """
SELECT GISJOIN AS gisjoin, aqi AS aqi_text, epoch_time."$numberLong" AS epoch_text, source_file FROM aqi_raw
"""

CLEAN_READINGS_SQL = VALID + """
SELECT gisjoin, aqi, epoch_ms FROM r
"""

READING_REJECTS_SQL = """
SELECT GISJOIN AS gisjoin, aqi AS aqi_text, epoch_time."$numberLong" AS epoch_text, source_file,
       CASE WHEN GISJOIN IS NULL THEN 'missing_key'
            WHEN NOT coalesce(regexp_full_match(aqi, '[+-]?[0-9]+') AND TRY_CAST(aqi AS INTEGER) IS NOT NULL, false)
              THEN 'bad_aqi'
            ELSE 'bad_epoch' END AS reason
FROM aqi_raw
WHERE NOT coalesce(GISJOIN IS NOT NULL
    AND regexp_full_match(aqi, '[+-]?[0-9]+') AND TRY_CAST(aqi AS INTEGER) IS NOT NULL
    AND regexp_full_match(epoch_time."$numberLong", '[+-]?[0-9]+')
    AND TRY_CAST(epoch_time."$numberLong" AS BIGINT) IS NOT NULL, false)
"""

CLEAN_LOCATIONS_SQL = """
SELECT GISJOIN AS gisjoin, regexp_extract(source_file, '^linkedGeometry_(.*)\\.json$', 1) AS state,
       properties.NAME10 AS county, properties.NAMELSAD10 AS county_full
FROM county_features
"""

LOCATIONS_UPSERT_SQL = "SELECT DISTINCT * FROM (" + CLEAN_LOCATIONS_SQL + ")"

READINGS_BY_YEAR_WRITE_SQL = VALID + """
SELECT gisjoin, aqi, epoch_ms, CAST(year(d) AS INTEGER) AS year FROM r
"""

REPAIRED_READINGS_SQL = """
WITH t AS (
  SELECT GISJOIN AS k, aqi AS a, epoch_time."$numberLong" AS e, source_file, trim(GISJOIN, E' \\t\\r\\n') AS gisjoin,
         regexp_replace(trim(aqi, E' \\t\\r\\n'), '\\.0+$', '') AS a2,
         regexp_replace(trim(epoch_time."$numberLong", E' \\t\\r\\n'), '\\.0+$', '') AS e2
  FROM aqi_raw
),
n AS (
  SELECT *, CASE WHEN regexp_full_match(a2, '[+-]?[0-9]+') THEN TRY_CAST(a2 AS INTEGER) END AS aqi,
         CASE WHEN regexp_full_match(e2, '[+-]?[0-9]+') THEN TRY_CAST(e2 AS BIGINT) END AS t
  FROM t
)
SELECT gisjoin, aqi, CASE WHEN abs(t) < 100000000000 THEN t * 1000 ELSE t END AS epoch_ms, source_file,
       k <> gisjoin OR NOT regexp_full_match(a, '[+-]?[0-9]+') OR NOT regexp_full_match(e, '[+-]?[0-9]+') OR (abs(t) < 100000000000 AND t <> 0) AS repaired
FROM n WHERE gisjoin IS NOT NULL AND aqi IS NOT NULL AND t IS NOT NULL
"""
