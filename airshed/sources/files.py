"""File layouts the jobs exchange: raw JSON exports, headerless CSV and text stages.

* Raw exports are JSON arrays, one file per state (and month); the reader
  unrolls each array into rows and reports every file that isn't one whole
  array.  Such a file cannot be split, so raw files are best converted to
  Parquet once and queried from there.
* Readings and locations travel as headerless UTF-8 CSV, quoted where a
  value needs it, read back with a declared schema in FAILFAST mode.
* Saved stages and reports are text lines written with ``write.text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airshed import schemas
from airshed.functions.formatting import shortest_decimal


def _read_json_arrays(spark: SparkSession, schema: T.StructType, paths: str | list[str]) -> DataFrame:
    """Rows of JSON arrays, with ``source_file``, ``file_time`` and ``broken``.

    A file has to hold one whole array and nothing else. Any other, an empty one too, gives one row with
    ``broken`` true and no values. An element that isn't an object gives a row without values. A file is
    parsed whole, so exports are best written in files of bounded size.
    """
    found = spark.read.format("binaryFile").load(paths)
    name = F.element_at(F.split("path", "/"), -1) if "source_file" not in found.columns else F.col("source_file")
    text = F.concat(F.lit("["), F.ltrim(F.decode("content", "UTF-8"), F.lit("\ufeff")), F.lit("]"))
    loose = F.transform(F.from_json(text, "array<array<string>>"), lambda part: F.transform(part, lambda x: F.from_json(x, schema)))
    # within one more pair of brackets, a second array or other text shows
    parts = F.coalesce(F.from_json(text, T.ArrayType(T.ArrayType(schema))), loose)
    rows, none = F.when(F.size("parts") == 1, F.col("parts")[0]), F.lit(None).cast(schema)
    # Each step has a select of its own, so that a file is parsed once and its rows don't carry the whole array
    # along. A plain explode would have Spark parse each file once more, to leave out empty arrays beforehand.
    read = (found.select(name.alias("source_file"), F.col("modificationTime").alias("file_time"), parts.alias("parts"))
            .select("source_file", "file_time", rows.alias("rows"))
            .select("source_file", "file_time", F.col("rows").isNull().alias("broken"), (F.size("rows") == 0).alias("empty"), "rows")
            .select("source_file", "file_time", "broken", "empty", F.explode_outer("rows").alias("row"))
            .where(F.col("row").isNotNull() | F.col("broken") | ~F.col("empty")).drop("empty"))
    # Spark leaves empty files out of a scan, though not out of the list of its files
    path = F.regexp_replace("file_path", ":/+", ":/").alias("file_path")  # the two write file:/ and file:///
    listed = spark.createDataFrame([(f,) for f in found.inputFiles()], "file_path string").select(path)
    empty = listed.join(found.select("_metadata.file_path").select(path), "file_path", "left_anti").select(
        F.url_decode(F.regexp_replace(F.element_at(F.split("file_path", "/"), -1), r"\+", "%2B")).alias("source_file"),
        F.lit(None).cast("timestamp").alias("file_time"), F.lit(True).alias("broken"), none.alias("row"))
    return read.union(empty).select("row.*", "source_file", "file_time", "broken")


def read_raw_readings(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows of raw reading JSON arrays, with the file each came from."""
    return _read_json_arrays(spark, schemas.RAW_READING, paths)


def read_raw_features(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows of raw county feature JSON arrays; geometry is left out.

    An export in several parts lies in a folder ``source_file=<name>``, from which Spark takes the name.
    """
    return _read_json_arrays(spark, schemas.RAW_FEATURE, paths)


def _csv_writer(df: DataFrame):
    return (df.write.mode("overwrite").option("header", False).option("encoding", "UTF-8")
            .option("quoteAll", False).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", None).option("emptyValue", '""'))


# A quoted empty field ("") is read as this marker and turned back into an
# empty string, while an unquoted empty field stays null.
_EMPTY_MARK = "\u0000airshed-empty\u0000"


def _csv_read(spark: SparkSession, schema, path: str) -> DataFrame:
    # values may hold line breaks, so a file is read by one task
    df = (spark.read.schema(schema).option("multiLine", True).option("header", False).option("mode", "FAILFAST")
          .option("encoding", "UTF-8").option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("emptyValue", _EMPTY_MARK).option("enforceSchema", True).csv(path))
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.typeName() == "string" else F.col(f.name)
        for f in schema.fields])


def write_readings_csv(readings: DataFrame, path: str) -> None:
    """Headerless ``gisjoin,aqi,epoch_ms`` CSV, in files of bounded size; a rerun replaces earlier output."""
    _csv_writer(readings.select("gisjoin", "aqi", "epoch_ms")).option("maxRecordsPerFile", 1_000_000).csv(path)


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed readings; a row that lacks one of its three values fails the job."""
    return _required(_csv_read(spark, schemas.READINGS, path), "gisjoin", "aqi", "epoch_ms")


def _required(rows: DataFrame, *columns: str) -> DataFrame:
    present = {c: F.coalesce(c, F.raise_error(F.lit(f"a CSV row has no {c}"))) for c in columns}
    return rows.select(*(present.get(c, F.col(c)).alias(c) for c in rows.columns))


def write_locations_csv(locations: DataFrame, path: str) -> None:
    """Headerless ``gisjoin,state,county,county_full`` CSV in UTF-8, in files of bounded size.

    Names may hold line breaks, so a reader can't split a file.
    """
    _csv_writer(locations.select("gisjoin", "state", "county", "county_full")).option("maxRecordsPerFile", 1_000_000).csv(path)


def read_locations_csv(spark: SparkSession, path: str) -> DataFrame:
    """The county dimension; a row without a code fails the job."""
    return _required(_csv_read(spark, schemas.LOCATIONS, path), "gisjoin")


def yearly_stage_lines(yearly: DataFrame) -> DataFrame:
    """``gisjoin,year,<TAB>mean`` lines of yearly means."""
    return yearly.select(F.concat(F.col("gisjoin"), F.lit(","), F.col("year").cast("string"), F.lit(",\t"),
                                  shortest_decimal("avg_aqi")).alias("value"))


def weekly_stage_lines(weekly: DataFrame) -> DataFrame:
    """``gisjoin,week,year,<TAB>mean`` lines of weekly means; the week comes first."""
    return weekly.select(F.concat(F.col("gisjoin"), F.lit(","), F.col("week").cast("string"), F.lit(","),
                                  F.col("year").cast("string"), F.lit(",\t"),
                                  shortest_decimal("avg_aqi")).alias("value"))


def write_extremes_stage(extremes: DataFrame, path: str) -> None:
    """``gisjoin,mean`` lines, the lowest counties first, each side in ascending order.

    The sides aren't written, and the order of lines counts. There are 2k lines at most, in one file.
    """
    lines = extremes.coalesce(1).sortWithinPartitions(F.col("side").desc(), "avg_aqi", "gisjoin")
    write_stage(lines.select(F.concat("gisjoin", F.lit(","), F.col("avg_aqi").cast("string")).alias("value")), path)


def read_extremes_stage(spark: SparkSession, path: str) -> DataFrame:
    """Lines of an extremes stage with their number; the first half is the lowest side."""
    lines = spark.read.text(path).withColumn("at", F.monotonically_increasing_id())
    every = Window.orderBy("at")
    half = F.count(F.lit(1)).over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) / 2
    number = F.row_number().over(every)
    return lines.select(
        number.alias("line_no"), F.when(number <= half, "lowest").otherwise("highest").alias("side"),
        F.regexp_extract("value", r"(?s)^(.*),", 1).alias("gisjoin"),
        F.substring_index("value", ",", -1).cast("bigint").alias("avg_aqi"))


def write_stage(lines: DataFrame, path: str) -> None:
    lines.write.mode("overwrite").text(path)


def _stage_fields(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path)
    # Fields are taken from the right, so a code holding a comma stays whole.
    return lines.select(F.split(F.col("value"), ",", -1).alias("f"))


def read_yearly_stage(spark: SparkSession, path: str) -> DataFrame:
    f = _stage_fields(spark, path)
    n = F.size("f")
    return f.select(
        F.array_join(F.slice("f", 1, n - 2), ",").alias("gisjoin"),
        F.element_at("f", -2).cast("int").alias("year"),
        F.btrim(F.element_at("f", -1), F.lit("\t")).cast("double").alias("avg_aqi"))


def read_weekly_stage(spark: SparkSession, path: str) -> DataFrame:
    f = _stage_fields(spark, path)
    n = F.size("f")
    return f.select(
        F.array_join(F.slice("f", 1, n - 3), ",").alias("gisjoin"),
        F.element_at("f", -2).cast("int").alias("year"),
        F.element_at("f", -3).cast("int").alias("week"),
        F.btrim(F.element_at("f", -1), F.lit("\t")).cast("double").alias("avg_aqi"))


def write_report(lines: DataFrame, path: str, order: list[str]) -> None:
    """Writes the ``line`` column as text, sorted by ``order`` across files."""
    lines.orderBy(*order).select(F.col("line").alias("value")).write.mode("overwrite").text(path)
